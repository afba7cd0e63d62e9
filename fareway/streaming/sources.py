"""Streaming sources: the message topic and a table's change feed.

On a cluster the topic is a Kafka subscription; a folder of Parquet files in
the Kafka envelope stands in for it where no broker is available.  Both are
read from the earliest offset and capped per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.schemas import BACKFILL_SCHEMA, ENVELOPE_SCHEMA

MAX_MESSAGES_PER_BATCH = 10_000
BROKER_TIMEOUT_MS = 10_000


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str,
    password: str,
    max_per_batch: int = MAX_MESSAGES_PER_BATCH,
) -> dict[str, str]:
    """Options of a Kafka subscription over SASL_SSL with PLAIN credentials.

    Reads from the earliest offset, fails when offsets were lost, and takes
    at most ``max_per_batch`` messages per micro-batch.  Credentials come
    from the caller's configuration, never from code.
    """
    jaas = (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        f'username="{username}" password="{password}";'
    )
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(max_per_batch),
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "kafka.request.timeout.ms": str(BROKER_TIMEOUT_MS),
        "kafka.session.timeout.ms": str(BROKER_TIMEOUT_MS),
    }


def topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """The message topic as a stream of envelope rows.

    ``fmt="kafka"`` subscribes with ``options`` (see :func:`kafka_options`);
    a file format reads the envelope files of a path or pattern, with
    ``max_files_per_batch`` as the cap.
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**(options or {})).load()
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA).options(**(options or {}))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(path)


def change_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table's change feed as a stream; each commit must sit in one file."""
    reader = spark.readStream.format(fmt).schema(BACKFILL_SCHEMA)
    return reader.load(path)
