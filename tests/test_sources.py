"""Table sources, control tables and streaming deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareway.sources.tables import control_table_query, control_table_write
from fareway.streaming.dedup import append_to, dedup_stream
from fareway.workspace import new_run_dir


def test_control_table_runs_stored_query(spark, root):
    path = new_run_dir(spark, "test-control")
    spark.read.parquet(f"{root}/map_vehicle_makes.parquet").createOrReplaceTempView("makes_for_control_test")
    control_table_write(spark, path, "SELECT count(*) AS n FROM makes_for_control_test")
    assert control_table_query(spark, path).first().n == spark.table("makes_for_control_test").count()


def test_stream_dedup_emits_each_key_once_across_runs(spark):
    base = new_run_dir(spark, "test-dedup")
    first = spark.createDataFrame([("r1", 1), ("r2", 2), ("r1", 3)], "ride_id string, n int")
    first.coalesce(1).write.parquet(f"{base}/in/part=1")
    schema = "ride_id string, n int"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        append_to(dedup_stream(stream, ["ride_id"]), f"{base}/out", f"{base}/ck").awaitTermination()

    run()
    spark.createDataFrame([("r2", 4), ("r3", 5)], schema).coalesce(1).write.parquet(f"{base}/in/part=2")
    run()
    run()
    out = spark.read.parquet(f"{base}/out")
    assert sorted(r.ride_id for r in out.collect()) == ["r1", "r2", "r3"]
    assert out.where(F.col("ride_id") == "r3").first().n == 5


def test_kafka_options_subscribe_from_earliest_with_cap():
    from fareway.streaming.sources import kafka_options

    # Made-up broker address and credentials for the test.
    opts = kafka_options("broker.example:9093", "ride-bookings", "user", "secret-for-test")
    assert opts["subscribe"] == "ride-bookings"
    assert opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "true"
    assert opts["maxOffsetsPerTrigger"] == "10000"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in opts["kafka.sasl.jaas.config"]
    assert opts["kafka.request.timeout.ms"] == opts["kafka.session.timeout.ms"] == "10000"
