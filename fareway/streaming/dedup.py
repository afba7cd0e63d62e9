"""Streaming deduplication: emit the first row seen per key, across runs.

Spark keeps the keys seen in the state store (RocksDB when configured), so a
restart on the same checkpoint never emits a key twice.  Without a
watermark the state grows with the number of keys; with one it is bounded
but rows older than the watermark are dropped, so that is opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def dedup_stream(stream: DataFrame, keys: list[str], event_time: str | None = None, delay: str | None = None) -> DataFrame:
    """First row per key of a stream; bounded by a watermark when one is given."""
    if event_time and delay:
        return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


def append_to(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a table folder until caught up; exactly once per row."""
    return (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
