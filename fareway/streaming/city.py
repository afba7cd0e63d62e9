"""Incremental maintenance of the city lookup's change feed, type 2 history
and current lookup from a stream of revision deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.scd import pick_by_key, rejects, valid_rows
from fareway.plans.city import CITY_ATTRIBUTES, city_change_feed_frame, city_history_frame
from fareway.streaming.keyed import merge_changes, read_snapshot, write_batch
from fareway.streaming.lakehouse import LakehouseLayout
from fareway.workspace import new_run_dir, stream_path

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _feed_changes(batch: DataFrame) -> DataFrame:
    return city_change_feed_frame(batch).withColumnRenamed("first_loaded_at", "loaded_at")


def _feed_reduce(rows: DataFrame) -> DataFrame:
    """Fold stored and new version rows: first load time and total copies."""
    feed = rows.groupBy("city_id", *CITY_ATTRIBUTES, "updated_at").agg(
        F.min("loaded_at").alias("loaded_at"), F.sum("copies").cast("bigint").alias("copies")
    )
    return feed.select("city_id", *CITY_ATTRIBUTES, "updated_at", "loaded_at", "copies")


def _latest_reduce(rows: DataFrame) -> DataFrame:
    """Fold stored and new revisions: the newest version per city, load time kept."""
    order = F.struct("updated_at", "loaded_at", *CITY_ATTRIBUTES)
    return pick_by_key(rows, ["city_id"], ["city_id", *CITY_ATTRIBUTES, "updated_at", "loaded_at"], order, last=True)


def city_table_rows(spark: SparkSession, layout: LakehouseLayout, name: str) -> DataFrame:
    """A maintained city table with its published columns."""
    return _public(name, read_snapshot(spark, layout.table(name)))


def _public(name: str, df: DataFrame) -> DataFrame:
    if name == "city_change_feed":
        return df.select("city_id", *CITY_ATTRIBUTES, "updated_at", F.col("loaded_at").alias("first_loaded_at"), "copies")
    if name == "city_lookup_latest":
        return df.select("city_id", *CITY_ATTRIBUTES, "updated_at")
    return df


def process_revisions(batch: DataFrame, batch_id: int, layout: LakehouseLayout) -> None:
    """Log one micro-batch's changes to the three city tables."""
    write_batch(rejects(batch, ["city_id"], ["updated_at"]), layout.rejects("city_history_scd2"), batch_id)
    valid = valid_rows(batch, ["city_id"], ["updated_at"])
    write_batch(_feed_changes(batch), layout.changes("city_change_feed"), batch_id)
    # The history and the latest lookup depend only on distinct revisions.
    distinct = valid.dropDuplicates(["city_id", "updated_at", "loaded_at", *CITY_ATTRIBUTES])
    write_batch(distinct, layout.changes("city_history_scd2"), batch_id)
    latest = valid.select("city_id", *CITY_ATTRIBUTES, "updated_at", "loaded_at")
    write_batch(_latest_reduce(latest), layout.changes("city_lookup_latest"), batch_id)


def run_city_tables(
    spark: SparkSession, path: str, layout: LakehouseLayout, max_files_per_batch: int | None = None
) -> None:
    """Process every revision file not yet processed, then stop."""
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    query = (
        reader.parquet(path)
        .writeStream.foreachBatch(lambda df, bid: process_revisions(df, bid, layout))
        .option("checkpointLocation", layout.checkpoint("city"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for name, reduce, derive in [
        ("city_change_feed", _feed_reduce, None),
        ("city_history_scd2", DataFrame.distinct, city_history_frame),
        ("city_lookup_latest", _latest_reduce, None),
    ]:
        # A lookup is small: one bucket holds it.
        merge_changes(spark, layout.changes(name), layout.table(name), reduce, ["city_id"], derive, buckets=1)


def _city_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        layout = LakehouseLayout(new_run_dir(spark, name))
        run_city_tables(spark, stream_path(root, "city_revisions"), layout)
        return city_table_rows(spark, layout, name)

    job.__name__ = name
    job.__doc__ = f"The {name} table maintained incrementally from the revision stream."
    return job


city_change_feed = _city_job("city_change_feed")
city_history_scd2 = _city_job("city_history_scd2")
city_lookup_latest = _city_job("city_lookup_latest")
