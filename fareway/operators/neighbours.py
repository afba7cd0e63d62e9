"""Previous and next row per key, computed without one task per key.

A window partitioned by key alone sends every row of a key to one task, so
a key holding a third of the rows would run on one core.  Here rows are
windowed per (key, time bucket) instead; the first (or last) row of each
bucket takes its neighbour from a per-bucket summary (one row per key and
bucket), whose own window per key is small.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.timeparts import bucket_of

# One minute: a key's rows within a minute share a task, and the per-key
# carry summary has at most one row per minute in which the key is active.
DEFAULT_BUCKET_MICROS = 60_000_000


def with_neighbour(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    out: str,
    direction: str = "previous",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key.

    ``order`` must be a non-null timestamp column, unique within a key;
    ``value`` must be non-null (wrap it in a struct otherwise).  The first
    (or last) row of a key gets null.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prev = direction == "previous"
    bucket = "_nb_bucket"
    rows = df.withColumn(bucket, bucket_of(order, bucket_micros)).withColumn("_nb_value", value)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(order)
    local = F.lag("_nb_value").over(in_bucket) if prev else F.lead("_nb_value").over(in_bucket)
    windowed = rows.withColumn("_nb_local", local)
    # The summary is taken from the windowed rows, which are already
    # partitioned by (key, bucket): no second shuffle, and the input is
    # computed once for both branches.
    edge_pick = F.max_by("_nb_value", order) if prev else F.min_by("_nb_value", order)
    edges = windowed.groupBy(*keys, bucket).agg(
        edge_pick.alias("_nb_edge"),
        # Reading the window's output keeps the window in this branch, so
        # both branches share one shuffle instead of recomputing the input.
        F.count("_nb_local").alias("_nb_inner"),
    )
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = F.lag("_nb_edge").over(across) if prev else F.lead("_nb_edge").over(across)
    edges = edges.select(*keys, bucket, carry.alias("_nb_carry"))
    joined = windowed.join(edges, [*keys, bucket], "left")
    return joined.withColumn(out, F.coalesce("_nb_local", "_nb_carry")).drop(
        bucket, "_nb_value", "_nb_local", "_nb_carry"
    )


def with_running_sum(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` must be a non-null timestamp column, unique within a key.  Sums
    run per (key, time bucket); each bucket adds the total of the key's
    earlier buckets from a one-row-per-bucket summary.
    """
    bucket = "_rs_bucket"
    rows = df.withColumn(bucket, bucket_of(order, bucket_micros))
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = rows.withColumn("_rs_local", F.sum(value).over(in_bucket))
    totals = windowed.groupBy(*keys, bucket).agg(F.sum(value).alias("_rs_total"), F.count("_rs_local").alias("_rs_inner"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, bucket, F.coalesce(F.sum("_rs_total").over(before), F.lit(0)).alias("_rs_carry"))
    joined = windowed.join(carry, [*keys, bucket], "left")
    return joined.withColumn(out, F.col("_rs_local") + F.col("_rs_carry")).drop(bucket, "_rs_local", "_rs_carry")
