"""Ranked reports, rows without repeats, and digests to compare rows by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, n: int, order_by: list[Column], rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows by ``order_by`` with a 1-based ``rank`` column first."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def batch_dedup(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per key: any row, or the first by ``order_by`` when given."""
    if order_by is None:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*order_by)).alias("_row")
    )
    return picked.select("_row.*")


def row_digest(columns: list[str]) -> Column:
    """128 bits of a row's values: equal for equal rows, nulls included.

    Among a billion different rows, the chance that any two agree is about 1 in 10^20.
    """
    # Hashes pass over nulls, so each value comes with whether it is there.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(0), *values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))
