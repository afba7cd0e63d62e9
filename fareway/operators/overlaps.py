"""Pairs of overlapping intervals of the same key, by an equi-join on time bins.

An interval is entered in every bin it touches, in bins wide enough that these
are few.  Another interval that starts while it runs is looked up in the one bin
that holds its start, so each pair is found once, and a busy key's intervals
spread over tasks by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bin widths in microseconds: 15 minutes, and 64 times wider at each further
# level.  An interval uses the first level at which it touches at most 65 bins;
# the last level reaches across all years that a timestamp can hold.
_WIDTHS = [900_000_000 * 64**level for level in range(5)]


def _bin(moment: Column, width: int) -> Column:
    return moment - F.pmod(moment, F.lit(width))


def overlapping_pairs(df: DataFrame, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """Every pair of rows with an equal ``key`` whose [start, end) share a moment.

    Returns ``key``, ``first_id`` (the row that starts earlier; of equal starts
    the smaller id), ``second_id``, ``overlap_start`` and ``overlap_end``.
    ``row_id`` must be unique; rows with a null, or an end not after the start,
    are in no pair.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(row_id).isNotNull() & (F.col(end) > F.col(start))).select(
        F.col(key).alias("_key"), F.col(row_id).alias("_id"), F.col(start).alias("_start"), F.col(end).alias("_end")
    )
    begins, ends = F.unix_micros("_start"), F.unix_micros("_end") - 1

    def touched(level: int) -> Column:
        width = _WIDTHS[level]
        bins = F.sequence(_bin(begins, width), _bin(ends, width), F.lit(width))
        return F.transform(bins, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bin")))

    entered = touched(len(_WIDTHS) - 1)
    for level in reversed(range(len(_WIDTHS) - 1)):
        entered = F.when(ends - begins < 64 * _WIDTHS[level], touched(level)).otherwise(entered)
    starts = F.array(*[F.struct(F.lit(n).alias("level"), _bin(begins, w).alias("bin")) for n, w in enumerate(_WIDTHS)])

    running = rows.select("*", F.inline(entered)).alias("a")
    starting = rows.select("*", F.inline(starts)).alias("b")
    earlier = (F.col("a._start") < F.col("b._start")) | (
        (F.col("a._start") == F.col("b._start")) & (F.col("a._id") < F.col("b._id"))
    )
    same_bin = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("_key", "level", "bin")]
    return running.join(starting, [*same_bin, earlier, F.col("b._start") < F.col("a._end")]).select(
        F.col("a._key").alias(key),
        F.col("a._id").alias("first_id"),
        F.col("b._id").alias("second_id"),
        F.col("b._start").alias("overlap_start"),
        F.least("a._end", "b._end").alias("overlap_end"),
    )
