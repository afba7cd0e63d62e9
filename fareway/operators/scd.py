"""Slowly changing dimensions over a change feed, as DataFrame functions.

Type 1 keeps one row per key: the first or the last by a sequence.  Type 2
keeps one row per version with a validity range.  Both are deterministic:
rows are ordered by their sequence (never by arrival in a batch), and ties
on the sequence are broken on the attribute values.  Rows with a null key
or sequence are set aside by :func:`rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.operators.neighbours import DEFAULT_BUCKET_MICROS, with_neighbour


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_rows(changes: DataFrame, keys: list[str], sequence: list[str] | None = None) -> DataFrame:
    """Rows with non-null keys (and sequence): the ones a dimension accepts."""
    return changes.where(_not_null(keys + list(sequence or [])))


def rejects(changes: DataFrame, keys: list[str], sequence: list[str] | None = None) -> DataFrame:
    """Rows with a null key or sequence value, set aside for inspection."""
    return changes.where(~_not_null(keys + list(sequence or [])))


def pick_by_key(
    df: DataFrame, keys: list[str], columns: list[str], order: Column, last: bool, count_as: str | None = None
) -> DataFrame:
    """One row per key: ``columns`` from the first (or last) row by ``order``.

    A hash aggregation with map-side combining, so a key holding a large
    share of the rows is reduced on every executor before the shuffle.
    """
    picker = F.max_by if last else F.min_by
    aggs = [picker(F.struct(*[F.col(c) for c in columns if c not in keys]), order).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    ordered = columns if all(k in columns for k in keys) else list(keys) + list(columns)
    extra = [count_as] if count_as else []
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in ordered], *extra)


# Bits of the filter that finds rows with a key of their own: at most 4 MB are sent to each executor.
_FILTER_BITS = 1 << 25
_BLOCK_BITS = 8 * 4096  # of one ``bitmap_construct_agg``


def pick_by_rare_key(
    df: DataFrame, keys: list[str], columns: list[str], order: Column, last: bool, count_as: str | None = None
) -> DataFrame:
    """The rows of :func:`pick_by_key`, for stored rows whose keys seldom repeat.

    Only the keys' hashes are shuffled for all rows.  Those that repeat set bits
    of a small filter.  A row that misses it is the only one of its key and
    stays where it is; all others, chance hits included, are picked from as usual.
    """
    hashed = df.select(F.xxhash64(*keys).alias("_hash"))
    repeated = hashed.groupBy("_hash").count().where("count > 1")
    bit = F.pmod("_hash", F.lit(_FILTER_BITS))
    block, position = F.floor(bit / _BLOCK_BITS).alias("_block"), bit % _BLOCK_BITS
    blocks = repeated.groupBy(block).agg(F.bitmap_construct_agg(position).alias("_bits"))
    rows = df.withColumn("_hash", F.xxhash64(*keys)).withColumns({"_block": block, "_position": position})
    rows = rows.join(F.broadcast(blocks), "_block", "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (F.col("_position") % 8).cast("int")) == 1, F.lit(False))
    picked = pick_by_key(rows.where(hit), keys, columns, order, last, count_as)
    alone = rows.where(~hit).withColumns({count_as: F.lit(1).cast("bigint")} if count_as else {})
    return alone.select(*picked.columns).unionByName(picked)


def scd1(
    changes: DataFrame,
    keys: list[str],
    sequence: list[str],
    attributes: list[str],
    keep: str = "last",
    sequence_out: dict[str, str] | None = None,
) -> DataFrame:
    """Type 1: one row per key with the attributes of its last (or first) row.

    Rows are ordered by ``sequence`` then by the attribute values, so ties
    resolve the same way in every run.  A null attribute in the winning row
    overwrites.  ``sequence_out`` keeps sequence columns under new names.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep is 'last' or 'first'")
    rows = valid_rows(changes, keys, sequence)
    order = F.struct(*[F.col(c) for c in sequence], *[F.col(a) for a in attributes])
    kept = list(attributes) + [c for c in (sequence_out or {}) if c not in attributes]
    out = pick_by_key(rows, keys, keys + kept, order, last=(keep == "last"))
    if sequence_out:
        out = out.withColumnsRenamed(sequence_out)
    return out


def scd2(
    changes: DataFrame,
    keys: list[str],
    sequence: str,
    attributes: list[str],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Type 2 history: one row per key and version, with a validity range.

    Per key and sequence value one row is kept, the one with the greatest
    attributes (compared in order, nulls lowest).  Ordering a key's rows by
    sequence, a version opens at the first row and wherever an attribute
    differs from the previous row, nulls equal.  ``valid_from`` is the
    opening sequence value, ``valid_to`` the next version's ``valid_from``
    (null for the last) and ``is_current`` marks the last.  Loading the
    changes in any order or in several parts gives the same result.
    """
    rows = valid_rows(changes, keys, [sequence])
    per_seq = rows.groupBy(*keys, sequence).agg(F.max(F.struct(*[F.col(a) for a in attributes])).alias("_attrs"))
    with_prev = with_neighbour(per_seq, keys, sequence, F.col("_attrs"), "_prev", "previous", bucket_micros)
    changed = F.col("_prev").isNull()
    for a in attributes:
        changed = changed | ~F.col(f"_attrs.{a}").eqNullSafe(F.col(f"_prev.{a}"))
    versions = with_prev.where(changed).select(*keys, F.col(sequence).alias("valid_from"), "_attrs")
    with_next = with_neighbour(versions, keys, "valid_from", F.col("valid_from"), "valid_to", "next", bucket_micros)
    return with_next.select(
        *keys,
        *[F.col(f"_attrs.{a}").alias(a) for a in attributes],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def change_feed(changes: DataFrame, keys: list[str], version: list[str], first: str | None = None) -> DataFrame:
    """One row per distinct key and version: repeated deliveries collapse.

    Optional ``first`` names a column whose smallest value is kept (such as
    the first load time); ``copies`` counts the rows of each version.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if first:
        aggs.insert(0, F.min(first).alias(f"first_{first}"))
    return changes.groupBy(*keys, *version).agg(*aggs)
