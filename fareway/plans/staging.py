"""Staging: one typed table of ride rows from the backfill and the live topic.

Arrival order, used throughout the model: arrival time (commit time for the
backfill, broker append time for the topic), then backfill before live,
then partition, offset and ride id.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.scd import pick_by_key
from fareway.functions.payload import decode_payload, parse_ride_payloads, read_timestamps
from fareway.schemas import LOOKUP_TABLES, RIDE_COLUMNS, STAGE_COLUMNS, TIMESTAMP_COLUMNS
from fareway.sources.changefeed import append_only_feed
from fareway.workspace import read_table

SOURCE_BACKFILL = "backfill"
SOURCE_LIVE = "live"
SOURCE_REPLAYED = "replayed"  # a message that was repaired and staged again


def _fields(names: list[str] | None) -> list[str]:
    return [c for c in RIDE_COLUMNS if names is None or c in names]


def live_rides(
    messages: DataFrame, timestamps: bool = True, names: list[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One staged row per message: its ride fields (or only ``names``), typed, its position and the columns ``keep``."""
    columns = _fields(names)
    df = messages.select(
        decode_payload("value").alias("rides"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival"),
        *keep,
    )
    parsed = parse_ride_payloads(df, "rides", keep=["arrival", "partition", "offset", *keep], names=columns)
    if timestamps:
        parsed = read_timestamps(parsed, [c for c in TIMESTAMP_COLUMNS if c in columns])
    return parsed.select(*columns, F.lit(SOURCE_LIVE).alias("source"), "arrival", "partition", "offset", *keep)


def backfill_rides(backfill: DataFrame, timestamps: bool = True, names: list[str] | None = None) -> DataFrame:
    """One staged row per inserted backfill row of an insert-only commit."""
    columns = _fields(names)
    feed = append_only_feed(backfill, columns, keep_commit=True)
    if timestamps:
        feed = read_timestamps(feed, [c for c in TIMESTAMP_COLUMNS if c in columns])
    return feed.select(
        *columns,
        F.lit(SOURCE_BACKFILL).alias("source"),
        F.col("_commit_timestamp").alias("arrival"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def stage_rides_frame(
    messages: DataFrame, backfill: DataFrame, timestamps: bool = True, names: list[str] | None = None
) -> DataFrame:
    """The staging table: backfill rows then live rows, duplicates kept; only the ride fields ``names`` if given."""
    staged = backfill_rides(backfill, timestamps, names).unionByName(live_rides(messages, timestamps, names))
    return staged.select(*[c for c in STAGE_COLUMNS if c in staged.columns])


def _position(settles_ties: Column) -> Column:
    return F.struct(
        F.col("arrival"),
        (F.col("source") != F.lit(SOURCE_BACKFILL)).alias("is_live"),
        F.col("partition"),
        F.col("offset"),
        settles_ties.alias("settles_ties"),
        F.col("ride_id"),
    )


def arrival_order() -> Column:
    """Sort key of a staged row in arrival order, to take the last row.

    A repaired message keeps its place, right after the row it had before.
    """
    return _position(F.col("source") == F.lit(SOURCE_REPLAYED))


def first_arrival_order() -> Column:
    """The same order to take the first row: here a repaired message comes right before its earlier row."""
    return _position(F.col("source") != F.lit(SOURCE_REPLAYED))


def _with_key(columns: list[str] | None, default: list[str]) -> list[str]:
    cols = list(columns or default)
    return cols if "ride_id" in cols else ["ride_id", *cols]


def current_state_frame(staged: DataFrame, columns: list[str] | None = None, deliveries: bool = True) -> DataFrame:
    """Latest version of each ride: the last staged row per ride id.

    ``deliveries`` counts the staged rows of the ride, repeats included.
    Rows with a null ride id are set aside.  Pass ``columns`` to carry only
    the fields a job reads: fields are taken from the ride's last row, so
    the values are the same, and unread payload fields are never parsed or
    shuffled.
    """
    rows = staged.where(F.col("ride_id").isNotNull())
    cols = _with_key(columns, RIDE_COLUMNS + ["arrival"])
    return pick_by_key(rows, ["ride_id"], cols, arrival_order(), last=True, count_as="deliveries" if deliveries else None)


def first_rows_frame(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The first staged row per non-null ride id, in arrival order."""
    cols = _with_key(columns, RIDE_COLUMNS)
    rows = staged.where(F.col("ride_id").isNotNull())
    return pick_by_key(rows, ["ride_id"], cols, first_arrival_order(), last=False)


class RideTables:
    """Lazy access to the input tables in one folder and the frames built on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("ride_messages")

    @cached_property
    def backfill(self) -> DataFrame:
        return self.table("ride_backfill")

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOOKUP_TABLES}

    @cached_property
    def staged(self) -> DataFrame:
        return stage_rides_frame(self.messages, self.backfill)

    @cached_property
    def current_state(self) -> DataFrame:
        return current_state_frame(self.staged)

    @cached_property
    def first_rows(self) -> DataFrame:
        return first_rows_frame(self.staged)

    def current(self, *columns: str) -> DataFrame:
        """The current state with only the named ride fields."""
        return current_state_frame(self.staged_with("ride_id", *columns), list(columns), deliveries=False)

    def first(self, *columns: str) -> DataFrame:
        """The first staged row per ride with only the named fields."""
        return first_rows_frame(self.staged_with("ride_id", *columns), list(columns))

    def staged_with(self, *columns: str) -> DataFrame:
        """The staging table with only the named ride fields, so that no other is parsed."""
        return stage_rides_frame(self.messages, self.backfill, names=list(columns))

    def live_with(self, *columns: str) -> DataFrame:
        """The topic's staged rows with only the named ride fields."""
        return live_rides(self.messages, names=list(columns))


def stage_rides(spark: SparkSession, root: str) -> DataFrame:
    """Batch staging of the backfill and the live topic (see streaming.staging)."""
    return RideTables(spark, root).staged


def ride_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every ride, with its delivery count."""
    return RideTables(spark, root).current_state


def backfill_append_only_feed(spark: SparkSession, root: str) -> DataFrame:
    """Inserted backfill rows of commits that neither update nor delete."""
    return append_only_feed(RideTables(spark, root).backfill)


# Expected-result SQL (DuckDB, input tables registered as views under their names)
# stating what staging and the current-state table hold; the tests compare
# the Spark jobs with it.


def _duck_field(name: str, dtype: str) -> str:
    jt = f"json_type(j, '$.{name}')"
    txt = f"json_extract_string(j, '$.{name}')"
    if dtype == "bigint":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({txt} AS BIGINT) END AS {name}"
    if dtype == "double":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({txt} AS DOUBLE) END AS {name}"
    return f"CASE WHEN {jt} = 'VARCHAR' THEN {txt} END AS {name}"


def _duck_ts(name: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
    return (
        f"CASE WHEN regexp_full_match({name}, '{pattern}') "
        f"THEN TRY_CAST(replace({name}, 'T', ' ') AS TIMESTAMP) END AS {name}"
    )


def _duck_stage_sql() -> str:
    from fareway.schemas import RIDE_FIELDS, TIMESTAMP_COLUMNS

    fields = ",\n    ".join(_duck_field(n, t.simpleString()) for n, t in RIDE_FIELDS)
    plain = [n for n, _ in RIDE_FIELDS]
    typed = ", ".join(_duck_ts(n) if n in TIMESTAMP_COLUMNS else n for n in plain)
    cols = ", ".join(plain)
    return f"""
WITH msg AS (
  SELECT decode(value) AS txt, "partition", "offset", "timestamp" FROM ride_messages
), msg_json AS (
  SELECT CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j,
         "partition", "offset", "timestamp" FROM msg
), live_raw AS (
  SELECT
    {fields},
    'live' AS source, "timestamp" AS arrival, "partition", "offset"
  FROM msg_json
), rewriting AS (
  SELECT DISTINCT _commit_version FROM ride_backfill WHERE _change_type <> 'insert'
), back_raw AS (
  SELECT {cols}, 'backfill' AS source, _commit_timestamp AS arrival,
         CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset"
  FROM ride_backfill
  WHERE _change_type = 'insert' AND _commit_version NOT IN (SELECT _commit_version FROM rewriting)
)
SELECT {typed}, source, arrival, "partition", "offset" FROM back_raw
UNION ALL
SELECT {typed}, source, arrival, "partition", "offset" FROM live_raw
"""


STAGE_RIDES_SQL = _duck_stage_sql()

# Arrival order as a DuckDB sort key list.
ARRIVAL_ORDER_SQL = "arrival, source = 'live', \"partition\" NULLS FIRST, \"offset\" NULLS FIRST, ride_id"

CURRENT_STATE_SQL = f"""
WITH staged AS ({STAGE_RIDES_SQL}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ride_id) AS deliveries,
         row_number() OVER (PARTITION BY ride_id ORDER BY arrival DESC, source = 'live' DESC,
                            "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
  FROM staged WHERE ride_id IS NOT NULL
)
SELECT * EXCLUDE (rn, source, "partition", "offset") FROM ranked WHERE rn = 1
"""

FIRST_ROWS_SQL = f"""
WITH staged AS ({STAGE_RIDES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {ARRIVAL_ORDER_SQL}) AS rn
  FROM staged WHERE ride_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""
