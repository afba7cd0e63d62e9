"""Staging that keeps payload fields beyond the ride schema, as columns of their own.

Producers add fields before anyone has agreed on their types.  This staging
table keeps the rows and columns of ``stg_rides``, and every further top-level
field of a message as the value it was sent with.  A small table beside it
holds the grown schema: which fields there are, and what kinds of values each
has had.  Types are applied on reading.  So a new field, or one whose type has
to widen, changes a row of that small table, and no stored ride is written again.

It is a stream of its own over the landed messages.  Started late, it also
finds the fields of messages that were landed long before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.payload import decode_payload, with_new_fields
from fareway.plans.staging import backfill_rides, live_rides
from fareway.schemas import BACKFILL_SCHEMA, ENVELOPE_COLUMNS, RIDE_COLUMNS, STAGE_COLUMNS
from fareway.streaming.appended import read_table_rows
from fareway.streaming.keyed import merge_changes, read_batch, read_snapshot, write_batch
from fareway.streaming.lakehouse import FLOW, Inputs, LakehouseLayout, landed_and_backfill, run_landing
from fareway.workspace import new_run_dir

GROWN = "stg_rides_grown"
SCHEMA = "new_payload_fields"
_FIELDS = "_new_fields"
_KINDS = ["booleans", "integers", "fractions", "others"]


def _field_changes(rows: DataFrame) -> DataFrame:
    """Per new field of a micro-batch: its first message, its messages and the kinds of its values."""
    values = rows.select("arrival", F.explode(_FIELDS).alias("field", "_value"))
    kind = F.schema_of_variant("_value")
    values = values.select("field", "arrival", kind.alias("_kind"))
    boolean, integer = F.col("_kind") == "BOOLEAN", F.col("_kind") == "BIGINT"
    fraction = F.col("_kind").startswith("DECIMAL") | (F.col("_kind") == "DOUBLE")
    return values.groupBy("field").agg(
        F.min("arrival").alias("first_timestamp"),
        F.count("*").alias("messages"),
        F.bool_or(boolean).alias("booleans"),
        F.bool_or(integer).alias("integers"),
        F.bool_or(fraction).alias("fractions"),
        F.bool_or(~(boolean | integer | fraction)).alias("others"),
    )


def _merge_fields(rows: DataFrame) -> DataFrame:
    return rows.groupBy("field").agg(
        F.min("first_timestamp").alias("first_timestamp"),
        F.sum("messages").alias("messages"),
        *[F.bool_or(k).alias(k) for k in _KINDS],
    )


def _stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: LakehouseLayout) -> None:
    messages = batch.where(F.col(FLOW) == "live").select(*ENVELOPE_COLUMNS, decode_payload("value").alias("_text"))
    live = live_rides(with_new_fields(messages, "_text", _FIELDS), keep=(_FIELDS,))
    backfill = backfill_rides(batch.where(F.col(FLOW) == "backfill").select(*BACKFILL_SCHEMA.fieldNames()))
    write_batch(live.unionByName(backfill, allowMissingColumns=True), layout.table(GROWN), batch_id)
    write_batch(_field_changes(read_batch(spark, layout.table(GROWN), batch_id)), layout.changes(SCHEMA), batch_id)


def run_grown_staging(spark: SparkSession, inputs: Inputs, layout: LakehouseLayout) -> None:
    """Stage every landed message and backfill commit not yet staged here, and grow the schema; then stop."""
    query = (
        landed_and_backfill(spark, inputs, layout)
        .writeStream.foreachBatch(lambda df, bid: _stage_batch(spark, df, bid, layout))
        .option("checkpointLocation", layout.checkpoint(GROWN))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_changes(spark, layout.changes(SCHEMA), layout.table(SCHEMA), _merge_fields, ["field"])


def added_fields(spark: SparkSession, layout: LakehouseLayout) -> DataFrame:
    """The fields that staging has gained: name, type, first message and number of messages with a value.

    The type is the first of boolean, bigint, double and string that fits all values so far.
    """
    number = F.col("integers") | F.col("fractions")
    text = F.col("others") | (F.col("booleans") & number)
    kind = F.when(text, "string").when(F.col("booleans"), "boolean").when(F.col("fractions"), "double").otherwise("bigint")
    return read_snapshot(spark, layout.table(SCHEMA)).select("field", kind.alias("type"), "first_timestamp", "messages")


def grown_staging(spark: SparkSession, layout: LakehouseLayout) -> DataFrame:
    """The staging table with a typed column for every added field; rows without the field read null.

    A text column holds text as it was sent and other values as JSON.  A field
    named like a staging column (such as ``source``) gets an underscore appended.
    """
    taken, columns = {c.lower() for c in STAGE_COLUMNS}, []
    for row in added_fields(spark, layout).orderBy("field").collect():  # a table's columns, not its rows
        name = row.field
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        columns.append(F.try_variant_get(F.col(_FIELDS)[row.field], "$", row.type).alias(name))
    return read_table_rows(spark, layout.table(GROWN)).select(*STAGE_COLUMNS, *columns)


def stage_new_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Stage the rides with every field that their messages hold; returns the columns added."""
    layout, inputs = LakehouseLayout(new_run_dir(spark, "grown-staging")), Inputs.from_folder(root)
    run_landing(spark, inputs, layout)
    run_grown_staging(spark, inputs, layout)
    return added_fields(spark, layout)


_KNOWN = ", ".join(f"'{c}'" for c in RIDE_COLUMNS)

NEW_PAYLOAD_FIELDS_SQL = f"""
WITH msg AS (SELECT row_number() OVER () AS id, decode(value) AS txt, "timestamp" FROM ride_messages),
obj AS (SELECT id, "timestamp", txt FROM msg WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
field AS (SELECT o.id, o."timestamp", translate(e.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field,
                 e.type, CAST(e.value AS VARCHAR) AS txt
          FROM obj o, json_each(o.txt) e WHERE e.type <> 'NULL'),
kinds AS (SELECT *, CASE WHEN type = 'BOOLEAN' THEN 'boolean'
                         WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS BIGINT) IS NOT NULL THEN 'bigint'
                         WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'double' ELSE 'string' END AS kind
          FROM field WHERE field NOT IN ({_KNOWN}))
SELECT field,
       CASE WHEN bool_and(kind = 'boolean') THEN 'boolean' WHEN bool_and(kind = 'bigint') THEN 'bigint'
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS type,
       min("timestamp") AS first_timestamp, count(DISTINCT id) AS messages
FROM kinds GROUP BY field
"""
