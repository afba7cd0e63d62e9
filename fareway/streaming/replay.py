"""Repair quarantined messages and stage their rides again.

Landed messages and the quarantine stay as they are.  Repaired copies go to a
table of their own, which the model's stream reads beside the landed messages,
so their rides reach staging and every maintained table in the usual way.  They
outlast a rebuild.  A message that has a repaired copy is never replayed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.payload import decode_payload, json_objects, with_repaired_payload
from fareway.plans.quality import QUARANTINE_COLUMNS
from fareway.schemas import REPAIRED_SCHEMA
from fareway.streaming.appended import read_table_rows
from fareway.streaming.keyed import read_if_there
from fareway.streaming.lakehouse import (
    GOLD_TABLES, REPAIRED, Inputs, LakehouseLayout, run_lakehouse, run_model, table_rows,
)
from fareway.workspace import materialize, new_run_dir

# What identifies a message; landed copies of one message agree in it.
MESSAGE_KEY = ["topic", "partition", "offset"]
_REPAIRABLE = ["missing_field", "wrong_type"]


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages with ``rides``, their repaired payload or null, and its ``ride_id``."""
    text = F.when(F.col("reason").isin(*_REPAIRABLE), decode_payload("value"))
    repaired = with_repaired_payload(quarantined.withColumn("_text", text), "_text", "rides").drop("_text")
    return json_objects(repaired, "rides", "_ride", "ride_id: string").withColumn("ride_id", F.col("_ride.ride_id")).drop("_ride")


def replay_quarantine(
    spark: SparkSession, inputs: Inputs, layout: LakehouseLayout, tables: list[str] | None = None
) -> DataFrame:
    """Stage the repaired rides of all quarantined messages not replayed yet, and bring ``tables`` up to date.

    Returns a row per quarantined row: whether its message can be repaired,
    the ride's id, and whether staging lacked that ride before.
    """
    base = f"{layout.base}/replays/{uuid.uuid4().hex}"
    messages = materialize(repair_messages(read_table_rows(spark, layout.table("quarantine"))), f"{base}/messages")
    ids = messages.where("ride_id is not null").select("ride_id").distinct()
    staged = table_rows(spark, layout, "stg_rides").select("ride_id")
    known = staged.join(ids, "ride_id", "left_semi").distinct().withColumn("_known", F.lit(True))
    report = messages.join(known, "ride_id", "left").select(
        *QUARANTINE_COLUMNS, F.col("rides").isNotNull().alias("repaired"), "ride_id",
        (F.col("ride_id").isNotNull() & F.col("_known").isNull()).alias("new_ride"),
    )
    report = materialize(report, f"{base}/report")  # before staging changes

    copies = messages.where("rides is not null").withColumns({"value": F.col("rides").cast("binary"), "repaired": F.lit(True)})
    earlier = read_if_there(spark, layout.table(REPAIRED))
    if earlier is not None:
        copies = copies.join(earlier.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    if not copies.isEmpty():
        copies.select(*REPAIRED_SCHEMA.fieldNames()).write.mode("append").parquet(layout.table(REPAIRED))
    run_model(spark, inputs, layout, tables)
    return report


def replay_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Run a new lakehouse over all input, then repair and replay the messages it quarantined."""
    inputs, layout = Inputs.from_folder(root), LakehouseLayout(new_run_dir(spark, "replay"))
    run_lakehouse(spark, inputs, layout, ["quarantine", *GOLD_TABLES])
    return replay_quarantine(spark, inputs, layout)
