"""Publish what changed: one message per ride that is new or differs from its last published state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.rides import ride_json
from fareway.plans.staging import STAGE_RIDES_SQL
from fareway.schemas import RIDE_COLUMNS
from fareway.streaming.keyed import COMPRESSION, added_rows, read_if_there
from fareway.streaming.lakehouse import MAINTAINED, LakehouseLayout
from fareway.streaming.maintenance import run_weekly
from fareway.workspace import materialize, new_run_dir


def state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(ride_id, change, changed_fields, value) for every ride of ``after`` that ``before`` lacks or holds with other fields.

    ``change`` is ``new`` or ``changed``; ``value`` is the new state as JSON.
    Nulls are equal.  Both tables have one row for each ride.
    """
    old = before.select("ride_id", F.struct(*RIDE_COLUMNS).alias("_old"))
    both = after.select(*RIDE_COLUMNS).join(old, "ride_id", "left")
    known = F.col("_old").isNotNull()
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in RIDE_COLUMNS])
    compared = both.withColumn("changed_fields", F.when(known, differing))
    return compared.where(F.col("changed_fields").isNull() | (F.col("changed_fields") != "")).select(
        "ride_id", F.when(known, "changed").otherwise("new").alias("change"), "changed_fields", ride_json().alias("value")
    )


def publish_changes(spark: SparkSession, layout: LakehouseLayout, label: str) -> None:
    """Write the rides that changed since the last publication to a folder of messages named by ``label``.

    The state last published is the table as it was then, which its notes
    still name, so nothing is stored twice.  What was published counts once
    it is noted: a run that broke off writes its messages again in the same
    folder, and repeating a finished one adds nothing.
    """
    published = f"{layout.base}/published"
    notes = read_if_there(spark, f"{published}/notes")
    since = None if notes is None else notes.agg(F.max("reached")).first()[0]
    stored, added, reached = added_rows(spark, layout.table("ride_current_state"), since)
    if since == reached:
        return
    # Most rides are new or stay as they are: only the ids of stored rides are compared, not their rows.
    known = stored.select("ride_id").join(added.select("ride_id"), "ride_id", "left_semi").distinct()
    known = materialize(known, f"{published}/known/run={label}")
    fold = MAINTAINED["ride_current_state"].reduce
    earlier = stored.join(known, "ride_id", "left_semi")
    changes = state_changes(fold(earlier), fold(earlier.unionByName(added)))
    changes.write.mode("overwrite").parquet(f"{published}/messages/run={label}", compression=COMPRESSION)
    note = spark.range(1).select(F.lit(reached).cast("long").alias("reached"))
    note.write.mode("append").parquet(f"{published}/notes")


def published_messages(spark: SparkSession, layout: LakehouseLayout) -> DataFrame:
    """All messages published so far, with the ``run`` that published each."""
    return spark.read.parquet(f"{layout.base}/published/messages")


def publish_ride_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run a new lakehouse week after week and publish after each run what it changed."""
    base = new_run_dir(spark, "published")
    layout = run_weekly(
        spark, root, base, ["ride_current_state"], lambda lake, week: publish_changes(spark, lake, week)
    )
    return published_messages(spark, layout).select(
        F.col("run").cast("date").alias("week"), "ride_id", "change", "changed_fields", "value"
    )


_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in RIDE_COLUMNS)

# Without the messages themselves.
RIDE_CHANGES_SQL = f"""
WITH s AS (SELECT *, CAST(date_trunc('week', CAST(arrival AS DATE)) AS DATE) AS week FROM ({STAGE_RIDES_SQL})
           WHERE ride_id IS NOT NULL),
last AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY ride_id, week ORDER BY arrival DESC, source = 'live' DESC,
         "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1),
c AS (SELECT week, ride_id, CASE WHEN lag(week) OVER w IS NULL THEN 'new' ELSE 'changed' END AS change,
             CASE WHEN lag(week) OVER w IS NOT NULL THEN concat_ws(',', {_DIFFERING}) END AS changed_fields
      FROM last WINDOW w AS (PARTITION BY ride_id ORDER BY week))
SELECT * FROM c WHERE changed_fields IS NULL OR changed_fields <> ''
"""
