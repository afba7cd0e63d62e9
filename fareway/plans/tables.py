"""Jobs that write tables: lookup refresh and the one-time backfill snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schemas import LOOKUP_TABLES
from fareway.sources.changefeed import load_once, snapshot
from fareway.sources.tables import snapshot_write
from fareway.workspace import new_run_dir, read_table


def refresh_lookups_into(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Overwrite each lookup table under ``target`` with its current snapshot.

    Rows and schema are replaced whole; duplicates and nulls are copied as
    they are.  Returns one row per lookup with the rows written.  Refresh
    between incremental runs, never under a running stream.
    """
    counts = []
    for name in LOOKUP_TABLES:
        written = snapshot_write(read_table(spark, root, name), f"{target}/{name}")
        counts.append(written.select(F.lit(name).alias("lookup_table"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def refresh_lookups(spark: SparkSession, root: str) -> DataFrame:
    return refresh_lookups_into(spark, root, new_run_dir(spark, "lookups"))


def backfill_snapshot_into(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Current backfill contents from its change feed, stored only if absent."""
    return load_once(snapshot(read_table(spark, root, "ride_backfill")), target)


def backfill_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return backfill_snapshot_into(spark, root, new_run_dir(spark, "backfill-snapshot"))


_LAST_RESET = """
resets AS (SELECT ride_id, max(_commit_version) AS rv FROM ride_backfill
           WHERE _change_type IN ('delete', 'update_postimage') GROUP BY ride_id)"""

BACKFILL_SNAPSHOT_SQL = f"""
WITH {_LAST_RESET},
posts AS (SELECT DISTINCT ON (ride_id, _commit_version) * FROM ride_backfill WHERE _change_type = 'update_postimage'),
cand AS (SELECT * FROM ride_backfill WHERE _change_type = 'insert' UNION ALL SELECT * FROM posts)
SELECT c.* EXCLUDE (_change_type, _commit_version, _commit_timestamp), c._commit_version AS last_commit_version
FROM cand c LEFT JOIN resets r ON c.ride_id = r.ride_id
WHERE (c._change_type = 'insert' AND (r.rv IS NULL OR c._commit_version > r.rv))
   OR (c._change_type = 'update_postimage' AND c._commit_version = r.rv)
"""

BACKFILL_APPEND_ONLY_FEED_SQL = """
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM ride_backfill
WHERE _change_type = 'insert'
  AND _commit_version NOT IN (SELECT _commit_version FROM ride_backfill WHERE _change_type <> 'insert')
"""

REFRESH_LOOKUPS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS lookup_table, count(*) AS row_count FROM {n}" for n in LOOKUP_TABLES)
