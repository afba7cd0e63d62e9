"""Read a table's change feed: as an append-only source, or as a snapshot.

A change feed has one row per changed row with ``_change_type`` (insert,
update_preimage, update_postimage, delete), ``_commit_version`` and
``_commit_timestamp``.  A commit holds only inserts, only update pairs or
only deletes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.schemas import RIDE_COLUMNS

INSERT = "insert"
DELETE = "delete"
UPDATE_PRE = "update_preimage"
UPDATE_POST = "update_postimage"


def append_only_feed(feed: DataFrame, columns: list[str] | None = None, keep_commit: bool = False) -> DataFrame:
    """Inserted rows of commits that hold nothing but inserts.

    Commits that update or delete are skipped whole, so rewritten rows are
    never replayed into an append-only consumer.  Repeated insert rows stay
    repeated.  The rewriting commits are found with one aggregation over
    commit ids (combined map-side, so a huge commit costs nothing extra)
    and removed with an anti join.  Their ids, a number for each commit, are
    broadcast, so that no row of the feed is shuffled.
    """
    columns = list(columns or RIDE_COLUMNS)
    rewriting = feed.where(F.col("_change_type") != INSERT).select("_commit_version").distinct()
    kept = feed.where(F.col("_change_type") == INSERT).join(F.broadcast(rewriting), "_commit_version", "left_anti")
    extra = ["_commit_version", "_commit_timestamp"] if keep_commit else []
    return kept.select(*columns, *extra)


def snapshot(feed: DataFrame, key: str = "ride_id", columns: list[str] | None = None) -> DataFrame:
    """Current contents of a table rebuilt from its change feed.

    Commits apply in ascending version: an insert adds its row, a delete
    removes every current row with the key, an update replaces every current
    row with the key by one copy of its postimage, and preimages are
    ignored.  So a key's rows are: its last postimage if the last delete or
    update of the key was that update, plus every insert made after that
    last delete or update.  ``last_commit_version`` is the version that last
    added or replaced the row.  One aggregation finds each key's last
    rewrite; a join on the key applies it.
    """
    columns = list(columns or RIDE_COLUMNS)
    ctype = F.col("_change_type")
    resets = (
        feed.where(ctype.isin(DELETE, UPDATE_POST))
        .groupBy(key)
        .agg(F.max("_commit_version").alias("_reset_version"))
    )
    inserts = feed.where(ctype == INSERT)
    posts = feed.where(ctype == UPDATE_POST).dropDuplicates([key, "_commit_version"])
    candidates = inserts.unionByName(posts)
    joined = candidates.join(resets, key, "left")
    version = F.col("_commit_version")
    reset = F.col("_reset_version")
    keep = F.when(ctype == INSERT, reset.isNull() | (version > reset)).otherwise(version == reset)
    return joined.where(keep).select(*columns, version.alias("last_commit_version"))


def load_once(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` below ``path`` unless a load was finished there; read the first finished one.

    A second load with other input keeps the first contents.  A load counts
    only once its folder is noted, so one that broke off is done again.
    """
    spark = df.sparkSession
    notes = f"{path}/loaded"

    def first_load() -> str | None:
        try:
            noted = spark.read.schema("folder string, loaded_at timestamp").parquet(notes)
            return noted.agg(F.min_by("folder", "loaded_at")).first()[0]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    if first_load() is None:
        folder = f"{path}/load-{uuid.uuid4().hex}"
        df.write.format(fmt).save(folder)
        note = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("loaded_at"))
        note.write.mode("append").parquet(notes)
    return spark.read.format(fmt).load(first_load())
