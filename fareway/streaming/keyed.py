"""Keyed tables maintained by streams on plain Parquet.

Each micro-batch appends its rows or its reduced changes to a log, in a folder
of its own that a replay overwrites.  After a run what is new in the log is merged
once into the table.  A table is split into buckets by its key, and each merge
writes new folders for the buckets that changed and nothing else.  A note says
which folders make up the table and which micro-batch they reach.  Only noted
folders are ever read, so a merge that broke off changes nothing and is done
again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
BUCKET = "bucket"
BUCKETS = 16
# A bucket in more folders than this is written anew, in one.
MOST_FOLDERS = 16
# Stored tables take about half the space that they have with Parquet's default.
COMPRESSION = "zstd"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows; a replay replaces them."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id), compression=COMPRESSION)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """One micro-batch's rows, without looking at any other batch."""
    return spark.read.parquet(batch_folder(path, batch_id))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None where there is none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class TableNote:
    """The micro-batch a table reaches, its columns, and the folders of each bucket."""

    reached: int
    buckets: int
    schema: str
    folders: dict[int, list[str]]


def read_note(spark: SparkSession, target: str, upto: int | None = None) -> TableNote | None:
    """The newest note of a table (that reaches at most ``upto``), or None before its first merge."""
    notes = read_if_there(spark, f"{target}/notes")
    if notes is not None and upto is not None:
        notes = notes.where(F.col("reached") <= upto)
    row = None if notes is None else notes.orderBy(F.desc("reached")).first()
    return None if row is None else TableNote(row.reached, row.buckets, row.schema, row.folders)


def _write_note(spark: SparkSession, target: str, note: TableNote) -> None:
    folders = [x for b, names in sorted(note.folders.items()) for x in (F.lit(b), F.array(*[F.lit(n) for n in names]))]
    spark.range(1).select(
        F.lit(note.reached).cast("long").alias("reached"), F.lit(note.buckets).alias("buckets"),
        F.lit(note.schema).alias("schema"),
        (F.create_map(*folders) if folders else F.create_map()).cast("map<int,array<string>>").alias("folders"),
    ).write.mode("append").parquet(f"{target}/notes")


def _read_buckets(spark: SparkSession, target: str, part: str, note: TableNote, only: set[int] | None = None) -> DataFrame:
    chosen = note.folders if only is None else only & note.folders.keys()
    paths = [f"{target}/{part}/{name}/{BUCKET}={b}" for b in chosen for name in note.folders[b]]
    if part == "rows":
        return spark.read.schema(note.schema).parquet(*paths) if paths else spark.createDataFrame([], note.schema)
    return spark.read.parquet(*paths)


@contextmanager
def unsorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for every bucket meanwhile, instead of sorting (and spilling) their rows by bucket."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), BUCKETS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_buckets(df: DataFrame, keys: list[str], buckets: int, path: str) -> set[int]:
    """Write rows by bucket; return the buckets written."""
    bucketed = df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    # Each task writes its rows of every bucket: dealing them out by bucket would shuffle the whole table again.
    bucketed.write.partitionBy(BUCKET).parquet(path, compression=COMPRESSION)
    files = df.sparkSession.read.schema(f"{BUCKET} int").parquet(path).inputFiles()
    return {int(b) for f in files for b in re.findall(rf"/{BUCKET}=(\d+)/", f)}


def read_snapshot(
    spark: SparkSession, target: str, reduce: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """A maintained table as its newest note has it.

    A table merged with ``keep_versions`` needs its ``reduce`` here as well.
    """
    note = read_note(spark, target)
    if note is None:
        raise FileNotFoundError(f"no finished merge in {target}")
    derived = read_if_there(spark, f"{target}/derived-columns")
    if derived is None:
        rows = _read_buckets(spark, target, "rows", note)
        return reduce(rows) if reduce and any(len(names) > 1 for names in note.folders.values()) else rows
    return _read_buckets(spark, target, "derived", note) if note.folders else derived


def added_rows(spark: SparkSession, target: str, since: int | None) -> tuple[DataFrame, DataFrame, int]:
    """A table's stored rows as of micro-batch ``since``, those written after it, and the batch the table reaches.

    Buckets that no merge has touched since then are not read.  Without
    ``since`` there are no earlier rows.
    """
    now = read_note(spark, target)
    if now is None:
        raise FileNotFoundError(f"no finished merge in {target}")
    then = None if since is None else read_note(spark, target, since)
    then = then or TableNote(-1, now.buckets, now.schema, {})
    added = {b: [n for n in names if n not in then.folders.get(b, [])] for b, names in now.folders.items()}
    added = {b: names for b, names in added.items() if names}
    before = _read_buckets(spark, target, "rows", then, set(added))
    return before, _read_buckets(spark, target, "rows", replace(now, folders=added)), now.reached


def merge_changes(
    spark: SparkSession,
    log_path: str,
    target: str,
    reduce: Callable[[DataFrame], DataFrame],
    keys: list[str],
    derive: Callable[[DataFrame], DataFrame] | None = None,
    first_by: Column | None = None,
    buckets: int = BUCKETS,
    changes_of: Callable[[DataFrame], DataFrame] | None = None,
    keep_versions: bool = False,
    newest: int | None = None,
) -> set[int]:
    """Merge the changes logged since the last merge; return the buckets written.

    The log holds changes, or rows of any kind with the ``keys`` that
    ``changes_of`` turns into changes.  ``newest`` is its newest micro-batch,
    where that is known; the log is searched for it otherwise.

    ``reduce`` takes stored rows and changes alike and returns rows of the
    same columns.  ``keys`` deal rows to buckets, so rows that are reduced
    together must agree in them.

    With ``derive`` the reduced rows are kept, and the table read is what
    ``derive`` makes of them.  This suits histories, where a late change can
    alter what was derived before: all of a changed bucket is derived again.

    With ``first_by`` a key keeps its first row in that order.  New keys are
    appended beside the bucket's other folders; the bucket is only written anew
    if an earlier row of a known key came late.

    With ``keep_versions`` changes are appended beside the earlier rows of their
    keys, and ``reduce`` folds them when the table is read.  This suits tables
    where every merge changes keys in most buckets.
    """
    log = read_if_there(spark, log_path)
    if log is None:
        return set()
    note = read_note(spark, target)
    fresh = log if note is None else log.where(F.col(BATCH_COLUMN) > note.reached)
    last = fresh.agg(F.max(BATCH_COLUMN)).first()[0] if newest is None else newest
    if note is not None and (last is None or last <= note.reached):
        return set()
    changes = (changes_of or reduce)(fresh.drop(BATCH_COLUMN))
    name = uuid.uuid4().hex
    if note is None:
        note = TableNote(-1, buckets, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema.fields), {})
        if derive:
            derive(changes.limit(0)).write.parquet(f"{target}/derived-columns")
        written = _write_buckets(changes, keys, buckets, f"{target}/rows/{name}")
        folders = {b: [name] for b in written}
    elif keep_versions:
        written = _write_buckets(changes, keys, note.buckets, f"{target}/rows/{name}")
        folders = note.folders | {b: [*note.folders.get(b, []), name] for b in written}
        anew = {b for b in written if len(folders[b]) > MOST_FOLDERS}
        if anew:
            rows, name = _read_buckets(spark, target, "rows", replace(note, folders=folders), anew), uuid.uuid4().hex
            _write_buckets(reduce(rows), keys, note.buckets, f"{target}/rows/{name}")
            folders |= {b: [name] for b in anew}
    else:
        # The keys of the log's rows say which stored keys to look at, so the changes are worked out only once.
        logged = changes if first_by is None else fresh.select(*keys).dropna()
        bucket = F.pmod(F.xxhash64(*keys), F.lit(note.buckets)).cast("int")
        touched = {r[0] for r in logged.select(bucket).distinct().collect()}  # at most all buckets
        folders, anew = dict(note.folders), touched
        if first_by is not None:
            stored = _read_buckets(spark, target, "rows", note, touched).select(*keys, first_by.alias("_known"))
            # Few changes are sent to the stored keys, so that these need not be shuffled.
            known = stored.join(logged.distinct(), keys, "left_semi")
            added = changes.join(known, keys, "left").where(F.col("_known").isNull() | (first_by < F.col("_known")))
            added = added.withColumn("_late", F.col("_known").isNotNull()).drop("_known")
            touched = _write_buckets(added, keys, note.buckets, f"{target}/rows/{name}")
            folders |= {b: [*folders.get(b, []), name] for b in touched}
            late = spark.read.parquet(f"{target}/rows/{name}").where("_late") if touched else None
            anew = {r[0] for r in late.select(BUCKET).distinct().collect()} if touched else set()
            anew |= {b for b in touched if len(folders[b]) > MOST_FOLDERS}
            if anew:  # a key has one stored row, so rows that an earlier one replaces are left out and nothing is reduced
                rows = _read_buckets(spark, target, "rows", note, anew).join(late.select(*keys), keys, "left_anti")
                new = _read_buckets(spark, target, "rows", replace(note, folders={b: [name] for b in anew}))
                rows = new.unionByName(rows)
        else:
            rows = _read_buckets(spark, target, "rows", note, touched)
            rows = reduce(rows.unionByName(changes.select(*rows.columns)))
        if anew:
            name = uuid.uuid4().hex
            _write_buckets(rows, keys, note.buckets, f"{target}/rows/{name}")
            folders |= {b: [name] for b in anew}
        written = touched | anew
    # Batches without any change leave no number; the next one has a higher one.
    reached = TableNote(-1 if last is None else last, note.buckets, note.schema, folders)
    if derive and written:
        rows = _read_buckets(spark, target, "rows", reached, written)
        _write_buckets(derive(rows), keys, note.buckets, f"{target}/derived/{name}")
    _write_note(spark, target, reached)
    return written
