"""Append-only tables with a folder for every micro-batch, and the combining of their small files.

Streams read the batch folders, which never change.  Everything else reads a
combined copy of the older batches, once there is one, and the folders of later
batches.  A note names the newest finished copy and the batch it reaches, so
readers see the same rows before, during and after a copy is made.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.streaming.keyed import BATCH_COLUMN, COMPRESSION, batch_folder, read_if_there, write_batch

COMBINED_FILE_BYTES = 256 << 20
# A table is left as it is while it has at most one file for this many bytes, and one more.
SMALL_FILE_BYTES = 64 << 20


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows, unless an earlier attempt has written all of them.

    A replay then leaves the files as they are, and a stream that has read
    them doesn't meet them again under other names.
    """
    try:
        before = df.sparkSession.read.schema(df.schema).parquet(batch_folder(path, batch_id))
        if before.count() == df.count():
            return
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    write_batch(df, path, batch_id)


def _parts(spark: SparkSession, path: str) -> tuple[list[DataFrame], int]:
    """The newest copy, if there is one, and the later batches; and the batch that the copy reaches."""
    batches, notes = spark.read.parquet(path), read_if_there(spark, f"{path}-combined/notes")
    copy = None if notes is None else notes.orderBy(F.desc("reached")).first()
    if copy is None:
        return [batches], -1
    return [spark.read.parquet(f"{path}-combined/{copy.folder}"), batches.where(F.col(BATCH_COLUMN) > copy.reached)], copy.reached


def read_table_rows(spark: SparkSession, path: str, since: int | None = None) -> DataFrame:
    """All rows of a per-batch table, or only those of the batches after ``since``."""
    if since is not None:
        return spark.read.parquet(path).where(F.col(BATCH_COLUMN) > since).drop(BATCH_COLUMN)
    return reduce(DataFrame.unionByName, [part.drop(BATCH_COLUMN) for part in _parts(spark, path)[0]])


class TableFiles(NamedTuple):
    """How many data files with rows a per-batch table is read from, their size in bytes, and their newest batch."""

    files: int
    size: int
    newest: int


def table_files(spark: SparkSession, path: str) -> TableFiles:
    """The files that a per-batch table is read from."""
    parts, newest = _parts(spark, path)
    count, size = 0, 0
    for part in parts:
        batch = F.col(BATCH_COLUMN) if BATCH_COLUMN in part.columns else F.lit(newest)
        files = part.select("_metadata.file_path", "_metadata.file_size", batch.alias("_batch")).distinct()
        found = files.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0)), F.coalesce(F.max("_batch"), F.lit(newest))).first()
        count, size, newest = count + found[0], size + found[1], found[2]
    return TableFiles(count, size, newest)


def combine_small_files(spark: SparkSession, path: str, found: TableFiles | None = None) -> bool:
    """Copy a per-batch table into few large files; return whether that was needed.

    No row and no batch folder changes, so streams that write and read the
    table go on where they were.  ``found`` are its :func:`table_files`, where
    they are known already.
    """
    files, size, reached = table_files(spark, path) if found is None else found
    if files <= 1 + size // SMALL_FILE_BYTES:
        return False
    parts, _ = _parts(spark, path)
    # Batches that a running stream adds meanwhile belong to the next copy.
    parts[-1] = parts[-1].where(F.col(BATCH_COLUMN) <= reached)
    rows = reduce(DataFrame.unionByName, [part.drop(BATCH_COLUMN) for part in parts])
    folder = uuid.uuid4().hex
    # Each task reads several small files and writes a large one; no row is shuffled.
    rows.coalesce(1 + size // COMBINED_FILE_BYTES).write.parquet(f"{path}-combined/{folder}", compression=COMPRESSION)
    note = spark.range(1).select(F.lit(reached).cast("long").alias("reached"), F.lit(folder).alias("folder"))
    note.write.mode("append").parquet(f"{path}-combined/notes")
    return True
