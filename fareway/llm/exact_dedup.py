"""Exact deduplication by a tree merge of digest runs.

Every input partition yields one run: a row for each distinct text in it, with
the best document so far.  Runs are merged in rounds; a round joins FAN_IN
neighbouring runs, so a text that fills a third of the table has already
shrunk to one row for each run before anything meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.workspace import materialize, new_run_dir, read_table

FAN_IN = 16
BLANKS = " \t\n\x0b\f\r"

# A second, independent hash and the length stand beside SHA-256, so a merge
# only ever joins texts that agree in all three.
IDENTITY = ["text_sha256", "check_hash", "n_bytes"]


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs, line ends, form feeds and vertical tabs."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def digest_rows(docs: DataFrame, number: str | None = None) -> DataFrame:
    """One narrow row per document: row number (or the column ``number``), length, digests and its run."""
    whole = F.coalesce("text", F.lit(""))
    return (
        docs.select(
            (F.col(number) if number else F.monotonically_increasing_id()).alias("row_number"),
            "doc_id",
            F.char_length(whole).cast("long").alias("length"),
            without_blanks(whole).alias("plain"),
            F.spark_partition_id().cast("long").alias("run"),
        )
        .select(
            "row_number", "doc_id", "length", "run",
            F.sha2("plain", 256).alias("text_sha256"),
            F.xxhash64("plain").alias("check_hash"),
            F.octet_length("plain").alias("n_bytes"),
        )
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """The document to keep and the group size of every distinct text."""
    last_run = digests.agg(F.max("run")).first()[0] or 0
    preferred = F.struct(
        (-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number"
    )
    runs = digests.groupBy("run", *IDENTITY).agg(F.min(preferred).alias("best"), F.count("*").alias("group_size"))
    while last_run > 0:
        last_run //= FAN_IN
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *IDENTITY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def mark_copies(docs: DataFrame, number: str | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the document that stands for its text.

    Texts are equal when they agree after deleting blanks.  The longest
    original text stays, then the smallest doc_id; a null doc_id comes last.
    A null text counts as empty.  Of rows repeated with the same doc_id and
    text, exactly one is kept.  ``row_number`` numbers the rows, or repeats the
    column ``number`` that does.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    digests = materialize(digest_rows(docs, number), new_run_dir(spark, "digests"))
    return digests.join(merge_runs(digests), IDENTITY).select(
        "row_number",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_number") == F.col("best.row_number")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    spark = docs.sparkSession
    row = "row_number"
    while row in docs.columns:
        row = f"_{row}"
    # Numbers are stored with the rows, as a second read could number them otherwise.
    numbered = materialize(
        docs.withColumn(row, F.monotonically_increasing_id()), new_run_dir(spark, "numbered")
    )
    kept = mark_copies(numbered, row).where("kept").select(F.col("row_number").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def documents_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return mark_copies(read_table(spark, root, "documents")).drop("row_number")


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST)
"""
