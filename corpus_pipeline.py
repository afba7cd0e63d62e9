"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, root), where ``docs`` is what the stage before
kept and ``root`` the folder with the labels and benchmark tables.  All but
the last return rows of ``documents`` with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.decontaminate import find_passages
from fareway.llm.exact_dedup import drop_copies
from fareway.llm.near_duplicates import drop_near_duplicates
from fareway.llm.packing import pack_documents
from fareway.llm.quality import learn_quality, score_with
from fareway.llm.tokens import tokenizer_path
from fareway.workspace import materialize, new_run_dir, read_table


def in_one_column(docs: DataFrame) -> DataFrame:
    """Documents as (doc_id, text, document), so that added columns can't replace their own."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no label is there to learn from."""
    model = learn_quality(docs, read_table(spark, root, "labels"))
    if model is None:
        return docs
    return score_with(model, in_one_column(docs)).where("predicted = 1").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = read_table(spark, root, "benchmark")
    return find_passages(in_one_column(docs), benchmark).where("n_hit = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_version),
    ("decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read back."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
