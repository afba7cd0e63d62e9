"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix at the borders of its
units (words, and single characters between them).  One match of the repeated
unit keeps the end of every repetition, which gives the number of units and
both places to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.workspace import read_table

# Possessive, so that a long text needs no memory for backtracking.
UNITS = r"([A-Za-z]++|[^A-Za-z])*+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

CUT = "n long, prefix string, middle string, suffix string"


def cutter():
    """A column function from (text, number, number) to the text's parts and number of units."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        whole = regex.compile(UNITS).fullmatch
        for texts, firsts, seconds in batches:
            rows = []
            for text, first, second in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
                text = text.as_py()
                ends = whole(text).ends(1)
                n = len(ends)
                low, high = sorted((first % (n + 1), second % (n + 1)))
                a, b = (ends[k - 1] if k else 0 for k in (low, high))
                rows.append({"n": n, "prefix": text[:a], "middle": text[a:b], "suffix": text[b:]})
            yield pa.array(rows, pa.struct([("n", pa.int64()), *((c, pa.string()) for c in ("prefix", "middle", "suffix"))]))

    return F.arrow_udf(cut, CUT)


def drawn(doc_id: str, seed: int, place: int) -> Column:
    """One of eight numbers below 2**32 drawn for a document by its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; ``output`` has a mark before each part.  A text stays
    plain, without parts, if it is empty, holds a mark itself or is among the
    ``plain_percent`` drawn.  A null text counts as empty.  All draws depend on
    ``seed`` and doc_id alone, so repeated rows get the same output, and so do
    all rows without an id if their texts agree.  Other columns are ignored;
    an empty table gives an empty result.  A task holds one text at a time
    besides its batch, with about 40 bytes for each unit.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = rows.withColumn("parts", cutter()("text", drawn("doc_id", seed, 0), drawn("doc_id", seed, 1)))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (drawn("doc_id", seed, 2) % 100 >= 100 - plain_percent)
    suffix_first = drawn("doc_id", seed, 3) % 100 < suffix_first_percent
    prefix, suffix, middle = (
        F.concat(F.lit(mark), F.col(f"parts.{part}"))
        for mark, part in ((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle"))
    )
    form = F.col("form")
    return cut.withColumn(
        "form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm")
    ).select(
        "doc_id", "text", F.col("parts.n").alias("n"), "form",
        *[
            F.when(form != "plain", F.char_length(f"parts.{part}").cast("long")).alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ],
        F.when(form == "plain", F.col("text")).when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    )


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first is what stands before the first mark: nothing
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    )


def documents_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document prepared for filling in its middle."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"),
    )


ship_by_value(__name__)
