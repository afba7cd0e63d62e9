"""Group the words of a corpus with their spelling variants.

Two words are near if one edit (an inserted, deleted or replaced code point)
turns one into the other.  The shorter word of a pair is cut into two disjoint
chunks, one of which every single edit leaves whole; the longer one offers its
grams of that length.  The chunk stands at the same place in the longer word
or one further, so a join on gram and place finds every pair, and the edit
distance confirms it.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.workspace import materialize, new_run_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
DOMINANCE = 2
HELD_WORDS = 300_000  # counted by a task before they go on to the shuffle


def word_counter():
    """The function that turns a task's texts into words and counts."""

    def count(batches):
        words, held = re.compile(LETTERS).findall, Counter()

        def out():
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                held.update(words((text.as_py() or b"").lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield out()
        if held:
            yield out()

    return count


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for every word in the texts of ``docs`` with enough letters and occurrences.

    Words are runs of letters with A-Z in lower case.  A null text has none,
    repeated rows count each time, and other columns are ignored.
    """
    counted = docs.select(F.encode("text", "UTF-8").alias("text")).mapInArrow(word_counter(), "word string, n long")
    enough = counted.where(F.char_length("word") >= least_letters)
    return enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of ``words`` (word, n) that one edit turns into each other, once."""
    length = F.char_length("word")
    half = F.floor(F.col("length") / 2)

    def piece(which: int, start: Column, size: Column) -> Column:
        return F.struct(F.lit(which).alias("which"), F.substring(F.col("word"), start + 1, size).alias("text"))

    first, second = piece(0, F.lit(0), half), piece(1, half, F.col("length") - half)
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "word", length.alias("length")).select(
        "a", "a_n", "length", F.explode(F.array(first, second)).alias("piece")
    )
    # The grams that can hold a chunk of a word of the same length or one
    # less: the first chunk at its place, the second at its place or, in a
    # longer word, one further.  If the first chunk moved, the second is whole.
    shift = F.char_length("word") - F.col("length")
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), "word", F.explode(F.array(length - 1, length)).alias("length")
    ).select("b", "b_n", "length", F.explode(F.array(first, piece(1, half + shift, F.col("length") - half))).alias("piece"))
    candidates = chunks.join(grams, ["length", "piece"])
    # Words of equal length meet twice, and words with both chunks whole too.
    once = (F.char_length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    again = (F.col("piece.which") == 1) & F.startswith("b", F.substring("a", F.lit(1), half))
    return candidates.where(once & ~again & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): where its chain of forms ends.

    Every round doubles the length of the chains that have been followed.
    """
    folder = new_run_dir(forms.sparkSession, "roots")
    reached = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    turn = 0
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        further = materialize(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/{turn}",
        )
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every row of ``words`` (word, n) with its usual form and the root of its group.

    A word's ``form`` is its most frequent near word (then the first in
    code-point order) if that occurs at least ``dominance`` (2 or more) times
    as often as the word itself, else null.  ``root`` is where following the
    forms ends: the word itself if it has none.  ``n_near`` counts near words
    and ``form_n`` is the form's count.  Words must be distinct and have at
    least two letters; an empty table gives an empty result.
    """
    if dominance < 2:
        raise ValueError("forms must be more frequent than their variants")
    folder = new_run_dir(words.sparkSession, "spelling")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    pairs = near_words(words)
    both = pairs.select(
        F.explode(F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
        )).alias("pair")
    ).select("pair.*")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = both.groupBy("word").agg(best.alias("best"), F.count("*").alias("n_near"))
    usual = F.col("best.form_n") >= dominance * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form_n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


ship_by_value(__name__)
