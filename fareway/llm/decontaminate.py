"""Find passages of test questions inside documents with one Aho-Corasick automaton.

Texts are normalised to words: ASCII letters in lower case, digits and every
character beyond ASCII.  Each word of the questions gets a code of the same
few characters, so the automaton runs over a short string and its matches are
word positions, which map back to places in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.workspace import materialize, new_run_dir, read_table

WINDOW_WORDS = 10
# Questions with more words are searched for block by block, each with an
# automaton of its own.
BLOCK_WORDS = 500_000
# Characters in use: a node of the automaton goes through its branches one by one.
DIGITS = 250

# Every byte keeps its place: capitals turn into small letters, what stands between words into spaces.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")]))),
    ("items", pa.list_(pa.string())),
])
FOUND_TYPE = (
    "n_words long, spans array<struct<first: long, last: long, start: long, end: long>>, items array<string>"
)


def word_list(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(NORMAL).split()


class WordCodes(dict):
    """A code of ``width`` characters per question word; all other words share one of NULs."""

    def __init__(self, words):
        self.width, numbers = 1, sorted(words)
        while DIGITS**self.width < len(numbers):
            self.width += 1
        for number, word in enumerate(numbers):
            self[word] = "".join(chr(number // DIGITS**k % DIGITS + 1) for k in range(self.width))

    def __missing__(self, word):
        return "\0" * self.width


def build_automaton(items: list[tuple[str, bytes]], window: int):
    """Word codes and the automaton over all windows; a match gives window length and items."""
    import ahocorasick

    listed, windows = [(item_id, word_list(text)) for item_id, text in items], defaultdict(set)
    codes = WordCodes({word for _, words in listed for word in words})
    for item_id, words in listed:
        coded = [codes[word] for word in words]
        for k in range(max(1, len(coded) - window + 1) if coded else 0):
            windows["".join(coded[k : k + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for coded, item_ids in windows.items():
        automaton.add_word(coded, (len(coded) // codes.width, item_ids))
    if windows:
        automaton.make_automaton()
    return codes, automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges (first, last) joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def in_original(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with their code point offsets in the original text."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    spans = []
    for first, last in ranges:
        start = len(text[: places[first][0]].decode())
        end = start + len(text[places[first][0] : places[last][1]].decode())
        spans.append({"first": first, "last": last, "start": start, "end": end})
    return spans


def passage_finder(items: list[tuple[str, bytes]], window: int) -> Column:
    """A column function from UTF-8 text to its words, matching spans and items."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, automaton = build_automaton(items, window)
        for texts in batches:
            rows = []
            for text in texts:
                text = text.as_py() or b""
                words = word_list(text)
                coded = "".join(map(codes.__getitem__, words))
                ranges, hit_items = [], set()
                for end, (length, item_ids) in automaton.iter(coded) if len(automaton) else ():
                    last, rest = divmod(end + 1, codes.width)
                    if not rest:  # else it begins inside a word's code
                        ranges.append((last - length, last - 1))
                        hit_items |= item_ids
                spans = in_original(text, merged(ranges)) if ranges else []
                rows.append({"n_words": len(words), "spans": spans, "items": sorted(hit_items)})
            yield pa.array(rows, FOUND)

    return F.arrow_udf(find, FOUND_TYPE)


def question_blocks(questions: DataFrame, window: int, block_words: int) -> tuple[DataFrame, int]:
    """Questions as (block, item_id, text) in blocks of about ``block_words`` words at most, and the number of blocks.

    A long question is cut into pieces that overlap by one word less than a window.
    """

    def cut(batches):
        step = max(1, block_words // 2)
        for batch in batches:
            rows = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_list(text)
                for k in range(0, max(1, len(words) - window + 1) if words else 0, step):
                    piece = words[k : k + step + window - 1]
                    rows.append((item_id, b" ".join(piece), len(piece)))
            if rows:
                kinds = pa.string(), pa.binary(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["item_id", "text", "n_words"])

    named = questions.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.encode("text", "UTF-8").alias("text")
    )
    pieces = materialize(
        named.mapInArrow(cut, "item_id string, text binary, n_words long"), new_run_dir(questions.sparkSession, "questions")
    )
    words = pieces.agg(F.sum("n_words")).first()[0] or 0
    # Blocks are dealt by hash, so several are planned half full.
    blocks = 1 if words <= block_words else -(-2 * words // block_words)
    return pieces.select(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"), "item_id", "text"), blocks


def find_passages(
    docs: DataFrame, questions: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with the passages they share with ``questions`` (item_id, text).

    A window is ``window`` consecutive words of a question, or all of a
    shorter one.  Adds ``n_words``; ``n_hit``, the words inside any occurrence
    of a window; ``hit_spans`` with word and code point ranges; and
    ``hit_items``, the ids as sorted text.  Columns of ``docs`` with these
    names are replaced.  A null text has no words, on either side; a null
    item_id is named by an empty text; repeated rows count once as items;
    empty tables give no hits.  Each block of questions takes one pass over
    the texts, and only one block is in memory at a time.
    """
    pieces, blocks = question_blocks(questions, window, block_words)
    docs = docs.drop("n_words", "n_hit", "hit_spans", "hit_items")

    def search(rows: DataFrame, block: int) -> DataFrame:
        items = [(r.item_id, bytes(r.text)) for r in pieces.where(F.col("block") == block).collect()]
        return rows.withColumn("_found", passage_finder(items, window)(F.encode("text", "UTF-8")))

    if blocks == 1:
        found = search(docs, 0).withColumns({"hit_spans": F.col("_found.spans"), "hit_items": F.col("_found.items")})
    else:
        folder = new_run_dir(docs.sparkSession, "passages")
        # Numbers are stored with the rows, as another read could number them otherwise.
        numbered = materialize(docs.withColumn("_number", F.monotonically_increasing_id()), f"{folder}/documents")
        for block in range(blocks):
            hits = search(numbered.select("_number", "text"), block).select("_number", "_found")
            # The first pass also counts the words of every document.
            hits.where((F.size("_found.items") > 0) | F.lit(block == 0)).write.parquet(f"{folder}/hits/block={block}")
        gathered = docs.sparkSession.read.parquet(f"{folder}/hits").groupBy("_number").agg(
            F.struct(F.max("_found.n_words").alias("n_words")).alias("_found"),
            F.flatten(F.collect_list("_found.spans")).alias("hit_spans"),  # at most one list for each block
            F.flatten(F.collect_list("_found.items")).alias("hit_items"),
        )
        found = numbered.join(gathered, "_number").drop("_number")
    positions = F.flatten(F.transform("hit_spans", lambda s: F.sequence(s["first"], s["last"])))
    return found.select(
        *docs.columns, F.col("_found.n_words").alias("n_words"), "hit_spans",
        F.array_sort(F.array_distinct("hit_items")).alias("hit_items"),
        F.size(F.array_distinct(positions)).cast("long").alias("n_hit"),
    )


def documents_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = find_passages(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


ship_by_value(__name__)
