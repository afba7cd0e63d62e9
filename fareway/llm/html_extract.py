"""Extract the main text of web pages with boosted trees over their elements.

The trees give every block element the odds of holding main text.  Decoding
then picks the likeliest set of blocks in which no block is kept without the
ones around it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.boosted_trees import BoostedTrees, grow
from fareway.llm.page_blocks import Block, block_features, parse_page
from fareway.llm.shipping import ship_by_value
from fareway.llm.training_pages import training_page
from fareway.workspace import read_table

TRAINING_PAGES = 500


def holds_main_text(blocks: list[Block]) -> np.ndarray:
    """1 for blocks of the marked main text and those around them."""
    number = {id(b): k for k, b in enumerate(blocks)}
    held = np.array([b.main for b in blocks], float)
    for k in range(len(blocks) - 1, 0, -1):
        held[number[id(blocks[k].parent)]] = max(held[number[id(blocks[k].parent)]], held[k])
    return held


def train_on_layouts(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Trees grown on made-up pages of many layouts."""
    rng = random.Random(seed)
    parsed = [parse_page(training_page(rng)).blocks for _ in range(pages)]
    return grow(np.vstack([block_features(b) for b in parsed]), np.concatenate([holds_main_text(b) for b in parsed]))


def kept_blocks(blocks: list[Block], odds: list[float]) -> list[bool]:
    """The likeliest choice in which every kept block lies in kept blocks."""
    number = {id(b): k for k, b in enumerate(blocks)}
    best = list(odds)  # of the block with the best of what lies in it
    for k in range(len(blocks) - 1, 0, -1):
        best[number[id(blocks[k].parent)]] += max(0.0, best[k])
    kept = [best[0] > 0]
    for k in range(1, len(blocks)):
        kept.append(kept[number[id(blocks[k].parent)]] and best[k] > 0)
    return kept


def main_text(pieces: list[tuple[int, str]], kept: list[bool]) -> str:
    """Text of the kept blocks; white space and borders of blocks become one space."""
    parts, last = [], 0
    for block, text in pieces:
        if block != last:
            parts.append(" ")
            last = block
        if kept[block]:
            parts.append(text)
    return " ".join("".join(parts).split())


def extractor(trees: BoostedTrees) -> Column:
    """A column function from HTML to main text."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts = []
            for k in range(0, len(pages), 200):
                parsed = [parse_page(html or "") for html in pages[k : k + 200].to_pylist()]
                odds = trees.log_odds(np.vstack([block_features(p.blocks) for p in parsed])).tolist()
                start = 0
                for page in parsed:
                    end = start + len(page.blocks)
                    texts.append(main_text(page.pieces, kept_blocks(page.blocks, odds[start:end])))
                    start = end
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``pages`` (html) with the main text of each as ``text``.

    A null or empty page, and one without main text, gives an empty text.
    Broken markup is read as far as it makes sense.  An existing column
    ``text`` is replaced; repeated rows give equal texts.
    """
    return pages.withColumn("text", extractor(trees or train_on_layouts())("html"))


def pages_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    extracted = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


ship_by_value(__name__)
