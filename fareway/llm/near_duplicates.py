"""Group documents that share most of their word shingles.

1. Every distinct shingle set gets a narrow row of band keys, each a hash of
   several minima.  Sets as similar as asked for share a key with near
   certainty, sets that merely share a passage hardly ever do.
2. Sets that share keys form candidate groups; each is compared exactly by a
   signature tree in one task, or block against block if the group is large.
3. The links found make up the final components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.shingles import WordHashes, mixed, shingle_set
from fareway.llm.shipping import ship_by_value
from fareway.llm.signature_tree import groups_of_links
from fareway.workspace import materialize, new_run_dir, read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Two sets of similarity 0.8 agree in all 7 minima of a band with probability
# 0.21.  No two bands share a minimum, so all 90 miss them less than once in a
# billion pairs.
BAND_MINIMA = 7
BANDS = 90
MINIMA = BANDS * BAND_MINIMA
# Larger candidate groups are compared block by block.
BLOCK_SHINGLES = 1_500_000

SKETCH = "doc_id long, n_shingles long, set_digest binary, bands array<long>"


def sketcher(shingle_words: int):
    """The function that turns a task's texts into sketch rows."""

    def sketch(batches):
        rng = np.random.default_rng(11)
        factors = rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
        weights = rng.integers(0, 1 << 63, (BANDS, BAND_MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        words = WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(words.of((text.as_py() or b"").lower().split()), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if not len(shingles):
                    bands.append(None)
                    continue
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                minima = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
                for k in range(0, len(short), 2048):
                    np.minimum(minima, (short[k : k + 2048] * factors[:, None]).min(axis=1), out=minima)
                bands.append(mixed((minima.reshape(BANDS, BAND_MINIMA) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "bands"],
            )

    return sketch


def comparer(shingle_words: int, percent: int):
    """The function that links the documents of each comparison, sorted by its key."""

    def links(held, words):
        ids = [doc_id for doc_id, _ in held]
        label = groups_of_links([shingle_set(words.of(t.lower().split()), shingle_words) for _, t in held], percent)
        first = {}
        return [(first.setdefault(k, doc_id), doc_id) for k, doc_id in zip(label.tolist(), ids)]

    def compare(batches):
        words, key, held = WordHashes(), None, []

        def out(rows):
            a, b = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = []
            for *row_key, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if row_key != key:
                    rows += links(held, words) if held else []
                    key, held = row_key, []
                held.append((doc_id, text))
            if rows:
                yield out(rows)
        if held:
            yield out(links(held, words))

    return compare


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component) of the sets (doc_id, bands) that share a band with another."""
    keys = sets.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = F.first("doc_id").over(Window.partitionBy("key", "band").orderBy("doc_id"))
    edges = keys.select(first.alias("a"), F.col("doc_id").alias("b")).where("a <> b").distinct()
    return connected_components(materialize(edges, new_run_dir(sets.sparkSession, "bands")))


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII blanks, with A-Z in lower case.  Two
    documents are linked when the intersection of their shingle sets is at
    least ``percent`` of the union; a component is named by its smallest
    doc_id.  Texts without words, and null texts, are linked with nothing.
    Rows that share a doc_id count as one document; rows without one are
    linked with nothing and have no component.  Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
    sketches = materialize(texts.mapInArrow(sketcher(shingle_words), SKETCH), new_run_dir(spark, "sketches"))

    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = materialize(
        named.groupBy("set_digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_digest", "first.*"),
        new_run_dir(spark, "sets"),
    )

    groups = candidate_groups(sets)
    members = sets.select("doc_id", "n_shingles").join(groups.toDF("doc_id", "candidates"), "doc_id")
    blocks = members.groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    compared = (
        members.join(blocks, "candidates")
        .select("doc_id", "candidates", "blocks", block.alias("block"), other.alias("other"))
        .where("blocks = 1 or block <> other")
        .select("doc_id", "candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = (
        compared.join(texts.where("text is not null"), "doc_id")
        .select("candidates", "low", "high", "doc_id", "text")
        .repartition("candidates", "low", "high")
        .sortWithinPartitions("candidates", "low", "high", "doc_id")
        .mapInArrow(comparer(shingle_words, percent), "a long, b long")
    )
    # A document that comes with several texts ties their sets together.
    several = named.groupBy("doc_id").agg(F.min("set_digest").alias("one"), F.max("set_digest").alias("other"))
    tied = (
        named.join(several.where("one <> other"), "doc_id").select(F.col("doc_id").alias("a"), "set_digest")
        .join(sets.select("set_digest", F.col("doc_id").alias("b")), "set_digest").select("a", "b")
    )
    links = materialize(found.union(tied).where("a <> b").distinct(), new_run_dir(spark, "links"))
    linked = connected_components(links).toDF("doc_id", "component")
    by_set = sets.join(linked, "doc_id", "left").select(
        "set_digest", F.coalesce("component", "doc_id").alias("component")
    )
    return sketches.join(by_set, "set_digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
        .otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their component, and all without an id."""
    components = near_duplicate_components(docs)
    dropped = components.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_duplicate_components(read_table(spark, root, "documents"))


ship_by_value(__name__)
