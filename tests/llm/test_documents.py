"""Operators on documents: small made-up tables with odd rows, against brute force."""

from __future__ import annotations

import itertools
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareway.llm import decontaminate, exact_dedup, near_duplicates, packing, quality, token_counts, toxicity
from fareway.llm.labelled import highest_hash, labelled_sample
from fareway.llm.components import connected_components
from fareway.llm.signature_tree import groups_of_links
from fareway.llm.tokens import load_tokenizer, tokenizer_path
from fareway.workspace import read_table
from tests.support import assert_same_rows, duck_connection

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LONG = " ".join(f"word{k % 977}" for k in range(30_000))

# Made up: nulls, blanks only, repeated rows and ids, marks, special tokens, a very long text.
ROWS = [
    (1, "a b c d e f g"), (2, "a  b\tc d e f g"), (3, None), (4, ""), (5, " \n\t"), (1, "a b c d e f g"),
    (None, "a b c d e f g"), (6, f"START. {PASSAGE.title()}, END"), (7, LONG), (8, LONG + " tail"), (9, "naïve café x"),
    (10, "it's <|endoftext|> 12,5\r\n\r\n  two  spaces "), (11, "日本語のテキスト 🙂🙂"), (12, "A b c D e f g"),
]
SCHEMA = "doc_id long, text string, run string, row_number string, n_words string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z", "s") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        return load_tokenizer(file.read())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, table):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], table)
    assert_same_rows(exact_dedup.documents_exact_copies(spark, root), duck_connection(root), exact_dedup.EXACT_COPIES_SQL)


def test_one_row_of_each_text_stays(docs):
    kept = exact_dedup.drop_copies(docs)
    assert sorted((r.doc_id, r.run, r.row_number) for r in kept.collect()) == [
        (i, "x", "y") for i in (2, 5, 6, 7, 8, 9, 10, 11, 12)
    ]
    marked = exact_dedup.mark_copies(docs)  # its own row numbers, not the column of that name
    assert marked.where("kept").count() == marked.select("row_number").distinct().where("row_number is not null").count() - 5


def test_passages_of_very_many_words(spark):
    # Made up: one question that fills several blocks, with codes of three characters in each.
    words = [f"w{k}" for k in range(200_000)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "short one")], "item_id long, text string")
    texts = {1: words[69_990:70_020], 2: words[:9], 3: [*words[-10:], "x"], 4: ["a", "short", "one"]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").coalesce(1)
    found = decontaminate.find_passages(docs, items, block_words=140_000).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found}
    assert found == {1: (30, 30, ["1"]), 2: (9, 0, []), 3: (11, 10, ["1"]), 4: (3, 2, ["2"])}


def test_training_samples_hold_usable_labels_and_rare_ones(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    docs = docs.union(spark.range(5000).selectExpr("7L", "concat('copy ', id)"))
    labels = spark.range(30_000).selectExpr("id * 3 AS doc_id", "if(id % 30 = 1, 1, 0) AS toxic")

    def sample(rows):
        return [(r.doc_id, r.label) for r in labelled_sample(docs, labels, "toxic", rows).collect()]

    usable = {(i, int(i // 3 % 30 == 1)) for i in range(0, 200, 3)}
    assert len(sample(1000)) == len(usable) and set(sample(1000)) == usable
    assert len(sample(50)) == 50 and {label for _, label in sample(50)} == {0, 1}
    repeated = labels.where("doc_id = 0").selectExpr("7L AS doc_id", "1 AS toxic")
    assert labelled_sample(docs, repeated, "toxic", 10).count() == 1


def test_token_counts_match_the_library(docs, tokenizer):
    got = {(r.doc_id, r.n_bytes): r.n_tokens for r in token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    for i, text in ROWS:
        assert got[i, len((text or "").encode())] == len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_packed_ids_round_trip(docs, tokenizer):
    unique = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    rows = packing.pack_documents(unique, tokenizer_path("byte_bpe_50k.json"), window_tokens=20_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in dict(ROWS).items():
        if i is not None:
            want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert [t for _, ids in sorted(pieces[i]) for t in ids] == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == packing.SEQUENCE_TOKENS or end & (end - 1) == 0


def test_passages_match_brute_force(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "c D, e"), (3, None), (4, "!"), (1, PASSAGE)], "item_id long, text string")
    for block_words in (500_000, 6):  # one automaton, and several
        found = decontaminate.find_passages(docs, items, block_words=block_words)
        rows = {(r.doc_id, r.text): r for r in found.collect()}
        assert rows[6, f"START. {PASSAGE.title()}, END"].hit_items == ["1"]
        span = rows[6, f"START. {PASSAGE.title()}, END"].hit_spans[0]
        assert f"START. {PASSAGE.title()}, END"[span.start : span.end] == PASSAGE.title()
        assert {i for (i, _), r in rows.items() if r.n_hit == 3} == {1, 2, 12, None}
        assert rows[3, None].n_words == rows[3, None].n_hit == 0
    empty = decontaminate.find_passages(docs, items.limit(0))
    assert empty.where("n_hit > 0").count() == 0


def linked_by_brute_force(rows):
    sets = []
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    label = {i: i for i, _ in sets}
    for _ in sets:
        for i, x in sets:
            for j, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(x), label[i]) for i, x in sets}


@pytest.mark.parametrize("block", [1_500_000, 400])
def test_near_duplicates_match_brute_force(spark, block):
    rng = np.random.default_rng(5)
    rows = [(i, t) for i, t in dict(ROWS).items() if i is not None]
    for family in range(4):
        words = rng.integers(0, 10**6, 150)
        for copy in range(12):
            changed = words.copy()
            changed[rng.integers(0, 150, rng.integers(0, 6))] = -copy
            rows.append((100 * (family + 1) + copy, " ".join(map(str, changed))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(docs, block_shingles=block)
    assert {tuple(r) for r in got.collect()} == linked_by_brute_force(rows)


def test_similar_sets_share_a_band():
    # Words are the shingles: 140 of 200 are in both texts of a pair.
    rng, texts = np.random.default_rng(3), []
    for _ in range(4000):
        words = [str(w) for w in rng.integers(0, 10**12, 200)]
        texts += [" ".join(words[:170]), " ".join(words[30:])]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([t.encode() for t in texts])], ["doc_id", "text"])
    bands = np.array(next(near_duplicates.sketcher(1)([batch])).column(3).to_pylist())
    missed = (~(bands[::2] == bands[1::2]).any(axis=1)).sum()
    assert missed <= 8  # 0.7 ** 7 for each of 90 bands: 1.7 expected


def test_near_duplicates_of_odd_rows(docs):
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert len(rows) == len(ROWS)
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_signature_tree_with_folded_bitmaps(monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, (5, 80), dtype=np.uint64)
    sets = []
    for k in range(200):
        copy = base[k % 5].copy()
        copy[: k % 9] = rng.integers(0, 1 << 62, k % 9, dtype=np.uint64)
        sets.append(np.unique(copy))
    exact = groups_of_links(sets, 80)
    monkeypatch.setattr("fareway.llm.signature_tree.SIGNATURE_BITS", 20_000)
    folded = groups_of_links(sets, 80)
    assert len(set(zip(exact, folded))) == len(set(exact)) == len(set(folded))


def test_components_of_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize(
    ("score", "target", "least"), [(quality.score_quality, "quality", 0.97), (toxicity.score_toxicity, "toxic", 0.9)]
)
def test_held_out_labels_are_ranked(spark, score, target, least):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents").join(labels.where(held_out).select("doc_id", target), "doc_id")
    # Only the training rows and the held-out ones are needed here.
    train = read_table(spark, root, "documents").join(labels.where(~held_out), "doc_id", "left_semi")
    both = train.unionByName(docs, allowMissingColumns=True)
    rows = score(both, labels.where(~held_out)).where(F.col(target).isNotNull()).select("score", target).collect()
    good = np.array([r.score for r in rows if r[1]])
    bad = np.array([r.score for r in rows if not r[1]])
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 >= least


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_scores_without_labels_and_of_odd_rows(spark, docs, score):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r.score for r in score(docs, labels).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in score(docs, labels).collect())


def test_all_documents_stay_without_labels(spark, docs, tmp_path):
    labels = spark.createDataFrame([(1, None), (99, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == len(ROWS)


def test_stages_keep_columns_with_names_of_their_own(spark, docs, tmp_path):
    labels = spark.createDataFrame([(1, 1), (2, 0), (6, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_unseen):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {(r.n_words, r.score) for r in kept.collect()} <= {("z", "s")}


def test_ids_checksum(docs, spark):
    row = packing.packed_digest(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_large_samples_are_the_first_ids_by_hash(spark):
    ids = spark.range(60_000)
    docs = ids.select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = ids.select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    hashes = [(r.h, r.id) for r in ids.select("id", F.xxhash64("id").alias("h")).collect()]
    want = {i for part in (True, False) for _, i in sorted(x for x in hashes if (x[1] % 3 == 0) == part)[: 300 if part else 600]}
    assert {r.doc_id for r in labelled_sample(docs, labels, "toxic", 900).collect()} == want
    assert sum(h <= highest_hash(300, 60_000) for h, _ in hashes) < 1000
    assert highest_hash(5, 5) == 2**63 - 1


def test_line_marginals_equal_all_labelings():
    rng = np.random.default_rng(4)
    for n in range(1, 9):
        lines, stay = rng.normal(0, 2, n), float(rng.normal(0, 2))
        weights = {
            y: np.exp(lines @ np.array(y) + stay * sum(a == b for a, b in zip(y, y[1:])))
            for y in itertools.product((0, 1), repeat=n)
        }
        good = [sum(w for y, w in weights.items() if y[t]) / sum(weights.values()) for t in range(n)]
        assert np.allclose(quality.sigmoid(quality.marginals(lines, stay)[0]), good)
