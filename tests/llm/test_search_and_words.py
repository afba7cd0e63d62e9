"""Vector search, spelling variants and filling in the middle, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import fill_in_middle as fim
from fareway.llm import metric_tree, spelling, vector_search


def nearest_by_brute_force(rows, every, best):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in whole:
        if q % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            yield from ((q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:best]))


def made_up_vectors():
    """Clusters, many equal vectors, ties, zeros, odd lengths and unusable rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.1).round(3).tolist()) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 900)]
    rows += [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, []), (905, [0.0] * 8), (906, [3.0, -2.0])]
    return rows


@pytest.mark.parametrize("tree_rows", [16_384, 40])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, v, "x", 1.5) for i, v in rows], "vec_id long, embedding array<double>, cell string, score double")
    table = table.unionByName(table.limit(5)).repartition(3)
    got = vector_search.search_vectors(table, tree_rows=tree_rows).collect()
    assert sorted(map(tuple, got)) == sorted(nearest_by_brute_force(rows, 50, 5))


def test_very_large_components_and_few_rows(spark):
    rows = [(0, [1e30, 1.0]), (1, [1e30, -5.0]), (2, [-1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.search_vectors(table).orderBy("rank").collect()] == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
    assert vector_search.search_vectors(table.limit(0)).count() == 0
    assert vector_search.search_vectors(table.where("vec_id = 0")).count() == 0


def test_tree_skips_far_pages(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.floor(256 * (np.repeat(rng.normal(size=(50, 16)), 100, axis=0) + rng.normal(size=(5000, 16)) * 0.02))
    square = (vectors**2).sum(axis=1).max()
    pages = metric_tree.grow(points := metric_tree.on_sphere(vectors, square), np.arange(5000), points[0])
    assert sorted(i for p in pages if p.radii is None for i in p.items) == list(range(5000))
    computed = []
    exact = metric_tree.products
    monkeypatch.setattr(metric_tree, "products", lambda v, q, s: computed.append(len(v)) or exact(v, q, s))
    best = metric_tree.search(pages, points[0], vectors[7], 7, 5, square)
    scores = vectors @ vectors[7]
    assert best == sorted(((int(s), i) for i, s in enumerate(scores) if i != 7), key=lambda x: (-x[0], x[1]))[:5]
    assert sum(computed) < 1000


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_brute_force(counts):
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (form if form and counts[form] >= 2 * n else None, len(near))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        yield word, form, root, counts[word], n_near, counts.get(form)


def test_spelling_variants_match_brute_force(spark):
    # Made up: few letters, so that edits, ties, repeated letters and chains abound.
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("abéz"), rng.integers(5, 8))) for _ in range(500)}
    counts = {w: int(2 ** rng.integers(0, 12)) for w in words} | {"aaaaa": 9, "aaaaaa": 18, "aaaaaaa": 36}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    got = spelling.group_variants(table).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, variants_by_brute_force(counts)))
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["Weather weather WEATHER-wether", None, "", "ÉTÉS étés_étés Étés straße 漢字 abcd abcd abcd", "straße Straße " * 500]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(2)
    want = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


FIM_TEXTS = [None, "", "one two, three.\n", "a<M>b", "<", "é 漢字 <S <P", "word " * 50_000, "x"] + [f"Text number {k}: <S or P> ok" for k in range(200)]


def test_middles_match_brute_force_and_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(FIM_TEXTS)], "doc_id long, text string, form string")
    made = fim.fill_in_middle(docs).withColumn("restored", fim.original_text("output", "form"))
    forms = Counter()
    for r in made.collect():
        text = FIM_TEXTS[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if plain else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(units), form, *chars, output, text)
        forms[form] += 1
    assert set(forms) == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    same = fim.fill_in_middle(docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c").alias("text")))
    assert same.select("output").distinct().count() == 1
