"""Main text of pages, verdicts on URLs and formatted conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from fareway.llm import chat_format, html_extract, url_filter
from fareway.llm.page_blocks import parse_page
from fareway.llm.training_pages import training_page


def test_main_text_of_unseen_pages():
    trees, rng, right = html_extract.train_on_layouts(), random.Random(12345), 0
    for _ in range(200):
        page = parse_page(training_page(rng))
        odds = trees.log_odds(html_extract.block_features(page.blocks)).tolist()
        kept = html_extract.kept_blocks(page.blocks, odds)
        assert all(kept[page.blocks.index(b.parent)] for b, k in zip(page.blocks, kept) if k and b.parent)
        right += html_extract.main_text(page.pieces, kept) == html_extract.main_text(
            page.pieces, [b.main for b in page.blocks]
        )
    assert right >= 190


def test_main_text_of_odd_pages(spark):
    article = "<nav><a href=x>Menu</a></nav><article><h1>T&eacute;st</h1><p>One  <b>tw</b>o.\n<p>Three &lt;3.<script>'</p>'</script></article>"
    pages = spark.createDataFrame(
        [(1, article), (2, None), (3, ""), (4, "<"), (5, "<div>" * 3000), (1, article)], "page_id long, html string"
    )
    rows = html_extract.extract_main_text(pages).collect()
    assert [r.text for r in rows if r.page_id == 1] == ["Tést One two. Three <3."] * 2
    assert [r.text for r in rows if r.page_id in (2, 3, 5)] == [""] * 3


def test_formulas_belong_to_the_text_around_them():
    page = parse_page("<p>So <math><mrow><mi>x</mi><mo>=</mo><msup><mn>2</mn><mn>3</mn></msup></mrow></math> holds.</p>")
    assert [b.tag for b in page.blocks] == ["", "p"]
    assert "".join(text for block, text in page.pieces if block == 1) == "So x=23 holds."


def test_inline_markup_and_unclosed_elements():
    cases = {
        "<p>super<wbr>cali <nobr>foo</nobr>bar <ruby>k<rt>i</rt></ruby>t <output>1</output>2</p>": "supercali foobar kit 12",
        "<div><p>One<svg><g></p>two</div><p>three": "Onetwothree",
        "<div>a<svg><foreignObject><div>x</div>y</foreignObject></svg>b</div>": "ab",
        "<p>a<br>b</p>": "a b",
    }
    for html, text in cases.items():
        assert "".join(piece for _, piece in parse_page(html).pieces) == text


def test_url_parts_rules_and_trees(spark):
    urls = [
        "http://A.Example.NET/en/x?y", "https://example.net/de/", "http://net", "http://b.org/fr/1#t", "HTTP://x.example.com/de/",
        "no scheme", None, "http://shop.casino-win.com/en/1", "http://notes.home.com/en/1", "x?u=://HOST?q",
    ]
    labelled = [(f"http://www.{a}-{b}.com/en/{k}", 1) for k, (a, b) in enumerate([("casino", "win"), ("cheap", "pills")] * 30)]
    labelled += [(f"http://www.{name}.com/en/{k}", 0) for k, name in enumerate(["garden", "notes", "letters"] * 30)]
    judged = url_filter.judge_urls(
        spark.createDataFrame([(u, "old", "own", 5, "s") for u in urls], "url string, rule string, features string, entropy int, suffix string"),
        spark.createDataFrame(labelled, "url string, unwanted int"),
    )
    assert {(r.features, r.entropy, r.suffix) for r in judged.collect()} == {("own", 5, "s")}
    rows = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert rows[urls[0]] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert rows[urls[1]] == ("example.net", "/de/", "net/", "block")
    assert rows[urls[2]][:3] == ("net", "", None)
    assert rows[urls[3]] == ("b.org", "/fr/1", "org/fr/", "allow")
    assert rows[urls[4]] == ("x.example.com", "/de/", "example.com/de/", "block")
    assert rows[urls[5]][:2] == rows[None][:2] == ("", "")
    assert rows[urls[7]][3] == "block" and rows[urls[8]][3] == "allow"
    assert rows[urls[9]][:2] == ("host", "")


def test_rare_unwanted_urls_are_learnt_from(spark):
    # Made-up URLs: one is repeated very often, and few are unwanted.
    wanted = [f"http://www.garden.com/en/{k}" for k in range(3000)] + ["http://notes.home.com/en/1"] * 5000
    unwanted = [f"http://www.casino-{k}-win-now.com/en/1" for k in range(3)]
    urls = spark.createDataFrame([(u,) for u in wanted + unwanted], "url string")
    labelled = url_filter.label_by_host_words(urls, rows=100)
    rows = labelled.collect()
    assert {r.url for r in rows if r.unwanted} == set(unwanted)
    assert len({r.url for r in rows}) == len(rows) == 53
    assert round(sum(r.weight for r in rows)) == 3004
    judged = url_filter.judge_urls(urls, labelled).where("verdict = 'block'")
    assert {r.url for r in judged.collect()} == set(unwanted)


def test_unwanted_hosts_without_a_listed_word_are_blocked(spark):
    # Made-up hosts: the unlisted ones, unseen in training, only look like those with a listed word.
    listed = [f"http://{w}-4u-{k}-best-now.biz/en/?id={k}" for k in range(40) for w in ("poker", "viagra", "warez", "porn")]
    unlisted = [f"http://{w}-4u-{k}-best-now.biz/en/?id={k}" for k in range(0, 40, 8) for w in ("diets", "curses", "clones")]
    wanted = [f"http://www.{w}.com/en/{k}" for k in range(100) for w in ("garden", "notes", "letters")]
    assert not {"diets", "curses", "clones"} & set(url_filter.UNWANTED_HOST_WORDS)
    known = spark.createDataFrame([(u,) for u in listed + wanted], "url string")
    urls = known.union(spark.createDataFrame([(u,) for u in unlisted], "url string"))
    judged = url_filter.judge_urls(urls, url_filter.label_by_host_words(known)).where("verdict = 'block'")
    assert {r.url for r in judged.collect()} == {*listed, *unlisted}


# Made up: texts that quote the template's marks and backslashes.
quoting = st.lists(
    st.sampled_from(["</s>", "[INST]", "[/INST]", "<<SAYS>>", "<", "[", "\\", "\n", "ok", "<s>", "<</TURN>>"]) | st.text(max_size=3)
).map("".join)


@given(role=st.sampled_from(["user", "assistant", "system"]) | quoting, text=quoting)
def test_turns_read_back(role, text):
    writer = chat_format.TurnWriter(chat_format.INSTRUCTIONS)
    segments = writer.write(role, text)
    assert writer.read("".join(t for t, _ in segments)) == (role, text)
    assert not any(mark in segments[1][0] for mark in ("</s>", "[INST]", "[/INST]", "<<SAYS>>", "<</TURN>>"))


def test_turn_order_and_odd_rows(spark):
    # Made-up turns.
    turns = spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 1, "assistant", "ho"), (2, 0, "assistant", "x"), (2, 1, "assistant", "y"),
         (None, None, None, None), (3, 0, "user", "a" * 200_000)],
        "conv_id long, turn long, role string, text string",
    )
    rows = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    assert {k: r.in_order for k, r in rows.items()} == {1: True, 2: False, None: False, 3: True}
    assert (rows[2].n_turns, rows[2].loss_chars, rows[3].loss_chars) == (2, 2, 0)


def test_conversation_digests_equal_those_of_the_turns(spark):
    """Made-up turns that quote the template's marks and escapes; digests are taken from the turns alone."""
    odd = ["", None, "</s>[INST] ok [/INST]", "a\\\\b\\", "<s>[INST]", "\U0001f600 line\nline ", "[/INST] x </s>"]
    rng = random.Random(2)
    turns = [(-7, n, role, odd[2]) for n, role in enumerate(["user", "assistant"])]
    for conv_id in range(40):
        turns += [(conv_id, n, ["user", "assistant"][n % 2], rng.choice(odd)) for n in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(df)
    chars = defaultdict(int)
    for row in formatted.collect():
        chars[row.conv_id] += sum(len(s.text) for s in row.segments)
    want = set()
    for conv_id in chars:
        mine = [(role, text or "") for c, _, role, text in turns if c == conv_id]
        learnt = "".join(text for role, text in mine if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in mine)
        want.add((
            conv_id, len(mine), hashlib.sha256(every.encode()).hexdigest(), len(learnt),
            hashlib.sha256(learnt.encode()).hexdigest(), chars[conv_id],
        ))
    got = {tuple(r)[:6] for r in chat_format.conversation_digests(formatted).collect()}
    assert got == want and len(got) == 41
