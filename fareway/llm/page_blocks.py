"""Web pages as trees of block elements, with features of every block."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np

from fareway.llm.shipping import ship_by_value

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rb rp rt rtc ruby s "
    "samp small span strike strong sub sup time tt u var wbr "
    # Formulas
    "math annotation annotation-xml maction menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover "
    "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover none semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript title iframe object svg textarea select".split())
CONTROLS = frozenset("form input button select textarea label option fieldset".split())
# An element of the first kind ends where one of the second kind begins.
ENDS_AT = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}

# Tokens of tag names, classes, ids and roles that tell what an element is for.
SIDE_TOKENS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disqus footer form gdpr head header login masthead menu meta modal nav navbar "
    "navigation newsletter notice pagination pager popup promo promotion recommended related reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_TOKENS = frozenset(
    "article body content entry hentry main page post story text".split()
)
TOKEN = re.compile(r"[a-z]+")


class Block:
    """An element other than inline markup, with the text directly inside it."""

    __slots__ = ("tag", "parent", "depth", "place", "children", "tokens", "chars", "linked", "marks", "controls", "main")

    def __init__(self, tag, parent, tokens, main):
        self.tag, self.parent, self.tokens, self.main = tag, parent, tokens, main
        self.depth = parent.depth + 1 if parent else 0
        self.place = parent.children if parent else 0
        self.children = self.chars = self.linked = self.marks = self.controls = 0
        if parent:
            parent.children += 1


class PageParser(HTMLParser):
    """Blocks of a page, and its text as (block number, text) pieces in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("", None, (), False)]
        self.stack = [0]
        self.pieces: list[tuple[int, str]] = []
        self.hidden = ""
        self.inside: list[str] = []  # elements open within the hidden one
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if tag not in VOID:
                self.inside.append(tag)
            return
        if tag in CONTROLS:
            self.blocks[self.stack[-1]].controls += 1
        if tag in VOID:
            if tag != "wbr":  # where a word may be broken, not where it ends
                self.pieces.append((self.stack[-1], " "))
        elif tag in HIDDEN:
            self.hidden, self.inside = tag, []
        elif tag in INLINE:
            self.links += tag == "a"
        else:
            open_tag = self.blocks[self.stack[-1]].tag
            if open_tag == "p" or tag in ENDS_AT.get(open_tag, ()):
                self.stack.pop()
                if open_tag in ("td", "th") and tag == "tr" and self.blocks[self.stack[-1]].tag == "tr":
                    self.stack.pop()
            parent = self.blocks[self.stack[-1]]
            told = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            main = parent.main or any(k == "data-main" for k, _ in attrs)
            self.links = 0
            self.stack.append(len(self.blocks))
            self.blocks.append(Block(tag, parent, (tag, *TOKEN.findall(told)), main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.hidden and tag in self.inside:
            while self.inside.pop() != tag:
                pass
            return
        if self.hidden:
            # A hidden element that nobody closed ends with the one around it.
            around = any(self.blocks[k].tag == tag for k in self.stack[1:])
            ended, self.hidden = tag == self.hidden, "" if tag == self.hidden or around else self.hidden
            if ended or self.hidden:
                return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            for k in range(len(self.stack) - 1, 0, -1):
                if self.blocks[self.stack[k]].tag == tag:
                    del self.stack[k:]
                    self.links = 0
                    break

    def handle_data(self, data):
        if self.hidden:
            return
        self.pieces.append((self.stack[-1], data))
        block, chars = self.blocks[self.stack[-1]], len(data.strip())
        block.chars += chars
        block.linked += chars if self.links else 0
        block.marks += data.count(". ") + data.count(", ") + data.rstrip().endswith(".")


def parse_page(html: str) -> PageParser:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: its own text, its subtree, its tokens and its place among the others."""
    number = {id(b): k for k, b in enumerate(blocks)}
    parent = [number[id(b.parent)] if b.parent else -1 for b in blocks]
    sums = [[b.chars, b.linked, b.marks, b.controls, 1] for b in blocks]
    for k in range(len(blocks) - 1, 0, -1):  # children come after their parents
        for i, value in enumerate(sums[k]):
            sums[parent[k]][i] += value
    whole = sums[0][0] + 1
    side_above, main_above, rows = [0] * len(blocks), [0] * len(blocks), []
    for k, (b, (chars, linked, marks, controls, nodes)) in enumerate(zip(blocks, sums)):
        side, main = (sum(t in known for t in b.tokens) for known in (SIDE_TOKENS, MAIN_TOKENS))
        up = parent[k]
        if up >= 0:
            # "body" and "head" name parts of every page.
            above = blocks[up].tag not in ("", "html", "body")
            side_above[k] = side_above[up] + above * any(t in SIDE_TOKENS for t in blocks[up].tokens)
            main_above[k] = main_above[up] + above * any(t in MAIN_TOKENS for t in blocks[up].tokens)
        siblings = blocks[up].children if up >= 0 else 1
        rows.append((
            math.log1p(b.chars), math.log1p(chars), chars / whole, linked / (chars + 1), nodes / (chars + 1),
            marks / (nodes + 1), controls, side, main, side_above[k], main_above[k], b.depth, b.place,
            b.place / siblings, siblings, b.tag in ("p", "blockquote", "pre"), b.tag in ("h1", "h2", "h3", "h4"),
            b.tag in ("html", "body", ""), b.tag in ("li", "ul", "ol"),
        ))
    return np.array(rows, float)


ship_by_value(__name__)
