"""Made-up web pages whose main text is known, to train the extraction of main text.

Pages combine common ways to mark up an article with common kinds of other
blocks, around it and inside it.  Elements of the main text carry a
``data-main`` attribute, which is no feature.  Words are random letters.
"""

from __future__ import annotations

import random

MAIN_OPENINGS = (
    "article", "main", 'div class="content"', 'div class="post"', 'div class="entry-content"',
    'div id="article-body"', 'section class="story"', 'div id="main-text"', "div", "section",
)
SIDE_KINDS = (
    'div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div class="promo"', 'div class="banner"',
    'div class="cookie-notice"', 'div class="notice"', 'div class="newsletter"', 'aside class="sidebar"', "aside",
    'div class="sidebar"', 'div class="widget"', 'div id="popup"', 'div class="alert"',
)
COMMENT_KINDS = ('section class="comments"', 'div id="comments"', 'div class="comment-list"')
LINK_KINDS = (
    "nav", 'div class="menu"', 'ul class="nav"', 'div class="breadcrumbs"', 'div class="related"',
    'div class="share"', 'div class="tags"', "div", "header", 'div id="header"',
)


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(2, 9))) for _ in range(count))


def sentences(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, rng.randint(1, 14)).capitalize() + "." for _ in range(count))


def element(opening: str, inside: str, main: bool = False) -> str:
    return f"<{opening}{' data-main' if main else ''}>{inside}</{opening.split()[0]}>"


def links(rng: random.Random) -> str:
    items = [f'<a href="/{k}">{words(rng, rng.randint(1, 3))}</a>' for k in range(rng.randint(2, 8))]
    inside = "".join(f"<li>{i}</li>" for i in items) if rng.random() < 0.6 else " | ".join(items)
    return element(rng.choice(LINK_KINDS), f"<ul>{inside}</ul>" if "<li>" in inside else inside)


def side_block(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.5:
        text = sentences(rng, rng.randint(1, 3))
        return element(rng.choice(SIDE_KINDS), text if rng.random() < 0.5 else f"<p>{text}</p>")
    if kind < 0.65:
        return f"<form><p>{words(rng, 4)}</p><label>{words(rng, 1)}</label><input><button>{words(rng, 1)}</button></form>"
    if kind < 0.8:
        comments = "".join(
            element('div class="comment"', f"<p>{sentences(rng, rng.randint(1, 4))}</p>") for _ in range(rng.randint(1, 4))
        )
        return element(rng.choice(COMMENT_KINDS), f"<h3>{words(rng, 1)}</h3>{comments}")
    return links(rng)


def main_block(rng: random.Random) -> str:
    text = sentences(rng, rng.randint(1, 8)) if rng.random() < 0.9 else words(rng, rng.randint(1, 60))
    kind = rng.random()
    if kind < 0.7:
        return f"<p data-main>{text}</p>"
    if kind < 0.8:
        return f"<p data-main><b>{text}<br>"
    if kind < 0.86:
        return f"<h2 data-main>{words(rng, 4)}</h2>"
    if kind < 0.92:
        return "<ul data-main>" + "".join(f"<li>{sentences(rng, 1)}</li>" for _ in range(3)) + "</ul>"
    if kind < 0.96:
        return f"<blockquote data-main>{text}</blockquote>"
    return f'<p data-main>{text} <a href="/x">{words(rng, 2)}</a> {sentences(rng, 1)}</p>'


def training_page(rng: random.Random) -> str:
    """One page with a main text, in random order and style."""
    blocks = [main_block(rng) for _ in range(rng.randint(1, 9))]
    if rng.random() < 0.3:
        blocks.insert(rng.randint(0, len(blocks)), side_block(rng))
    heading = f"<h1 data-main>{words(rng, rng.randint(1, 9))}</h1>"
    if rng.random() < 0.15:
        heading = f"<header>{heading}</header>"
    article = element(rng.choice(MAIN_OPENINGS), heading + "".join(blocks))
    before = [links(rng)] + [side_block(rng) for _ in range(rng.randint(0, 2))]
    after = [side_block(rng) for _ in range(rng.randint(0, 2))]
    footer = rng.choice(("footer", 'div class="footer"', 'div id="footer"'))
    after.append(element(footer, f"&copy; {words(rng, 2)} &middot; {sentences(rng, rng.randint(1, 3))}"))
    body = "".join(before) + article + "".join(after)
    if rng.random() < 0.3:
        body = element(rng.choice(("div", 'div class="page"', 'div id="wrapper"')), body)
    return f"<html><head><title>{words(rng, 4)}</title></head><body>{body}</body></html>"
