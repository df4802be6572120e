"""Made-up web pages in common layouts, with their main text known.

They train the block labeller.  Texts are random syllables, so that the model
learns from the structure of pages and from a few telling words.
"""

from __future__ import annotations

import numpy as np

ARTICLE = ("article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content",
           "div class=article-body", "div class=story", "section class=article", "div class=post-content", "div class=main-text")
#: Kinds of surroundings: containers, and words that often stand in them.
AROUND = {
    "menu": (("nav", "div class=menu", "ul class=navbar", "div id=navigation", "div class=breadcrumbs", "nav class=main-nav"), "home about contact news"),
    "header": (("header", "div class=header", "div id=masthead", "div class=top-bar", "header class=site-header"), "welcome search login"),
    "advert": (("div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "aside class=promo", "div class=banner"), "buy sale offer"),
    "notice": (("div class=notice", "div class=cookie-notice", "div id=cookie-banner", "div class=alert", "section class=consent", "div role=alert class=notice"), "cookies accept privacy"),
    "sidebar": (("aside", "div class=sidebar", "aside class=related", "div class=widget", "div id=sidebar", "div class=share"), "related popular latest"),
    "form": (("form", "form class=newsletter", "div class=subscribe", "form id=search"), "subscribe email send"),
    "comments": (("section class=comments", "div id=comments", "div class=comment-list", "ol class=comments", "section id=comments", "div class=reader-comments", "div class=comment"), "reply says ago"),
    "footer": (("footer", "div class=footer", "div id=footer", "div class=copyright", "footer class=site-footer"), "copyright rights reserved terms"),
}
BEFORE, AFTER = ("menu", "header", "notice", "advert", "form", "sidebar"), ("comments", "sidebar", "advert", "form", "notice", "menu", "footer")


def _text(rng: np.random.Generator, low: int, high: int) -> str:
    n = int(np.exp(rng.uniform(np.log(low), np.log(high + 1))))
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, k)) for k in rng.integers(2, 9, n))


def _element(name: str, inside: str) -> str:
    tag, *attributes = name.split(" ", 1)
    return f"<{tag}{''.join(' ' + a for a in attributes)}>{inside}</{tag}>"


def _around(rng: np.random.Generator, kind: str) -> str:
    names, words = AROUND[kind]
    telling = words.split()

    def text(high: int) -> str:
        return _text(rng, 1, high) + (f" {rng.choice(telling)}" if rng.random() < 0.4 else "")

    if kind == "menu" or kind in ("sidebar", "footer", "header") and rng.random() < 0.4:
        items = "".join(f"<li><a href=/x>{text(3)}</a></li>" for _ in range(rng.integers(2, 9)))
        inside = f"<ul>{items}</ul>"
    elif rng.random() < 0.4:
        inside = text(40)
    else:
        inside = "".join(_element(rng.choice(["p", "div", "h3", "p"]), text(40)) for _ in range(rng.integers(1, 5)))
    return _element(rng.choice(names), inside)


def labelled_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """HTML, and the texts of its blocks that are main text."""
    wanted, inside = [], []
    if rng.random() < 0.85:
        wanted.append(_text(rng, 1, 12))
        inside.append(f"<h1>{wanted[-1]}</h1>")
    for _ in range(int(np.exp(rng.uniform(0, 3)))):
        wanted.append(_text(rng, 1, 150))
        tag = rng.choice(["p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "div", "td"])
        shown = f"<b>{wanted[-1]}<br>" if rng.random() < 0.1 else f"<a href=/x>{wanted[-1]}</a>" if rng.random() < 0.05 else wanted[-1]
        inside.append({"li": f"<ul><li>{shown}</ul>", "td": f"<table><tr><td>{shown}</table>"}.get(tag, f"<{tag}>{shown}</{tag}>"))
        if rng.random() < 0.06:
            inside.append(_around(rng, rng.choice(["advert", "sidebar", "form", "notice"])))
    if rng.random() < 0.15:
        inside.append(_around(rng, rng.choice(["comments", "footer", "sidebar"])))
    article = _element(rng.choice(ARTICLE) if rng.random() < 0.6 else "article", "".join(inside))
    for name in ("main", "div class=wrapper", "div id=page"):
        if rng.random() < 0.15:
            article = _element(name, article)
    before = [_around(rng, k) for k in BEFORE if rng.random() < 0.35]
    after = [_around(rng, k) for k in AFTER if rng.random() < 0.35]
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>", set(wanted)
