"""Main text of web pages by a recurrent labeller of blocks.

A page is a sequence of blocks.  A bidirectional LSTM reads for each one the
hashed tags and class names around it and its hashed words, and decides with the
whole page as context whether it belongs to the article.  The model is small and
written in numpy.  It is trained on pages made from common layouts (see
``layouts``), so it needs no labelled pages.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from .blocks import PageBlocks
from .layouts import labelled_page
from .texts import map_rows

PATH, WORDS, HIDDEN = 128, 32, 12
WIDTH = PATH + WORDS + 3


def features(blocks, known: dict) -> np.ndarray:
    """One row for each block of a page.  ``known`` keeps the vectors of paths."""
    x = np.zeros((len(blocks), WIDTH), np.float32)
    words, rows = [], []
    for i, b in enumerate(blocks):
        if b.path not in known:
            if len(known) > 20_000:
                known.clear()
            known[b.path] = np.unique([zlib.crc32(t.encode()) % PATH for t in b.path.split()]).astype(int)
        x[i, known[b.path]] = 1
        own = b.text.lower().encode("utf-8", "replace").split()
        words += own
        rows.append(len(own))
    rows = np.array(rows)
    slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS
    counts = np.bincount(np.repeat(np.arange(len(blocks)), rows) * WORDS + slots, minlength=len(blocks) * WORDS)
    x[:, PATH:PATH + WORDS] = counts.reshape(-1, WORDS) / rows[:, None]
    x[:, -3] = np.log1p(rows) / 5
    x[:, -2] = [b.linked for b in blocks]
    x[:, -1] = 1
    return x


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, w: np.ndarray, u: np.ndarray):
    """States of one direction over (time, page, feature), with what the gradient needs."""
    steps, pages, _ = x.shape
    into = (x.reshape(-1, x.shape[2]) @ w).reshape(steps, pages, -1)
    h = np.zeros((steps + 1, pages, HIDDEN), np.float32)
    c = np.zeros_like(h)
    gates = np.empty((steps, pages, 4 * HIDDEN), np.float32)
    for t in range(steps):
        z = into[t] + h[t] @ u
        gates[t, :, :3 * HIDDEN] = _sigmoid(z[:, :3 * HIDDEN])
        gates[t, :, 3 * HIDDEN:] = np.tanh(z[:, 3 * HIDDEN:])
        i, f, o, g = np.split(gates[t], 4, axis=1)
        c[t + 1] = f * c[t] + i * g
        h[t + 1] = o * np.tanh(c[t + 1])
    return h, c, gates


def _backward(x, u, h, c, gates, dh_out):
    dz = np.empty_like(gates)
    dh, dc = np.zeros_like(h[0]), np.zeros_like(h[0])
    for t in reversed(range(len(x))):
        i, f, o, g = np.split(gates[t], 4, axis=1)
        dh = dh + dh_out[t]
        tc = np.tanh(c[t + 1])
        dc = dc + dh * o * (1 - tc * tc)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c[t] * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        dh, dc = dz[t] @ u.T, dc * f
    flat = dz.reshape(-1, dz.shape[2])
    return x.reshape(-1, x.shape[2]).T @ flat, h[:-1].reshape(-1, HIDDEN).T @ flat


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and the same in reverse order of blocks."""
    longest = max(map(len, pages))
    there, back = (np.zeros((longest, len(pages), WIDTH), np.float32) for _ in range(2))
    for i, p in enumerate(pages):
        there[:len(p), i], back[:len(p), i] = p, p[::-1]
    return there, back


def _turned(h: np.ndarray, lengths: list[int]) -> np.ndarray:
    out = np.zeros_like(h)
    for i, n in enumerate(lengths):
        out[:n, i] = h[:n, i][::-1]
    return out


def scores(pages: list[np.ndarray], model: dict) -> list[np.ndarray]:
    """The probability of being main text for each block of each page."""
    lengths = list(map(len, pages))
    there, back = _padded(pages)
    states = np.concatenate([_forward(there, model["w1"], model["u1"])[0][1:],
                             _turned(_forward(back, model["w2"], model["u2"])[0][1:], lengths)], axis=2)
    p = _sigmoid(states @ model["v"] + model["b"])
    return [p[:n, i] for i, n in enumerate(lengths)]


@cache
def trained(n_pages: int = 1200, passes: int = 6, seed: int = 5) -> dict:
    """Fit the model on ``n_pages`` made pages; the same arguments give the same model."""
    rng, known, pages, labels = np.random.default_rng(seed), {}, [], []
    for _ in range(n_pages):
        html, wanted = labelled_page(rng)
        blocks = PageBlocks(html).blocks
        pages.append(features(blocks, known))
        labels.append(np.array([b.text in wanted for b in blocks], np.float32))
    shapes = {"w1": (WIDTH, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN), "w2": (WIDTH, 4 * HIDDEN), "u2": (HIDDEN, 4 * HIDDEN), "v": (2 * HIDDEN,), "b": (1,)}
    model = {k: rng.normal(0, 0.15, s).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        order = rng.permutation(n_pages)
        for batch in np.array_split(order, n_pages // 30):
            x, lengths = [pages[i] for i in batch], [len(pages[i]) for i in batch]
            there, back = _padded(x)
            a, b = _forward(there, model["w1"], model["u1"]), _forward(back, model["w2"], model["u2"])
            states = np.concatenate([a[0][1:], _turned(b[0][1:], lengths)], axis=2)
            error = _sigmoid(states @ model["v"] + model["b"])
            for i, (n, page) in enumerate(zip(lengths, batch)):
                error[:n, i] -= labels[page]
                error[n:, i] = 0
            error /= sum(lengths)
            back_into = error[:, :, None] * model["v"]
            slopes = {"v": np.einsum("tp,tph->h", error, states), "b": error.sum(keepdims=True)[0]}
            slopes["w1"], slopes["u1"] = _backward(there, model["u1"], *a, back_into[:, :, :HIDDEN])
            slopes["w2"], slopes["u2"] = _backward(back, model["u2"], *b, _turned(back_into[:, :, HIDDEN:], lengths))
            step += 1
            for k, g in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model[k] -= (0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               group: int = 20_000) -> DataFrame:
    """(page_id, url, text) for each page: the blocks of the article joined by empty
    lines.  Inside a block, character references are decoded and white space is one
    space.  NULL and empty pages have an empty text.  Each row is treated by itself;
    ``group`` is the number of blocks that the model reads at once."""
    model = trained()

    def rows(batches):
        known = {}
        for b in batches:
            found = [PageBlocks(h or "").blocks for h in b["html"]]
            texts, order = [""] * len(found), sorted((i for i, x in enumerate(found) if x), key=lambda i: len(found[i]))
            while order:
                size = max(1, group // len(found[order[-1]]))
                some, order = order[-size:], order[:-size]
                for i, p in zip(some, scores([features(found[i], known) for i in some], model)):
                    texts[i] = "\n\n".join(x.text for x, main in zip(found[i], p > 0.5) if main)
            yield {"page_id": b["page_id"], "url": b["url"], "text": texts}

    return map_rows(pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), pages[html_col].alias("html")),
                    rows, "page_id long, url string, text string")
