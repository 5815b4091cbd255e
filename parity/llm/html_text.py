"""Main text of web pages, found by a recurrent block labeller.

A page is a sequence of text blocks.  Each block is described by hashed
vectors of its tag path (element names and the words of their class, id and
role) and of its own words.  A bidirectional LSTM reads the whole sequence and
labels every block as article or not, so a block is judged by the page around
it.  The network is trained on generated page layouts.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PATH, _WORDS, _HIDDEN = 48, 16, 12
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*"


def _unseen(levels: int = 4) -> str:
    """Elements that are no text, up to their own end tags, also with such
    elements inside.  One without an end tag does not match."""
    start = rf"(?=[\s/>]){_ATTRIBUTES}>"
    inside = rf"[^<]++|<(?!/?(?P=unseen)[\s/>])|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    content = f"(?:{inside})*+"
    for _ in range(levels - 1):
        content = rf"(?:{inside}|<(?P=unseen){start}{content}</(?P=unseen)\s*>)*+"
    return rf"<(?P<unseen>svg|template|noscript|iframe|select){start}{content}</(?P=unseen)\s*>"


# Only script, style, textarea and title reach to the end of a page that does not end them.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
                    rf"|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>|{_unseen()}"
                    rf"|<[!?][^>]*>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements that belong to the text around them; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Without their end tags, these hold nothing of what follows.
_UNENDED = frozenset("svg template noscript iframe select".split())
# An opening tag closes these open elements before it.
_CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
_HOLDS = frozenset("ul ol dl table body html div section article main aside nav header footer form blockquote".split())


@lru_cache(maxsize=1 << 16)
def _vector(token: str, size: int) -> np.ndarray:
    """A fixed pseudo-random direction for each token."""
    return np.random.default_rng(crc32(token.encode("utf-8", "surrogatepass"))).normal(0, size ** -0.5, size).astype(np.float32)


@lru_cache(maxsize=1 << 14)
def _tag_vector(tag: str, attributes: str) -> np.ndarray:
    """Sum of the vectors of a tag's name and the words of its naming attributes."""
    names = [w for m in _NAMES.finditer(attributes) for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())]
    return np.sum([_vector(t, _PATH) for t in (f"<{tag}>", *names)], axis=0)


def blocks(page: str) -> tuple[list[str], list[np.ndarray]]:
    """The text blocks of a page with the vectors of their tag paths.  Markup,
    scripts, styles and comments are no text; character references are
    decoded and white space is collapsed."""
    texts: list[str] = []
    paths: list[np.ndarray] = []
    open_: list[tuple[str, np.ndarray]] = [("", np.zeros(_PATH, np.float32))]
    levels: defaultdict[str, list[int]] = defaultdict(list)  # where in open_ each tag stands
    parts: list[str] = []
    path, begun = open_[0][1], False

    def finish() -> None:
        nonlocal begun
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        begun = False
        if text:
            texts.append(text)
            paths.append(path)

    def close(level: int) -> None:
        while len(open_) > level:
            levels[open_.pop()[0]].pop()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at:token.start()]
            if not begun:
                path = open_[-1][1]
            begun = begun or not piece.isspace()
            parts.append(piece)
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag not in _INLINE:
            finish()
        elif tag == "br":
            parts.append(" ")
        if token["end"]:
            if levels[tag]:
                close(levels[tag][-1])
        else:
            closes = _CLOSES.get(tag, () if tag in _INLINE else ("p",))
            if any(levels[t] for t in closes):
                held = max((levels[t][-1] for t in _HOLDS if levels[t]), default=0)
                inner = [levels[t][k] for t in closes if (k := bisect_right(levels[t], held)) < len(levels[t])]
                close(min(inner, default=len(open_)))
            if tag not in _EMPTY and tag not in _UNENDED:
                levels[tag].append(len(open_))
                open_.append((tag, open_[-1][1] + _tag_vector(tag, token["attributes"])))
    if at < len(page):
        path = path if parts else open_[-1][1]
        parts.append(page[at:])
    finish()
    return texts, paths


_WORD_TABLE = np.random.default_rng(5).normal(0, _WORDS ** -0.5, (4096, _WORDS)).astype(np.float32)


def _word_sums(texts: list[str], part: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the vectors of all words of every text, and their number.
    About ``part`` characters are hashed at once, so memory does not grow with
    the texts."""
    sums, sizes = np.zeros((len(texts), _WORDS), np.float32), np.zeros(len(texts), np.int64)
    owners: list[int] = []
    words: list[list[bytes]] = []
    held = 0

    def add() -> None:
        size = np.fromiter(map(len, words), np.int64, len(words))
        row = np.fromiter((crc32(w) & 4095 for own in words for w in own), np.int64, int(size.sum()))
        np.add.at(sums, owners, np.add.reduceat(_WORD_TABLE[row], np.cumsum(size) - size, axis=0))
        np.add.at(sizes, owners, size)
        owners.clear()
        words.clear()

    for k, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = text.find(" ", at + part) if len(text) - at > part else -1
            end = len(text) if end < 0 else end
            owners.append(k)
            words.append(text[at:end].lower().encode("utf-8", "replace").split(b" "))
            held += end - at
            at = end + 1
            if held >= part:
                add()
                held = 0
    if words:
        add()
    return sums, sizes


def _inputs(texts: list[str], paths: list[np.ndarray]) -> np.ndarray:
    """One input row per block: tag path, all words, length and a constant."""
    out = np.ones((len(texts), _PATH + _WORDS + 2), np.float32)
    out[:, :_PATH] = paths
    sums, sizes = _word_sums(texts)
    out[:, _PATH:-2] = sums / np.sqrt(sizes)[:, None]
    out[:, -2] = np.log1p(np.fromiter(map(len, texts), np.int64, len(texts))) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, live: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one direction over ``x`` (steps, pages, inputs); ``live`` is 0 where
    a shorter page has no block and keeps its state there."""
    h = c = np.zeros((x.shape[1], _HIDDEN), x.dtype)
    out, kept = np.empty((*x.shape[:2], _HIDDEN), x.dtype), []
    ready = x @ w[:x.shape[2]]
    for t in range(len(x)):
        gates = ready[t] + h @ w[x.shape[2]:]
        i, f, o = np.split(_sigmoid(gates[:, :3 * _HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * _HIDDEN:])
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, new))
        c = live[t] * new + (1 - live[t]) * c
        h = live[t] * o * np.tanh(new) + (1 - live[t]) * h
        out[t] = h
    return out, kept


def _lstm_gradient(x: np.ndarray, live: np.ndarray, w: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
    dw = np.zeros_like(w)
    dh = dc = np.zeros((x.shape[1], _HIDDEN))
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new = kept[t]
        dh = dh + d_out[t]
        top = np.tanh(new)
        dh_live, dc_live = dh * live[t], dc * live[t]
        dnew = dc_live + dh_live * o * (1 - top ** 2)
        gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh_live * top * o * (1 - o), dnew * i * (1 - g ** 2)], axis=1)
        dw[:x.shape[2]] += x[t].T @ gates
        dw[x.shape[2]:] += h.T @ gates
        dh = gates @ w[x.shape[2]:].T + dh * (1 - live[t])
        dc = dnew * f + dc * (1 - live[t])
    return dw


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, live = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], live[:len(page), k] = page, 1
    return x, live


def _label(weights: list[np.ndarray], x: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, tuple]:
    ahead, kept_a = _lstm(x, live, weights[0])
    back, kept_b = _lstm(x[::-1], live[::-1], weights[1])
    both = np.concatenate([ahead, back[::-1], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
    return _sigmoid(both @ weights[2]), (both, kept_a, kept_b)


# Names that sites give to containers of their articles and of everything else.
_ARTICLE = ["<article>", "<main>", "<div class=article-body>", "<div class=post-content>", "<div id=content>", "<section class=entry>",
            "<div class=story-text>", "<div role=main>", "<div class=page>", "<div>"]
_OTHER = {
    "<nav>": "links", "<div class=menu>": "links", "<ul class=navbar>": "links", "<div class=breadcrumb>": "links",
    "<header>": "short", "<div id=header class=banner>": "short", "<div class=cookie-notice>": "notice", "<div class=ad>": "prose",
    "<div class=advert-sponsored>": "prose", "<aside>": "prose", "<div class=sidebar>": "links", "<div class=related>": "links",
    "<form>": "short", "<form class=newsletter-signup>": "notice", "<div class=share-social>": "links", "<footer>": "notice",
    "<div id=footer>": "notice", "<section class=comments>": "prose", "<div id=comments class=comment-list>": "prose",
    "<div class=popup-modal>": "notice",
}
_NOTICE = "we use cookies accept all privacy policy terms subscribe to our newsletter all rights reserved contact about login".split()


def _made_page(rng: Random) -> tuple[str, list[bool]]:
    """A made-up page for training, and which of its blocks are article."""
    syllables = ["ta", "ren", "mo", "the", "is", "und", "que", "lo", "an", "er", "ci", "on", "de", "ing", "ve", "sa"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    prose = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))) + "."
    out, labels = ["<html><head><title>x</title></head><body>"], []

    def other() -> None:
        box = rng.choice(list(_OTHER))
        kind = _OTHER[box] if rng.random() < 0.7 else "prose"
        alone = kind != "links" and rng.random() < 0.5  # text right inside the container
        out.append(box)
        for _ in range(1 if alone else rng.randint(1, 6)):
            text = {"links": word, "short": lambda: prose(1, 4), "notice": lambda: " ".join(rng.choices(_NOTICE, k=rng.randint(3, 12))),
                    "prose": lambda: prose(3, 30)}[kind]()
            out.append(text if alone else f"<li><a href=x>{text}</a></li>" if kind == "links"
                       else f"<p>{text}</p>" if rng.random() < 0.6 else f"<div>{text}</div>")
            labels.append(False)
        out.append(f"</{re.match('<([a-z]+)', box)[1]}>")

    for _ in range(rng.randint(0, 4)):
        other()
    box = rng.choice(_ARTICLE)
    out.append(box)
    for k in range(rng.randint(1, 25)):
        tag = "h1" if k == 0 and rng.random() < 0.7 else rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
        bold = "<b>" if rng.random() < 0.2 else ""
        text = prose(1, 12) if tag[0] == "h" or rng.random() < 0.3 else prose(5, 40)
        out.append(f"<{tag}>{bold}{text}" + (f"</{tag}>" if rng.random() < 0.9 or tag != "p" else ""))
        labels.append(True)
        if rng.random() < 0.04:
            other()
    out.append(f"</{re.match('<([a-z]+)', box)[1]}>")
    for _ in range(rng.randint(0, 4)):
        other()
    return "".join(out), labels


@lru_cache(maxsize=4)
def train_labeller(pages: int = 2000, epochs: int = 6, rate: float = 0.01, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Weights of the labeller, trained on ``pages`` generated layouts."""
    rng = np.random.default_rng(seed)
    layouts = Random(seed)
    made = [_made_page(layouts) for _ in range(pages)]
    rows = [_inputs(*blocks(page)) for page, _ in made]
    size = rows[0].shape[1] + _HIDDEN
    weights = [rng.normal(0, size ** -0.5, (size, 4 * _HIDDEN)), rng.normal(0, size ** -0.5, (size, 4 * _HIDDEN)),
               rng.normal(0, 0.1, (2 * _HIDDEN + 1, 1))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = np.argsort([len(r) + rng.normal(0, 3) for r in rows])
        groups = np.array_split(order, len(order) // 50)
        for k in rng.permutation(len(groups)):
            x, live = _stack([rows[i] for i in groups[k]])
            want = np.zeros((*x.shape[:2], 1))
            for column, i in enumerate(groups[k]):
                want[:len(rows[i]), column, 0] = made[i][1]
            got, (both, kept_a, kept_b) = _label(weights, x, live)
            error = (got - want) * live / live.sum()
            spread = error @ weights[2].T
            gradients = [_lstm_gradient(x, live, weights[0], kept_a, spread[..., :_HIDDEN]),
                         _lstm_gradient(x[::-1], live[::-1], weights[1], kept_b, spread[::-1, :, _HIDDEN:-1]),
                         np.einsum("tbi,tbo->io", both, error)]
            step += 1
            for w, (m, v), g in zip(weights, moments, gradients):
                m *= 0.9
                m += 0.1 * g
                v *= 0.99
                v += 0.01 * g * g
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return tuple(w.astype(np.float32) for w in weights)


def main_texts(pages: list[str], weights: tuple[np.ndarray, ...], cells: int = 20_000) -> list[str]:
    """The article text of every page.  Pages of similar length are labelled
    together, at most ``cells`` blocks at once (a longer page alone)."""
    found = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, (texts, _) in enumerate(found) if texts), key=lambda i: len(found[i][0]))
    while order:
        longest = len(found[order[-1]][0])
        group = order[-max(1, cells // longest):]
        del order[-len(group):]
        x, live = _stack([_inputs(*found[i]) for i in group])
        article = _label(list(weights), x, live)[0][..., 0] >= 0.5
        for k, i in enumerate(group):
            out[i] = "\n".join(t for t, keep in zip(found[i][0], article[:, k]) if keep)
    return out


def extract_text(pages: DataFrame, weights: tuple[np.ndarray, ...]) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages(page_id, url,
    html)``: the article blocks in page order, one line each.

    Null and empty html, and pages without an article, give an empty text.
    Repeated rows and null ids stay; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], weights)
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(scan, "page_id long, url string, text string, n_chars long")
