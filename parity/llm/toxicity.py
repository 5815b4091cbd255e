"""A toxicity classifier on subword embeddings.

Each word is the average of the vectors of its character n-grams, each
passage the average of its words, and a linear softmax tells toxic passages
from others.  Vectors and softmax are learned jointly.  A misspelt or inflected
insult shares most n-grams with the ones seen in training.

An insult must not drown in a long text, so a text is as toxic as its most
toxic passage.  Training reads one passage of each text: at first a random
one, later the one that scores highest so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.words import LETTERS, Words, mix, split_words, text_bytes, text_slices, word_hashes

_BUCKETS = 1 << 17
_SIZES = range(3, 7)


def _subwords(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams (3 to 6 bytes) of every word between its
    end marks, and how many each word has (at least one)."""
    size = end - start + 2
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    offset = np.arange(int(size.sum())) - begin[owner]
    inner = (offset > 0) & (offset < size[owner] - 1)
    letters = np.where(offset == 0, 1, 2).astype(np.uint64)
    letters[inner] = buffer[start[owner[inner]] + offset[inner] - 1]
    left = size[owner] - offset
    gram, grams, owners = letters, [], []
    padded = np.concatenate([letters, np.zeros(max(_SIZES), np.uint64)])
    for n in range(2, max(_SIZES) + 1):
        gram = gram | padded[n - 1:n - 1 + len(letters)] << np.uint64(8 * (n - 1))
        if n in _SIZES:
            whole = left >= n
            grams.append(mix(gram[whole] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) % np.uint64(_BUCKETS))
            owners.append(owner[whole])
    owner = np.concatenate(owners)
    by = np.argsort(owner, kind="stable")
    return np.concatenate(grams)[by].astype(np.int64), np.bincount(owner, minlength=len(size))


def _vocabulary(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words: their n-gram buckets and how many; then the word at each
    token, and each text's first token.  A word said again within ``width``
    words counts once, or texts of one repeated word would look extreme."""
    _, seen, token = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    grams, count = _subwords(words.buffer, words.start[seen], words.end[seen])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    by = np.lexsort((token, text))
    again = np.zeros(len(token), bool)
    again[by[1:]] = (token[by[1:]] == token[by[:-1]]) & (text[by[1:]] == text[by[:-1]]) & (by[1:] - by[:-1] < width)
    return grams, count, token[~again], np.searchsorted(text[~again], np.arange(len(words.first)))


def _passages(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of passages of ``width`` words; each begins half a
    width after the one before, so none is cut without being whole in another."""
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(1, -(-(size - width // 2) // (width // 2))), 0)
    text = np.repeat(np.arange(len(size)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[text] + step * (width // 2), text


def _passage_scores(value: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean word value, first word, end and text of every passage; a shorter
    one counts as filled up with neutral words."""
    lo, text = _passages(first, width)
    hi = np.minimum(lo + width, first[text + 1])
    total = np.concatenate([[0.0], np.cumsum(value)])
    return (total[hi] - total[lo]) / width, lo, hi, text


@dataclass
class ToxicityModel:
    """``weight`` has, for each n-gram bucket, its vector times the difference
    of the two softmax rows: all that scoring needs."""

    weight: np.ndarray
    bias: float
    width: int

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the toxic class for each text."""
        words = split_words(texts, LETTERS)
        logit = np.full(len(texts), -np.inf)
        if len(words.start):
            grams, count, token, first = _vocabulary(words, self.width)
            value = np.add.reduceat(self.weight[grams], np.cumsum(count) - count) / count
            mean, _, _, text = _passage_scores(value[token], first, self.width)
            np.maximum.at(logit, text, mean)
        logit = np.where(np.isinf(logit), 0.0, logit) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _gather(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions ``first[i] .. first[i] + count[i] - 1`` for every i, joined."""
    return np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)


def _texts_with(grams: np.ndarray, count: np.ndarray, token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """In how many texts each n-gram bucket occurs."""
    begin, out = np.cumsum(count) - count, np.zeros(_BUCKETS, np.int64)
    for lo, hi in zip(first[:-1], first[1:]):
        word = np.unique(token[lo:hi])
        out[np.unique(grams[_gather(begin[word], count[word])])] += 1
    return out


def train(texts: list[bytes], toxic: np.ndarray, width: int = 32, dim: int = 8, random_epochs: int = 4,
          top_epochs: int = 16, rate: float = 0.05, min_texts: int = 10, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax with Adam.  N-grams in fewer than ``min_texts``
    texts would only be learned by heart and keep a zero vector.  With one
    class only, or no texts, the model gives every text the share of toxic
    ones."""
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    words = split_words(texts, LETTERS)
    if share in (0.0, 1.0) or not len(words.start):
        return ToxicityModel(np.zeros(_BUCKETS), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))), width)
    rng = np.random.default_rng(seed)
    grams, count, token, first = _vocabulary(words, width)
    begin = np.cumsum(count) - count
    vectors = rng.normal(0, 0.1, (_BUCKETS, dim))
    common = _texts_with(grams, count, token, first) >= min_texts
    vectors[~common] = 0
    softmax, bias = rng.normal(0, 0.1, (2, dim)), np.zeros(2)
    params = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    usable = np.flatnonzero(np.diff(first))
    balance = np.where(toxic, 0.5 / share, 0.5 / (1 - share))
    step = 0
    for epoch in range(random_epochs + top_epochs):
        value = np.add.reduceat((vectors @ (softmax[1] - softmax[0]))[grams], begin) / count
        mean, a, b, text = _passage_scores(value[token], first, width)
        by = np.lexsort((mean if epoch >= random_epochs else rng.random(len(mean)), text))
        top = by[np.flatnonzero(np.append(np.diff(text[by]) > 0, True))]
        lo, hi = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        lo[text[top]], hi[text[top]] = a[top], b[top]
        # Some clean passages are cut short: a text of few words is not toxic for want of others.
        short = ~toxic & (rng.random(len(texts)) < 0.25)
        hi[short] = np.minimum(hi, lo + rng.integers(0, width, len(texts)))[short]
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 128)):
            size = hi[batch] - lo[batch]
            word = token[_gather(lo[batch], size)]
            row = np.repeat(np.repeat(np.arange(len(batch)), size), count[word])
            share_of = np.repeat(1 / (np.repeat(np.maximum(size, width), size) * count[word]), count[word])
            gram = grams[_gather(begin[word], count[word])]
            row, share_of, gram = row[common[gram]], share_of[common[gram]], gram[common[gram]]
            used, at = np.unique(gram, return_inverse=True)
            hidden = np.stack([np.bincount(row, share_of * vectors[gram, d], len(batch)) for d in range(dim)], 1)
            logits = hidden @ softmax.T + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - np.eye(2)[toxic[batch].astype(int)]) * balance[batch, None] / len(batch)
            pull = error @ softmax
            into = np.stack([np.bincount(at, share_of * pull[row, d], len(used)) for d in range(dim)], 1)
            gradients = [into, error.T @ hidden, error.sum(0)]
            step += 1
            for k, (param, (m, v), g) in enumerate(zip(params, moments, gradients)):
                own = used if k == 0 else slice(None)
                m[own] = 0.9 * m[own] + 0.1 * g
                v[own] = 0.99 * v[own] + 0.01 * g * g
                param[own] -= rate * (m[own] / (1 - 0.9 ** step)) / (np.sqrt(v[own] / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]), width)


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500,
             longest: int = 1 << 15) -> ToxicityModel:
    """A model from labelled documents: ``labels(doc_id, toxic)`` where
    ``usable`` holds.  Learns from a fixed pseudo-random sample of at most
    ``per_class`` documents of each class and ``longest`` bytes each, which
    bounds the driver's memory.  Rows without a label, id or text are left out."""
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.where(F.octet_length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return train(text_bytes(rows.column("text")), rows.column("toxic").to_numpy() == 1)


def _scorer(model: ToxicityModel) -> ToxicityModel:
    return ToxicityModel(model.weight.astype(np.float32), model.bias, model.width)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that the text is toxic, of every row
    of ``docs(doc_id, text)``.  Whole texts are read.  Null and empty texts,
    and texts without words, get the model's score of a neutral passage;
    repeated rows and null ids stay and other columns are ignored."""
    own = _scorer(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(own.scores(text_bytes(batch.column("text"))))],
                                  names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""
    own = _scorer(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(own.scores(text_bytes(batch.column("text").cast(pa.binary()))) < threshold))

    return docs.mapInArrow(scan, docs.schema)
