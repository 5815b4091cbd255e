"""Drawing documents so that the sample resembles a target collection.

Every word sequence of a text falls into one of a fixed number of buckets.  A
bucket's gain is the logarithm of how much more frequent it is in the target
than in the corpus; a text weighs the mean gain of its sequences.  Adding
Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the weights.

The lowest drawn sum is found without sorting the corpus.  Each round, tasks
report the median of the keys that remain.  The median of those medians,
weighted by how many keys each task has left, discards a guaranteed share of
them.  Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.running import running_totals
from parity.llm.storage import stored
from parity.llm.words import LETTERS, split_words, text_bytes, text_slices, word_hashes

_FIRST, _LAST = -(1 << 63), (1 << 63) - 1


def _feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it stands
    in, and the number of words of each text."""
    words = split_words(texts, LETTERS)
    n_words = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), n_words)
    _, seen, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    buffer = words.buffer.tobytes()
    spelt = [buffer[a:b] for a, b in zip(words.start[seen].tolist(), words.end[seen].tolist())]
    sums = np.fromiter(map(crc32, spelt), np.int64, len(spelt))[word]
    found, owner = [sums % buckets], [text]
    for n in range(2, longest + 1):
        # A run continues the checksum of the run without its last word.
        inside = text[n - 1:] == text[:len(text) - n + 1]
        pairs, at = np.unique(np.stack([sums[:-1], word[n - 1:]], 1), axis=0, return_inverse=True)
        longer = np.fromiter((crc32(b" " + spelt[w], c) for c, w in pairs.tolist()), np.int64, len(pairs))
        sums = longer[at.ravel()]
        found.append(sums[inside] % buckets)
        owner.append(text[:len(inside)][inside])
    return np.concatenate(found), np.concatenate(owner), n_words


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in text_slices(batches):
            total += np.bincount(_feature_buckets(text_bytes(rows.column("text")), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its frequency in ``target``
    over that in ``docs``, rounded down; each bucket counts one feature more
    than it has.  Both tables have a column ``text``; null texts count as
    empty.  At most ``buckets`` counts of each table reach the driver."""
    s = _bucket_counts(docs, longest, buckets).astype(float)
    t = _bucket_counts(target, longest, buckets).astype(float)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (mean gain, rounded down; 0
    without features) of every row of ``docs(doc_id, text)``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            bucket, text, n_words = _feature_buckets(text_bytes(rows.column("text")), longest, len(gains))
            n = np.bincount(text, minlength=rows.num_rows)
            total = np.zeros(rows.num_rows, np.int64)
            np.add.at(total, text, gains[bucket])
            yield pa.record_batch([rows.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _middle(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> tuple[int, int]:
    """The weighted median of the pairs (a, b)."""
    by = np.lexsort((b, a))
    at = by[np.searchsorted(np.cumsum(size[by]), size.sum() / 2)]
    return int(a[at]), int(b[at])


def _split_at(pivot: tuple[int, int], low: tuple[int, int], high: tuple[int, int]):
    """Per task, of the keys between ``low`` and ``high`` (both excluded): how
    many come before, at and after ``pivot``, and a median of either side."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal, medians = 0, {-1: [], 1: []}
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            order = lambda key: np.where(a == key[0], np.sign((b > key[1]).astype(int) - (b < key[1])), np.where(a > key[0], 1, -1))
            left = (order(low) > 0) & (order(high) < 0)
            side = order(pivot)
            equal += int((left & (side == 0)).sum())
            for s, found in medians.items():
                own = left & (side == s)
                if own.any():
                    found.append((*_middle(a[own], b[own], np.ones(own.sum())), int(own.sum())))
        for s, found in medians.items():
            if found:
                parts = np.array(found)
                yield pa.record_batch([[s], *([x] for x in _middle(*parts.T)), [int(parts[:, 2].sum())]], names=["side", "a", "b", "n"])
        yield pa.record_batch([[0], [pivot[0]], [pivot[1]], [equal]], names=["side", "a", "b", "n"])
    return split


def smallest_keys_end(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The ``k``-th smallest of the pairs ``keys(a, b)`` of longs without
    nulls, repeated pairs counted each time; None if ``k`` is 0 or there are
    fewer.

    A round reads the keys once and sends three rows a task to the driver; the
    number of rounds grows with the logarithm of the number of keys.
    """
    low, high = (_FIRST, _FIRST), (_LAST, _LAST)
    pivot = low
    while k > 0:
        rows = keys.mapInArrow(_split_at(pivot, low, high), "side long, a long, b long, n long").collect()
        sides = {s: np.array([r[1:] for r in rows if r["side"] == s], np.int64).reshape(-1, 3) for s in (-1, 0, 1)}
        before, equal = int(sides[-1][:, 2].sum()), int(sides[0][:, 2].sum())
        if before < k <= before + equal:
            return pivot
        if k <= before:
            high, left = pivot, sides[-1]
        else:
            k -= before + equal
            low, left = pivot, sides[1]
        if not len(left):
            return None
        pivot = _middle(*left.T)
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words so
    that they resemble ``target(text)``.

    Returns doc_id, n_features (runs of 1 to ``longest`` words), weight,
    score (weight plus noise fixed by ``seed`` and doc_id) and rank of every
    row of ``docs(doc_id, text)``; rank counts the drawn rows from the highest
    score on, ties by doc_id, and is null for the others.

    A null text counts as empty and a null doc_id as the smallest id.  Of
    repeated rows each may be drawn.  Without a target every bucket is judged
    by the corpus alone, an empty ``docs`` gives an empty result, and other
    columns are ignored.
    """
    gains = bucket_gains(docs, target, longest, buckets)
    part = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(part, 16, 10).cast("double") + 0.5) / float(1 << 32))))
    scored = stored(weigh_texts(docs, gains, longest).withColumn("score", F.col("weight") + noise), "scored-texts")
    able = F.col("n_words") >= min_words
    keyed = scored.withColumns({"_a": -F.col("score"), "_b": F.coalesce("doc_id", F.lit(_FIRST + 1))})
    k = percent * scored.where(able).count() // 100
    end = smallest_keys_end(keyed.where(able).select(F.col("_a").alias("a"), F.col("_b").alias("b")), k)
    result = ["doc_id", "n_features", "weight", "score"]
    if end is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    drawn = able & ((F.col("_a") < end[0]) | (F.col("_a") == end[0]) & (F.col("_b") <= end[1]))
    winners = keyed.where(drawn).select(*result, F.lit(0).cast("long").alias("all"), F.col("_a").alias("a"), F.col("_b").alias("b"))
    # Repeated rows at the very end may exceed the number to draw.
    ranked = running_totals(winners, "all", ["a", "b"], {}).select(
        *result, F.when(F.col("position") <= k, F.col("position")).alias("rank"))
    return ranked.union(keyed.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
