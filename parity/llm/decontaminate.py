"""Finding benchmark passages in training documents.

The windows of ``width`` consecutive words of every benchmark item are
hashed and sent to all tasks.  A task slides the same window over its whole
documents, looks each hash up and compares the words of every hit before it
counts.  Documents are never shuffled.

A benchmark larger than ``part_bytes`` of text is searched in parts, one
pass over the documents each, so what is broadcast has a fixed size limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored
from parity.llm.words import LETTERS, Words, split_words, text_bytes, text_slices, window_hashes, word_hashes

_FILTER_BITS = 22


def _index(items: list[tuple[str | None, bytes]], width: int) -> dict:
    """Plain arrays for broadcasting: per window length, the sorted window
    hashes with the item and first word of each; and the items' words."""
    words = split_words([text for _, text in items], LETTERS)
    hashes = word_hashes(words)
    length = np.diff(words.first)
    tables = []
    for size in sorted({*np.minimum(length[length > 0], width).tolist()}):
        own = np.flatnonzero(np.minimum(length, width) == size)
        start = np.concatenate([np.arange(words.first[i], words.first[i + 1] - size + 1) for i in own])
        item = np.repeat(own, length[own] - size + 1)
        key = window_hashes(hashes, size)[start]
        by = np.argsort(key, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[(key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        tables.append((size, key[by], start[by], item[by], seen))
    return {"ids": [i for i, _ in items], "tables": tables,
            "buffer": words.buffer.tobytes(), "start": words.start, "end": words.end}


def _find(words: Words, index: dict) -> tuple[np.ndarray, list[set[int]]]:
    """Which words lie in a benchmark window, and the items found per text."""
    hit = np.zeros(len(words.start) + 1, np.int64)
    found: list[set[int]] = [set() for _ in range(len(words.first) - 1)]
    hashes = word_hashes(words)

    def same(at: int, other: int, size: int) -> bool:
        return all(words.buffer[words.start[at + k]:words.end[at + k]].tobytes()
                   == index["buffer"][index["start"][other + k]:index["end"][other + k]] for k in range(size))

    for size, keys, starts, items, seen in index["tables"]:
        window = window_hashes(hashes, size)
        at = np.flatnonzero(seen[(window >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        lo, hi = np.searchsorted(keys, window[at], "left"), np.searchsorted(keys, window[at], "right")
        text = np.searchsorted(words.first, at, "right") - 1
        inside = (hi > lo) & (at + size <= words.first[text + 1])
        for a, t, i, j in zip(at[inside].tolist(), text[inside].tolist(), lo[inside].tolist(), hi[inside].tolist()):
            match = [k for k in range(i, j) if same(a, int(starts[k]), size)]
            if match:
                hit[a] += 1
                hit[a + size] -= 1
                found[t].update(int(items[k]) for k in match)
    return np.cumsum(hit[:-1]) > 0, found


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's distinct items in parts of about ``part_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text")
                             ).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        yield [(r.id, bytes(r.text)) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """Benchmark passages in every document of ``docs(doc_id, text)``.

    Words are runs of ASCII letters and digits and non-ASCII characters,
    lower-cased in ASCII.  An item matches where ``width`` of its consecutive
    words stand in the document; an item with fewer words matches as a whole.
    Returns doc_id, n_words, n_hit (words inside any match), item_ids (sorted
    texts of the ids of matching items) and contaminated.

    Null and empty texts have no words.  Items without words match nothing;
    an item without an id marks words but is not listed.  Repeated documents
    stay repeated, repeated items count once, other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("item_ids"))
    for number, items in enumerate(_parts(benchmark, part_bytes)):
        shared = spark.sparkContext.broadcast(_index(items, width))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words = split_words(text_bytes(batch.column("text")), LETTERS)
                hit, found = _find(words, shared.value)
                ids = shared.value["ids"]
                hits, names = batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
                for t, items in enumerate(found):
                    if items:
                        lo, hi = words.first[t], words.first[t + 1]
                        hits[t] = sorted({*hits[t], *np.flatnonzero(hit[lo:hi]).tolist()})
                        names[t] = sorted({*names[t], *(ids[i] for i in items if ids[i] is not None)})
                yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(np.diff(words.first)),
                                       pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))],
                                      names=["doc_id", "text", "n_words", "hits", "item_ids"])

        if number:
            rows = stored(rows, "benchmark-hits")
        rows = rows.mapInArrow(scan, rows.schema)
    return rows.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "item_ids",
                       (F.size("hits") > 0).alias("contaminated"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.
    Matches as in :func:`find_leaks`; null and empty texts stay."""
    for items in _parts(benchmark, part_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(_index(items, width))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words = split_words(text_bytes(batch.column("text").cast(pa.binary())), LETTERS)
                yield batch.filter(pa.array([not items for items in _find(words, shared.value)[1]]))

        docs = docs.mapInArrow(scan, docs.schema)
    return docs
