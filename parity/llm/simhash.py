"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked if at most three of their 64 bits differ.  To
find such pairs without comparing all, fingerprints meet at *anchors*: the
words of a covering code.  In the Hamming code of length 31 every 31-bit
word lies within one bit of an anchor.  If two fingerprints differ in at most
three bits, one of their halves differs in at most one, so both halves lie
within 1 + 1 bits of the anchor nearest to one of them.  Each fingerprint is
therefore copied to all anchors within two bits of either half (at most 32)
and compared there only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.components import star_roots
from parity.llm.storage import stored
from parity.llm.words import NOT_BLANK, split_words, text_bytes, text_slices

MAX_BITS = 3
_SEED = 42

# _LANES[b] has bit k of the byte b in its k-th byte, so that sums of up to 255 entries count eight bits at once.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text: a bit is set if it is set in
    more than half of the hashes of all shingles, repeats included."""
    plain = [b" ".join(t.translate(NOT_BLANK).split()) for t in texts]
    words = split_words(plain, NOT_BLANK)
    data, size = words.buffer.tobytes(), np.diff(words.first)
    count = np.where(size > 0, np.maximum(size - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.cumsum(count) - count
    lo = words.first[text] + np.arange(len(text)) - begin[text]
    hi = np.minimum(lo + shingle, words.first[text + 1]) - 1
    hashed = xxhash.xxh64_intdigest
    h = np.fromiter((hashed(data[a:b], _SEED) for a, b in zip(words.start[lo].tolist(), words.end[hi].tolist())),
                    np.uint64, len(lo))
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(count)
    if not len(some):
        return out
    lanes = _LANES[h.view(np.uint8).reshape(-1, 8)]
    # Add up at most 255 shingles at a time, then the sums of each text.
    pieces = -(-count[some] // 255)
    first = np.cumsum(pieces) - pieces
    owner = np.repeat(np.arange(len(some)), pieces)
    cuts = begin[some][owner] + (np.arange(len(owner)) - first[owner]) * 255
    sums = np.add.reduceat(lanes, cuts, axis=0).view(np.uint8)
    bits = np.add.reduceat(sums, first, axis=0, dtype=np.int64) * 2 > count[some][:, None]
    out[some] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint (as a signed 64-bit integer) of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = _fingerprints(text_bytes(batch.column("text")), shingle)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, bits long")


def _flips() -> np.ndarray:
    """Row s: what to flip in a 31-bit word with syndrome s to reach each
    anchor within two bits (one row entry repeats where there are fewer)."""
    out = np.zeros((32, 16), np.int64)
    for s in range(1, 32):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        out[s] = [1 << s - 1, *pairs]
    return out


_FLIPS = _flips()
_SYNDROME = np.zeros((4, 256), np.uint8)
for _byte in range(4):
    for _bit in range(8):
        _place = _byte * 8 + _bit + 1
        if _place < 32:
            _SYNDROME[_byte][(np.arange(256) >> _bit) & 1 == 1] ^= _place


def _anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, row of ``bits``) pairs; the two halves have own anchors."""
    anchor, row = [], []
    for half in range(2):
        word = (bits >> np.int64(32 * half)) & np.int64(0x7FFFFFFF)
        syndrome = np.bitwise_xor.reduce([_SYNDROME[k][(word >> np.int64(8 * k)) & np.int64(255)] for k in range(4)])
        near = word[:, None] ^ _FLIPS[syndrome]
        keep = np.ones(near.shape, bool)
        keep[syndrome == 0, 1:] = False
        anchor.append((near | np.int64(half << 31))[keep])
        row.append(np.broadcast_to(np.arange(len(bits))[:, None], near.shape)[keep])
    return np.concatenate(anchor), np.concatenate(row)


def _link(key: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within ``max_bits`` connect, among
    rows of equal ``key`` (sorted): at most one link a row, not all pairs."""
    root = np.arange(len(key))
    step = 1
    active = np.flatnonzero(key[1:] == key[:-1])
    while len(active):
        a, b = active, active + step
        near = np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)) <= max_bits
        a, b = a[near], b[near]
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            if len(a):
                np.minimum.at(root, b, a)
                while not np.array_equal(up := root[root], root):
                    root = up
        step += 1
        active = active[active + step < len(key)]
        active = active[key[active] == key[active + step]]
    moved = np.flatnonzero(root != np.arange(len(key)))
    return bits[moved], bits[root[moved]]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, run: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``nodes(bits)``
    which chains of pairs within ``max_bits`` bits connect.

    An anchor with more than ``run`` fingerprints is cut into runs, and every
    two runs are compared in a task of their own.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors cover at most {MAX_BITS} differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for lo in range(0, len(bits), 10_000):
                anchor, row = _anchors(bits[lo:lo + 10_000])
                yield pa.record_batch([pa.array(anchor), pa.array(bits[lo:lo + 10_000][row])], names=["anchor", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows by anchor.  A full run of one anchor is put off: its
        rows leave with the number of the run, to be compared run by run."""
        left_key, left_bits, number = np.empty(0, np.int64), np.empty(0, np.int64), 0

        def rows(a: np.ndarray, b: np.ndarray, part: int | None) -> pa.RecordBatch:
            return pa.record_batch([pa.array(a), pa.array(b), pa.array([part] * len(a), pa.int32())],
                                   names=["a", "b", "run"])

        for batch in batches:
            key = np.concatenate([left_key, batch.column("anchor").to_numpy()])
            bits = np.concatenate([left_bits, batch.column("bits").to_numpy()])
            last = int(np.searchsorted(key, key[-1]))
            if last and number:  # the rest of an anchor whose runs were put off
                end = int(np.searchsorted(key, key[0], "right"))
                yield rows(key[:end], bits[:end], number)
                key, bits, last, number = key[end:], bits[end:], last - end, 0
            if last:
                yield rows(*_link(key[:last], bits[:last], max_bits), None)
            left_key, left_bits = key[last:], bits[last:]
            while len(left_key) >= run:
                yield rows(left_key[:run], left_bits[:run], number)
                left_key, left_bits, number = left_key[run:], left_bits[run:], number + 1
        if number:
            yield rows(left_key, left_bits, number)
        elif len(left_key):
            yield rows(*_link(left_key, left_bits, max_bits), None)

    def compare_runs(table: pa.Table) -> pa.Table:
        bits = np.unique(table.column("b").to_numpy())
        a, b = _link(np.zeros(len(bits), np.int64), bits, max_bits)
        return pa.table({"a": a, "b": b})

    copies = nodes.select("bits").mapInArrow(spread, "anchor long, bits long")
    found = stored(copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long, run int"),
                   "anchor-links")
    runs = found.where("run is not null")
    last = runs.groupBy("a").agg(F.max("run").alias("last"))
    cells = (runs.join(last, "a").select("a", "b", "run", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .select("a", "b", F.least("run", "other").alias("i"), F.greatest("run", "other").alias("j")))
    late = cells.groupBy("a", "i", "j").applyInArrow(compare_runs, "a long, b long")
    return found.where("run is null").select("a", "b").union(late)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents of ``docs(doc_id, text)``.

    Words are runs of non-blank characters, ASCII letters lower-cased; a
    text of fewer than ``shingle`` words is one shingle.  Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    among all documents reachable through links of at most ``max_bits`` bits.

    Texts without words (null, empty) have fingerprint zero and are linked
    like others.  Repeated rows stay repeated.  A null doc_id is never the
    smallest; a group of such rows alone has a null component_id.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = star_roots(near_links(nodes, max_bits)).withColumnRenamed("node", "bits")
    linked = nodes.join(roots, "bits", "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(least, "root").select("bits", "component_id")
    return rows.join(groups, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                            "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest
    doc_id, with all its columns.  Of rows that repeat a doc_id one stays;
    rows without a doc_id cannot be told apart and all stay."""
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
