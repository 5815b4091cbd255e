"""Words of whole batches of texts as numpy arrays.

Texts arrive as UTF-8 bytes (cast the column to ``binary``).  Upper-case
ASCII letters are folded; everything else keeps its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FOLD = bytes(range(256)).lower()
# Separators of words that are runs of anything but white space.
_BLANKS = {0x20, *range(0x09, 0x0E)}
# Word characters of the narrower kind: ASCII digits, letters and all non-ASCII.
_LETTERS = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}

#: Folding tables: byte -> folded byte, with every separator turned to a space.
NOT_BLANK = bytes(0x20 if c in _BLANKS else c for c in _FOLD)
LETTERS = bytes(c if c in _LETTERS else 0x20 for c in _FOLD)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices holding at most ``limit`` bytes of
    text (one longer text is a slice of its own), which bounds the memory of
    the arrays made from them."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as bytes, null as empty."""
    return [t or b"" for t in column.to_pylist()]


@dataclass
class Words:
    """Word ``i`` is ``buffer[start[i]:end[i]]``; text ``t`` has the words
    ``first[t]`` up to ``first[t + 1]``."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes], table: bytes) -> Words:
    """All words of ``texts`` after folding with ``table``."""
    buffer = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
    blank = buffer == 0x20
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = change[0::2], change[1::2]
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    at = np.concatenate([[0], np.cumsum(length + 1)])
    return Words(buffer, start, end, np.searchsorted(start, at))


_BLOCK = 1 << 17
_ODD = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = _powers(_ODD, _BLOCK)
_INVERSE = _powers(pow(_ODD, -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every batch and task.

    Sums of byte values times powers of an odd number give all hashes of a
    block of text from one running sum.  A word longer than a block is hashed
    on its own.
    """
    start, end, n = words.start, words.end, len(words.start)
    out = np.empty(n, np.uint64)
    i = 0
    while i < n:
        base = start[i]
        j = int(np.searchsorted(end, base + _BLOCK - 1, "right"))
        if j <= i:
            digest = hashlib.blake2b(words.buffer[base:end[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        piece = words.buffer[base:end[j - 1]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUE[piece] * _POWER[:len(piece)], out=total[1:])
        s = start[i:j] - base
        out[i:j] = mix((total[end[i:j] - base] - total[s]) * _INVERSE[s])
        i = j
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, whatever ``width`` costs
    the same: the difference of two running sums.  Entry ``i`` starts at word
    ``i``; windows are not aware of text boundaries."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = _BLOCK - width
    for lo in range(0, n, step):
        hi = min(n, lo + step)
        piece = hashes[lo:hi + width - 1]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWER[:len(piece)], out=total[1:])
        out[lo:hi] = mix((total[width:] - total[:-width]) * _INVERSE[:hi - lo])
    return out
