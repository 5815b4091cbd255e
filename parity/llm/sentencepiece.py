"""SentencePiece BPE encoding and decoding, vectorised over many words.

All distinct words of a batch are encoded together as one flat array of
symbols.  In every round each word merges its best pair of neighbours, at all
places at once, and the array is compacted; words without a pair are done.

No piece joins two words (a space only begins pieces), so words are encoded
on their own and each distinct one once per task.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.words import Words, text_bytes, text_slices, word_hashes

_SPACE, _NEWLINE, _MARK = 0x20, 0x0A, "▁"  # the model writes a space as this mark
_NEVER = np.iinfo(np.int32).max
_MANY = 1 << 20


@dataclass
class PieceModel:
    """Plain arrays of a BPE model.  Symbols are piece ids; a character that
    is no piece is ``size`` plus its code point."""

    size: int
    chars: np.ndarray  # code points that are pieces, sorted
    char_ids: np.ndarray
    pairs: np.ndarray  # left symbol << 32 | right symbol, sorted
    merged: np.ndarray
    rank: np.ndarray
    single: np.ndarray  # ranks whose merges may open a better pair: one merge at a time
    bytes_from: int  # id of the piece of byte 0
    text: np.ndarray  # decoded bytes of all pieces, one after the other
    cut: np.ndarray
    splits_lines: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.  Only BPE models with byte pieces that keep the
        text as it is and put one space before it are supported."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "a  ﬁ Ａ\t b "
        if "".join(model.encode("a  b ", out_type=str)) != f"{_MARK}a{_MARK * 2}b{_MARK}" or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path}: the model changes the text before it encodes it")
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        is_byte = [model.is_byte(i) for i in range(size)]
        if sum(is_byte) != 256:
            raise ValueError(f"{path}: the model has no byte pieces")
        first_byte = is_byte.index(True)
        usable = {p.replace(_MARK, " "): i for i, p in enumerate(pieces)
                  if not (is_byte[i] or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        symbol = lambda s: usable.get(s, size + ord(s) if len(s) == 1 else -1)
        score = {i: model.get_score(i) for i in usable.values()}
        order = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        table = {}
        for piece, i in usable.items():
            for k in range(1, len(piece)):
                left, right = symbol(piece[:k]), symbol(piece[k:])
                if left >= 0 and right >= 0:
                    table[left << 32 | right] = (i, order[score[i]])
        pairs = np.array(sorted(table), np.int64)
        merged, rank = np.array([table[p] for p in pairs.tolist()]).T
        of_piece = np.full(size, -1)
        of_piece[merged] = rank
        single = np.zeros(len(order), bool)
        for part in (pairs >> 32, pairs & 0xFFFFFFFF):
            made = part < size
            made[made] = of_piece[part[made]] >= rank[made]
            single[of_piece[part[made]]] = True
        surface = [bytes([i - first_byte]) if is_byte[i] else b"" if model.is_control(i)
                   else " ⁇ ".encode() if model.is_unknown(i) else p.replace(_MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        chars = sorted((ord(p), i) for p, i in usable.items() if len(p) == 1)
        return cls(size, *np.array(chars).T, pairs, merged.astype(np.int64), rank.astype(np.int32), single, first_byte,
                   np.frombuffer(b"".join(surface), np.uint8), np.cumsum([0, *map(len, surface)]),
                   not any("\n" in p for p in usable))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of neighbours, and its place in the pair table."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], _NEVER), at

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        texts = [w.decode("utf-8", "replace") for w in words]
        point = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.minimum(np.searchsorted(self.chars, point), len(self.chars) - 1)
        symbol = np.where(self.chars[at] == point, self.char_ids[at], self.size + point)
        done_symbol, done_word = [], []
        rank = np.full(len(symbol), _NEVER, np.int32)
        place = np.zeros(len(symbol), np.int64)
        stale = np.arange(len(symbol))  # pairs to look up: (i, i + 1)
        while len(symbol):
            stale = stale[stale < len(symbol) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale], place[stale] = self._ranks(symbol[stale], symbol[stale + 1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(word)))
            open_ = np.repeat(best < _NEVER, size)
            if not open_.all():
                done_symbol.append(symbol[~open_])
                done_word.append(word[~open_])
                symbol, word, rank, place = symbol[open_], word[open_], rank[open_], place[open_]
                if not len(symbol):
                    break
                size, best = size[best < _NEVER], best[best < _NEVER]
                first = np.cumsum(size) - size
            merge = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs (a run of neighbours) every second one merges, from the left.
            start = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
            run = np.arange(len(merge)) - np.repeat(start, np.diff(np.append(start, len(merge))))
            keep = run % 2 == 0
            alone = self.single[rank[merge]]
            if alone.any():
                keep &= ~alone | (np.diff(word[merge], prepend=-1) != 0)
            merge = merge[keep]
            symbol[merge] = self.merged[place[merge]]
            left = np.ones(len(symbol), bool)
            left[merge + 1] = False
            rank[merge] = _NEVER
            before = merge[merge > 0] - 1
            before = np.where(left[before], before, before - 1)
            rank[before] = _NEVER
            moved = np.cumsum(left) - 1
            stale = np.unique(moved[np.concatenate([merge, before])])
            symbol, word, rank, place = symbol[left], word[left], rank[left], place[left]
        symbol = np.concatenate([*done_symbol, np.empty(0, np.int64)])
        word = np.concatenate([*done_word, np.empty(0, np.int64)])
        by = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[by], word[by], len(texts))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the pieces of their UTF-8 bytes."""
        point = symbol - self.size
        length = np.where(point < 0, 1, 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF))
        out = np.repeat(symbol, length)
        first = np.cumsum(length) - length
        for size, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
            own = np.flatnonzero((point >= 0) & (length == size))
            for k in range(size):
                bits = point[own] >> 6 * (size - 1 - k)
                out[first[own] + k] = self.bytes_from + (lead | bits if k == 0 else 0x80 | bits & 0x3F)
        return out, np.bincount(word, length, n).astype(np.int64)

    def decode(self, ids: np.ndarray, size: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ``size`` ids."""
        length = np.diff(self.cut)[ids]
        end = np.cumsum(length)
        data = self.text[np.arange(end[-1] if len(end) else 0) + np.repeat(self.cut[ids] - (end - length), length)].tobytes()
        stop = np.cumsum(size)
        cut = np.concatenate([[0], end])[np.concatenate([[0], stop])].tolist()
        own_space = [n > 0 and self.text[self.cut[ids[s - n]]:self.cut[ids[s - n]] + 1].tobytes() == b" " and ids[s - n] >= self.bytes_from + 256
                     for s, n in zip(stop.tolist(), size.tolist())]
        return [data[a + skip:b].decode("utf-8", "each-byte") for a, b, skip in zip(cut, cut[1:], own_space)]


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for each byte that is not UTF-8."""
    return "�" * (error.end - error.start), error.end


class _Encoder:
    """Encodes texts, remembering the distinct words of the task."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.entry = np.empty(0, np.int64)
        self.ids, self.first, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        mark = _MARK.encode()
        texts = [b" " + (t.replace(mark, b" ") if mark in t else t) if t else t for t in texts]
        data = b"".join(texts)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        if not data:
            return np.empty(0, np.int32), size
        buffer = np.frombuffer(data, np.uint8)
        begins = buffer == _SPACE
        begins[1:] &= buffer[:-1] != _SPACE
        if self.model.splits_lines:
            begins |= buffer == _NEWLINE
        text_at = np.cumsum(size) - size
        begins[text_at[size > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(buffer))
        key, seen, token = np.unique(word_hashes(Words(buffer, start, end, start)), return_index=True, return_inverse=True)
        if len(self.known) > _MANY:
            self._forget()
        at = np.searchsorted(self.known, key)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != key[~new]
        fresh = seen[new]
        if len(fresh):
            ids, count = self.model.encode_words([data[a:b] for a, b in zip(start[fresh].tolist(), end[fresh].tolist())])
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.ids, self.size = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.size, count])
            known = np.concatenate([self.known, key[new]])
            entry = np.concatenate([self.entry, np.arange(len(self.size) - len(fresh), len(self.size))])
            by = np.argsort(known, kind="stable")
            self.known, self.entry = known[by], entry[by]
        entry = self.entry[np.searchsorted(self.known, key)][token]
        count = self.size[entry]
        end_at = np.cumsum(count)
        ids = self.ids[np.arange(end_at[-1]) + np.repeat(self.first[entry] - (end_at - count), count)]
        words = np.searchsorted(start, np.append(text_at, len(buffer)))
        return ids, np.diff(np.concatenate([[0], end_at])[words])


def _encoding(shared: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(PieceModel(**shared.value))
        for batch in text_slices(batches, limit=2 << 20):
            ids, size = encoder.encode(text_bytes(batch.column("text")))
            offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                                  names=["doc_id", "ids"])
    return scan


def _decoding(shared: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each-byte", _each_byte)
        own = PieceModel(**shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = part.column("ids")
                size = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = own.decode(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), size)
                yield pa.record_batch([part.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
    return scan


def _id_type(df: DataFrame) -> str:
    return dict(df.dtypes)["doc_id"]


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and ids, the piece ids of every whole text of ``docs(doc_id,
    text)`` without begin or end marks.  Null and empty texts have no ids;
    repeated rows and null doc_ids stay, other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_encoding(shared), f"doc_id {_id_type(rows)}, ids array<int>")


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded(doc_id, ids)`` with the decoded text as column ``text``.
    No ids (null or none) give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(model))
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decoding(shared), f"doc_id {_id_type(rows)}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``decode_ids(encode_texts(docs, model), model)`` with one Python worker
    a task instead of two, which takes less memory."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    encode, decode = _encoding(shared), _decoding(shared)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(lambda batches: decode(encode(batches)), f"doc_id {_id_type(rows)}, ids array<int>, text string")
