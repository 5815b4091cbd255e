"""Scoring texts with a smoothed n-gram model, run as a weighted automaton.

Every n-gram seen in training is a state.  An arc leads from a state to each
word seen after it; where a word was never seen, a failure arc leads to the
state without the oldest word, at the cost of its backoff weight.  One
left-to-right traversal carries the state through a text and adds up the
log-probabilities of the arcs taken.

The model of a large corpus fits no single machine, so it is never gathered:

1. Texts become *chunks*, runs of about ``chunk_tokens`` tokens with their
   own small vocabulary, stored in the shared work folder.
2. Each chunk sends its distinct n-grams with their training counts to
   buckets (by n-gram hash).  A bucket adds up the counts of all chunks and
   answers every chunk with the totals of exactly the n-grams it asked for.
   A frequent n-gram is one entry per chunk, so no key is hot.
3. Each chunk builds the part of the automaton its texts can reach and
   traverses them.

There are as many buckets as chunks, so the memory of a task stays the same
for any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored
from parity.llm.words import NOT_BLANK, mix, split_words, text_bytes, text_slices, word_hashes

_START, _END = np.uint64(0x5157A27), np.uint64(0xE4D)  # stand before and after each text
_LANE = 512

_CHUNKS = "chunk long, ids array<long>, held array<boolean>, sizes binary, words binary, tokens binary, train_tokens long, train_docs long"
_COUNTS = "chunk long, bucket int, gram int, counts binary, known long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(a: np.ndarray) -> bytes:
    return pa.compress(a.tobytes(), codec="zstd", asbytes=True) if a.size else b""


def _unpack(blob: bytes, dtype: type, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, dtype)
    return np.frombuffer(pa.decompress(blob, n * np.dtype(dtype).itemsize, codec="zstd"), dtype)


def _pack_keys(keys: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, byte by byte from the lowest.  They
    tell the n-grams of one bucket apart, however many buckets there are."""
    return _pack((keys >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T)


def _unpack_keys(blob: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :5] = _unpack(blob, np.uint8, 5 * n).reshape(5, n).T
    return out.view("<u8")[:, 0]


def _extend(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from that of all but its last word, and the last word."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _to_chunks(chunk_tokens: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        ids: list = []
        held: list = []
        sizes: list = []
        hashes: list = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            size = np.concatenate(sizes).astype(np.int64)
            train = ~np.array(held, bool)
            row = [[number], [ids], [held], [_pack(size)], [_pack(words)], [_pack(tokens.astype(np.uint32))],
                   [int(size[train].sum())], [int(train.sum())]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 3, pa.int64(), pa.int64()]
            names = ["chunk", "ids", "held", "sizes", "words", "tokens", "train_tokens", "train_docs"]
            return pa.record_batch([pa.array(x, t) for x, t in zip(row, types)], names=names)

        for rows in text_slices(batches):
            words = split_words(text_bytes(rows.column("text")), NOT_BLANK)
            ends = words.first[1:]
            hashes.append(np.insert(word_hashes(words), ends, _END))
            sizes.append(np.diff(words.first) + 1)
            ids += rows.column("doc_id").to_pylist()
            held += rows.column("held").to_pylist()
            waiting += len(hashes[-1])
            if waiting >= chunk_tokens:
                yield flush()
                number += 1
                ids, held, sizes, hashes, waiting = [], [], [], [], 0
        if ids:
            yield flush()
    return chunks


class _Grams:
    """The distinct n-grams of a chunk, by length.  Entry ``n`` of each list
    is for n-grams of ``n`` words: ``key`` has the sorted hashes, ``at`` the
    n-gram that ends at each token (-1 where the text is shorter), ``seen``
    one token at which each n-gram ends."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, order: int) -> None:
        first = np.cumsum(sizes) - sizes
        self.key, self.at, self.seen = [np.array([_START])], [np.zeros(1, np.int32)], [np.zeros(1, np.int32)]
        self.key.append(words)
        self.at.append(tokens.astype(np.int32))
        self.seen.append(np.unique(tokens, return_index=True)[1].astype(np.int32))
        offset = np.arange(len(tokens)) - np.repeat(first, sizes)
        last = words[tokens]
        before = np.roll(last, 1)
        before[first] = _START  # the empty history of a text is one word, its start
        for n in range(2, order + 1):
            full = offset >= n - 2
            grams = _extend(before, last)
            key, seen, at = np.unique(grams[full], return_index=True, return_inverse=True)
            where = np.flatnonzero(full).astype(np.int32)
            self.key.append(key)
            self.seen.append(where[seen])
            self.at.append(np.full(len(tokens), -1, np.int32))
            self.at[n][where] = at
            before = np.roll(grams, 1)
            # One word longer than the text so far: no such n-gram at its first token.


def _read_chunk(row: dict, order: int) -> tuple[_Grams, np.ndarray, np.ndarray]:
    sizes = _unpack(row["sizes"], np.int64, len(row["ids"]))
    tokens = _unpack(row["tokens"], np.uint32, int(sizes.sum()))
    words = _unpack(row["words"], np.uint64, int(tokens.max()) + 1)
    return _Grams(words, tokens, sizes, order), tokens, sizes


def _to_requests(order: int, buckets: int):
    """Per chunk and bucket, the n-grams whose totals the chunk needs."""
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, tokens, sizes = _read_chunk(row, order)
                train = np.repeat(~np.array(row["held"], bool), sizes)
                for n in range(1, order + 1):
                    at = grams.at[n]
                    count = np.bincount(at[train & (at >= 0)], minlength=len(grams.key[n])).astype(np.uint32)
                    bucket = grams.key[n] % np.uint64(buckets)
                    by = np.argsort(bucket, kind="stable")
                    cut = np.searchsorted(bucket[by], np.arange(buckets + 1, dtype=np.uint64))
                    some = np.flatnonzero(np.diff(cut))
                    yield pa.record_batch([
                        pa.array(np.full(len(some), row["chunk"])), pa.array(some.astype(np.int32)),
                        pa.array(np.full(len(some), n, np.int32)),
                        pa.array(np.diff(cut)[some]),
                        pa.array([_pack_keys(grams.key[n][by[cut[b]:cut[b + 1]]]) for b in some], pa.binary()),
                        pa.array([_pack(count[by[cut[b]:cut[b + 1]]]) for b in some], pa.binary()),
                    ], names=["chunk", "bucket", "gram", "size", "keys", "counts"])
    return requests


def _add_up(table: pa.Table) -> pa.Table:
    """Total count of every n-gram of one bucket, sent back to each chunk in
    the order in which it asked; ``known`` counts distinct words once."""
    rows = table.to_pylist()
    out = []
    for n in sorted({r["gram"] for r in rows}):
        own = [r for r in rows if r["gram"] == n]
        keys = [_unpack_keys(r["keys"], r["size"]) for r in own]
        counts = [_unpack(r["counts"], np.uint32, len(k)) for r, k in zip(own, keys)]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        known = int((total > 0).sum()) if n == 1 else 0
        lo = 0
        for r, k in zip(own, keys):
            out.append({"chunk": r["chunk"], "bucket": r["bucket"], "gram": n,
                        "counts": _pack(total[at[lo:lo + len(k)]]), "known": known})
            known, lo = 0, lo + len(k)
    return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("gram", pa.int32()),
                                                ("counts", pa.binary()), ("known", pa.int64())]))


class Automaton:
    """The states and arcs that one chunk can reach, with log10 weights.

    ``arc[n]`` is the log-probability of the last word of each n-gram of
    ``n`` words after the others, ``fail[n]`` the weight of the failure arc
    of the state that the n-gram is, ``down[n]`` the state it leads to.  The
    probability of word w after history h mixes the count with the shorter
    history: ``(c(hw) + prior * p(w | shorter h)) / (c(h) + prior)``.
    """

    def __init__(self, grams: _Grams, counts: list[np.ndarray], train_tokens: int, vocabulary: int,
                 train_docs: int, prior: float) -> None:
        order = len(counts) - 1
        self.key, self.count = grams.key, [np.array([train_docs]), *counts[1:]]
        base = (counts[1] + 1.0) / (train_tokens + vocabulary + 1.0)
        p = [np.ones(1), base]
        self.down: list[np.ndarray] = [np.zeros(1, np.int64), np.zeros(len(base), np.int64)]
        for n in range(2, order + 1):
            seen = grams.seen[n]
            shorter = grams.at[n - 1][seen]
            self.down.append(shorter)
            # The state before the last word; at a text's first word it is the start state.
            history = np.full(len(seen), float(train_docs))
            inside = seen > 0
            if n == 2:
                inside &= grams.key[2] != _extend(np.full(len(seen), _START), grams.key[1][grams.at[1][seen]])
            history[inside] = counts[n - 1][grams.at[n - 1][seen[inside] - 1]]
            p.append((counts[n] + prior * p[n - 1][shorter]) / (history + prior))
        self.arc = [np.log10(x) for x in p]
        self.fail = [np.log10(prior / (c + prior)) for c in self.count]

    def traverse(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of each text.  Texts are read side by side, longer
        ones in pieces that first read the words before them to reach their
        state, so that each step advances many texts at once."""
        order = len(self.key) - 1
        warm = order - 1
        pieces = np.maximum(1, -(-sizes // _LANE))
        text = np.repeat(np.arange(len(sizes)), pieces)
        part = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = (np.cumsum(sizes) - sizes)[text]
        lo = begin + part * _LANE
        stop = np.minimum(lo + _LANE, begin + sizes[text])
        at = np.maximum(lo - warm, begin)
        by = np.argsort(-(stop - at), kind="stable")
        text, lo, stop, at = text[by], lo[by], stop[by], at[by]
        # A state is an n-gram: its length, and its place among those.  Length 0 is
        # the start of a text, -1 the empty state.
        length = np.where(at == begin[by], 0, -1)
        place = np.zeros(len(at), np.int64)
        total = np.zeros(len(at))
        for _ in range(int((stop - at).max(initial=0))):
            n = int(np.searchsorted(-(stop - at), 0, "left"))  # pieces end from the last to the first
            word = tokens[at[:n]].astype(np.int64)
            total[:n] += np.where(at[:n] >= lo[:n], self._step(length[:n], place[:n], word), 0.0)
            at[:n] += 1
        return np.bincount(text, total, len(sizes))

    def _step(self, length: np.ndarray, place: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Read one word in every text; moves the states and returns the weights."""
        order = len(self.key) - 1
        cost = np.zeros(len(word))
        todo = np.arange(len(word))
        for n in range(order - 1, -1, -1):  # the longest states first; failing leads to shorter ones
            own = todo[length[todo] == n]
            target = n + 1 if n else 2
            if order == 1 or not len(own):
                continue
            source = self.key[n][place[own]]
            key = _extend(source, self.key[1][word[own]])
            arcs = self.key[target]
            found = np.searchsorted(arcs, key)
            hit = found < len(arcs)
            hit[hit] = (arcs[found[hit]] == key[hit]) & (self.count[target][found[hit]] > 0)
            take = own[hit]
            cost[take] += self.arc[target][found[hit]]
            self._enter(length, place, take, target, found[hit])
            miss = own[~hit]
            cost[miss] += self.fail[n][place[miss]]
            place[miss] = self.down[n][place[miss]]
            length[miss] = n - 1 if n > 1 else -1
            done = np.zeros(len(word), bool)
            done[take] = True
            todo = todo[~done[todo]]
        cost[todo] += self.arc[1][word[todo]]
        self._enter(length, place, todo, 1, word[todo])
        return cost

    def _enter(self, length: np.ndarray, place: np.ndarray, who: np.ndarray, n: int, gram: np.ndarray) -> None:
        """The state after an n-gram: itself, or without its first word if no
        longer n-gram begins with it; the empty state after an unknown word."""
        if n == len(self.key) - 1:
            n, gram = n - 1, self.down[n][gram]
        known = self.count[n][gram] > 0 if n else np.zeros(len(who), bool)
        length[who] = np.where(known, n, -1)
        place[who] = np.where(known, gram, 0)


def _score(order: int, buckets: int, train_tokens: int, vocabulary: int, train_docs: int, prior: float):
    def score(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        chunk = next(r for r in rows if r["ids"] is not None)
        grams, tokens, sizes = _read_chunk(chunk, order)
        counts: list[np.ndarray] = [np.empty(0)]
        for n in range(1, order + 1):
            bucket = grams.key[n] % np.uint64(buckets)
            by = np.argsort(bucket, kind="stable")
            size = np.bincount(bucket.astype(np.int64), minlength=buckets)
            answers = sorted((r["bucket"], r["counts"]) for r in rows if r["gram"] == n)
            count = np.empty(len(by), np.int64)
            count[by] = np.concatenate([np.empty(0, np.int64), *(_unpack(c, np.int64, int(size[b])) for b, c in answers)])
            counts.append(count)
        model = Automaton(grams, counts, train_tokens, vocabulary, train_docs, prior)
        first = np.cumsum(sizes) - sizes
        known = np.add.reduceat((counts[1] > 0)[tokens].astype(np.int64), first)
        return pa.table({
            "doc_id": pa.array(chunk["ids"], pa.int64()), "held_out": pa.array(chunk["held"], pa.bool_()),
            "n_tokens": pa.array(sizes), "n_known": pa.array(known),
            "train_tokens": pa.array(np.full(len(sizes), train_tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(model.arc[1][tokens], first)),
            "score": pa.array(model.traverse(tokens, sizes)),
        })
    return score


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, prior: float = 500.0,
                chunk_tokens: int = 500_000) -> DataFrame:
    """Log10-probability of every text of ``docs(doc_id, text)`` under a model
    learned from the rows where ``held_out`` is not true.

    Tokens are runs of non-blank characters, ASCII letters lower-cased, and
    one end mark per text.  Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one word
    frequencies alone) and score (the n-gram model).  ``order`` is the
    longest n-gram, ``prior`` how many observations the shorter history is
    worth.

    A null text counts as empty: its end mark is scored.  Rows repeat in the
    result as in the input, a null ``doc_id`` stays null and other columns
    are ignored.  Without training rows every token has probability one.  An
    empty table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held"))
    chunks = stored(source.mapInArrow(_to_chunks(chunk_tokens), _CHUNKS), "text-chunks")
    n_chunks, train_tokens, train_docs = chunks.agg(
        F.count("*"), F.coalesce(F.sum("train_tokens"), F.lit(0)), F.coalesce(F.sum("train_docs"), F.lit(0))).first()
    buckets = max(1, n_chunks)
    requests = chunks.mapInArrow(_to_requests(order, buckets), "chunk long, bucket int, gram int, size long, keys binary, counts binary")
    totals = stored(requests.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_add_up, _COUNTS), "ngram-counts")
    vocabulary = totals.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    parts = chunks.unionByName(totals, allowMissingColumns=True)
    scorer = _score(order, buckets, train_tokens, vocabulary, train_docs, prior)
    return parts.repartition(4 * buckets, "chunk").groupBy("chunk").applyInArrow(scorer, _SCORES)
