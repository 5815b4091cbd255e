"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and reduced to the
signs of its components, one bit each, with one correction factor.  The bits
give an unbiased estimate of the cosine with a query and a bound on its
error.  Only vectors whose bound reaches the best ones are compared exactly.

All codes are scanned for every query, block against block: nothing is
missed because of a poor grouping, and no group can become hot.  A task meets
a bounded lot of queries with a bounded part of the vectors and keeps only the
best of each query, so its memory stays the same for any table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.storage import stored

_BLOCK = "size int, number long, ids binary, vectors binary, codes binary, factors binary"
_PART, _LOT = 32, 128  # most blocks of vectors and of queries that meet in one task, on average
_SPREAD = 16  # parts of a small table
_SLICE = 256  # queries compared with a block at once


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _to_blocks(rows_per_block: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of vectors of one length with their codes.  The number only
        spreads the blocks over tasks."""
        waiting: dict[int, tuple[list, list]] = {}

        def block(size: int, ids: list, vectors: list) -> pa.RecordBatch:
            v = np.concatenate(vectors)
            unit = v.astype(np.float64)
            unit /= np.abs(unit).max(1, keepdims=True)
            turned = unit / np.linalg.norm(unit, axis=1, keepdims=True) @ _rotation(size)
            codes = np.packbits(turned > 0, axis=1)
            factors = np.abs(turned).sum(1) / np.sqrt(size)
            key = np.concatenate(ids)
            row = [size], [int(key[0])], [key.tobytes()], [v.astype(kind).tobytes()], [codes.tobytes()], [factors.tobytes()]
            types = pa.int32(), pa.int64(), *[pa.binary()] * 4
            return pa.record_batch([pa.array(x, t) for x, t in zip(row, types)],
                                   names=["size", "number", "ids", "vectors", "codes", "factors"])

        for batch in batches:
            ids, arrays = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("embedding")
            kind = np.float32 if pa.types.is_float32(arrays.type.value_type) else np.float64
            size = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = arrays.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
            first = np.cumsum(size) - size
            for n in np.unique(size[size > 0]).tolist():
                own = np.flatnonzero(size == n)
                v = flat[first[own][:, None] + np.arange(n)]
                good = np.isfinite(v).all(1) & (v != 0).any(1)
                keys, vectors = waiting.setdefault(n, ([], []))
                keys.append(ids[own[good]])
                vectors.append(v[good])
                if sum(map(len, keys)) >= rows_per_block:
                    yield block(n, *waiting.pop(n))
        for n, (keys, vectors) in waiting.items():
            if sum(map(len, keys)):
                yield block(n, keys, vectors)
    return blocks


def _units(block: dict) -> np.ndarray:
    """The vectors of a block at length one; their bytes tell floats from doubles."""
    components = len(block["ids"]) // 8 * block["size"]
    v = np.frombuffer(block["vectors"], f"f{len(block['vectors']) // components}").reshape(-1, block["size"]).astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1))[:, None]


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest scores of each query, ties by vector id."""
    by = np.lexsort((vector, -score, query))
    query, vector, score = query[by], vector[by], score[by]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vector[first], score[first]


class _Part:
    """A block of vectors that queries are compared with."""

    def __init__(self, block: dict, spread: float) -> None:
        size, factors = block["size"], np.frombuffer(block["factors"])
        self.ids, self.units = np.frombuffer(block["ids"], np.int64), _units(block)
        codes = np.frombuffer(block["codes"], np.uint8).reshape(len(self.ids), -1)
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        self.signs = signs.T / (np.sqrt(size) * factors).astype(np.float32)
        error = spread * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / np.sqrt(max(size - 1, 1)) + 1e-5
        self.error = error.astype(np.float32)

    def search(self, own: np.ndarray, asked: np.ndarray, turned: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the query, vector id, cosine) of all vectors whose bound
        reaches ``least``, the score that each query's best must beat."""
        estimate = turned @ self.signs
        estimate[own[:, None] == self.ids] = -np.inf
        if len(self.ids) > k and np.isneginf(least).any():
            # The exact scores of the most promising vectors set the mark for the others.
            likely = np.argpartition(estimate, -k, axis=1)[:, -k:]
            scores = np.einsum("qd,qkd->qk", asked, self.units[likely])
            scores[np.isneginf(np.take_along_axis(estimate, likely, 1))] = -np.inf
            least = np.maximum(least, scores.min(1))
        estimate += self.error
        q, v = np.nonzero((estimate >= least[:, None].astype(np.float32)) & np.isfinite(estimate))
        score = np.empty(len(q))
        for lo in range(0, len(q), 10_000):
            part = slice(lo, lo + 10_000)
            score[part] = (asked[q[part]] * self.units[v[part]]).sum(1)
        good = score >= least[q] - 1e-9
        return q[good], self.ids[v[good]], score[good]


def _to_nearest(k: int, spread: float):
    def search(table: pa.Table) -> pa.Table:
        """The ``k`` nearest to each query of a lot among one part of the vectors."""
        columns = {c: table.column(c) for c in ("ids", "vectors", "codes", "factors")}
        size = table.column("size")[0].as_py()
        blocks: tuple[list, list] = ([], [])
        for i, asked in enumerate(table.column("asked").to_pylist()):
            blocks[asked].append({"size": size} | {c: x[i].as_buffer() for c, x in columns.items()})
        none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        ids = np.concatenate([none[0], *(np.frombuffer(b["ids"], np.int64) for b in blocks[True])])
        best = [none] * -(-len(ids) // _SLICE)
        if len(ids) and blocks[False]:
            asked = np.concatenate([_units(b) for b in blocks[True]])
            turned = (asked @ _rotation(size)).astype(np.float32)
            least = np.full(len(ids), -np.inf)
            for block in blocks[False]:
                part = _Part(block, spread)
                for i in range(len(best)):
                    own = slice(i * _SLICE, (i + 1) * _SLICE)
                    found = part.search(ids[own], asked[own], turned[own], least[own], k)
                    query, _, score = best[i] = _best(*map(np.concatenate, zip(best[i], found)), k)
                    last = np.flatnonzero(np.bincount(query, minlength=1) == k)
                    least[own][last] = score[np.searchsorted(query, last, "right") - 1]
        query = np.concatenate([none[0], *(q + i * _SLICE for i, (q, _, _) in enumerate(best))])
        return pa.table({"query_id": ids[query], "vec_id": np.concatenate([none[1], *(b[1] for b in best)]),
                         "score": np.concatenate([none[2], *(b[2] for b in best)])})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, spread: float = 4.0, rows_per_block: int = 4096) -> DataFrame:
    """The ``k`` nearest of ``vectors(vec_id, embedding)`` to each of
    ``queries``, by cosine: query_id, rank (from 1), vec_id and score; fewer
    where there are fewer vectors.  Equal scores are ranked by vec_id.

    A query never finds its own vec_id.  Rows that repeat a vec_id count once
    (the smallest embedding).  Vectors that are null, empty, all zero or hold
    null or non-finite components take no part, nor do rows without an id.
    Vectors of different lengths are not compared.  ``spread`` is the width
    of the error bounds in standard deviations.
    """
    def prepare(df: DataFrame, rows: int) -> DataFrame:
        named = df.where("vec_id is not null and embedding is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        return named.agg(F.min("embedding").alias("embedding")).mapInArrow(_to_blocks(rows), _BLOCK)

    index = stored(prepare(vectors, rows_per_block), "vector-blocks")
    asked = stored(prepare(queries, max(1, rows_per_block // 4)), "query-blocks")
    blocks = index.count()
    parts, lots = max(1, min(blocks, _SPREAD), -(-blocks // _PART)), max(1, -(-asked.count() // _LOT))
    dealt = lambda n: F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = (index.withColumns({"asked": F.lit(False), "part": dealt(parts)}).withColumn("lot", every(lots))
           .unionByName(asked.withColumns({"asked": F.lit(True), "lot": dealt(lots)}).withColumn("part", every(parts))))
    found = met.repartition(parts * lots, "part", "lot").groupBy("size", "part", "lot").applyInArrow(
        _to_nearest(k, spread), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
