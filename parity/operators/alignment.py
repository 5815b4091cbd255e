"""Comparing two ordered tables so that one missing row counts once.

Position against position, a single missing row upsets every row after it.
Here equal rows are paired in order instead, as a text comparison does, and
what stays without a partner is the difference.

Equal rows vote for how far the target is shifted against the source; the
shift with most votes in a stretch of the source gives a place to cut both
tables.  The pieces between two cuts are then aligned exactly and independently.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.ordering import rank_within_groups, with_row_index
from parity.operators.range_diff import comparable
from parity.operators.rowcheck import DIFF_PAIRS

_STORED_BITS = 1 << 29


def _steps(a: list[int], b: list[int]) -> Iterator[int]:
    """For b[:1], b[:2], ...: a number whose bit i is 0 where a[:i + 1] has a
    longer common sequence with that part of ``b`` than a[:i]."""
    places: dict[int, list[int]] = {}
    for i, value in enumerate(a):
        places.setdefault(value, []).append(i)
    often = {value: sum(1 << i for i in at) for value, at in places.items() if len(at) > 64}
    full = state = (1 << len(a)) - 1
    for value in b:
        hit = state & (often[value] if value in often else sum(1 << i for i in places.get(value, ())))
        state = (state + hit | state - hit) & full
        yield state


def _common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common sequence of ``b`` with a[:0], a[:1], ..."""
    state = (1 << len(a)) - 1
    for state in _steps(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(state.to_bytes(len(a) // 8 + 1, "little"), np.uint8), count=len(a), bitorder="little")
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def common_sequence(a: list[int], b: list[int], stored_bits: int = _STORED_BITS) -> list[tuple[int, int]]:
    """Places (in a, in b) of a longest common sequence of both lists.  At most
    ``stored_bits`` bits of working state are held: longer lists are halved."""
    pairs: list[tuple[int, int]] = []
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        turned = a1 - a0 > b1 - b0
        short, long = (b[b0:b1], a[a0:a1]) if turned else (a[a0:a1], b[b0:b1])
        if len(short) * len(long) > stored_bits and len(long) > 1:
            half = len(long) // 2
            total = _common_lengths(short, long[:half]) + _common_lengths(short[::-1], long[half:][::-1])[::-1]
            cut = int(total.argmax())
            x, y = (half, cut) if turned else (cut, half)
            waiting += [(a0, a0 + x, b0, b0 + y), (a0 + x, a1, b0 + y, b1)]
            continue
        steps = list(_steps(short, long))
        i, j = len(short), len(long)
        while i and j:
            if steps[j - 1] >> i - 1 & 1:
                i -= 1
            elif j > 1 and not steps[j - 2] >> i - 1 & 1:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((a0 + j, b0 + i) if turned else (a0 + i, b0 + j))
    return pairs


def _heaviest_chain(cuts: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Of cuts (source position, target position, votes) in source order, those
    that also rise in the target and have most votes together."""
    ends: list[tuple[int, int, int]] = []  # (target position, votes so far, cut): both rise
    before: list[int] = []
    for k, (_, place, votes) in enumerate(cuts):
        at = bisect_left(ends, (place,))
        total = votes + (ends[at - 1][1] if at else 0)
        before.append(ends[at - 1][2] if at else -1)
        stop = at
        while stop < len(ends) and ends[stop][1] <= total:
            stop += 1
        if stop > at or at == len(ends) or ends[at][0] > place:
            ends[at:stop] = [(place, total, k)]
    chain, k = [], ends[-1][2] if ends else -1
    while k >= 0:
        chain.append(cuts[k][:2])
        k = before[k]
    return chain[::-1]


def _cuts(rows: DataFrame, width: int) -> list[tuple[int, int]]:
    """Positions (source, target) at which both tables can be cut, at most one
    for every ``width`` source rows."""
    copies = rank_within_groups(rows, ["in_target", "value"], [F.col("position")], "copy")
    source = copies.where("not in_target").select("value", "copy", F.col("position").alias("i"))
    target = copies.where("in_target").select("value", "copy", F.col("position").alias("j"))
    votes = (source.join(target, ["value", "copy"])
             .groupBy(F.floor(F.col("i") / width).alias("part"), (F.col("j") - F.col("i")).alias("shift"))
             .agg(F.count("*").alias("votes"), F.min("i").alias("i")))
    best = votes.groupBy("part").agg(F.max(F.struct("votes", -F.col("i"), "shift")).alias("best")).select("best.*").collect()
    return _heaviest_chain(sorted((-b[1], b[2] - b[1], b[0]) for b in best))


def _in_pieces(cuts: list[tuple[int, int]]):
    places = np.array(cuts, np.int64).reshape(-1, 2).T

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            in_target = batch.column("in_target").to_numpy(zero_copy_only=False).astype(bool)
            piece = np.where(in_target, *(np.searchsorted(p, position, "right") for p in places[::-1]))
            yield pa.record_batch([*batch.columns, pa.array(piece, pa.int64())], names=[*batch.schema.names, "piece"])
    return number


def _without_partner(piece: pd.DataFrame) -> pd.DataFrame:
    piece = piece.sort_values("position")
    a, b = piece[~piece.in_target], piece[piece.in_target]
    pairs = np.array(common_sequence(a.value.tolist(), b.value.tolist()), np.int64).reshape(-1, 2)
    return pd.concat([side.drop(side.index[own]) for side, own in zip((a, b), pairs.T)])[["in_target", "position"]]


def aligned_compare(source: DataFrame, target: DataFrame, path: str, source_order: list[str] | None = None,
                    target_order: list[str] | None = None, pairs: list[tuple[str, str]] | None = None,
                    width: int = 4096, most_cuts: int = 100_000) -> DataFrame:
    """Row counts of both tables and ``unaligned_rows``, the rows of both that
    have no partner when equal rows are paired in order, each once.

    Rows are equal when all ``pairs`` of columns are (null equals null, NaN
    equals NaN, decimals by value); they are told apart by 64-bit hashes.  The
    rows without a partner are written to ``path``/source and ``path``/target
    with their position (from 1) and the whole row in the column ``row``.

    Each piece between two cuts is aligned exactly.  A cut parts equal rows
    only where they changed places across it, so the number can be slightly
    too large then, never too small.  Pieces have about ``width`` source rows,
    more only beyond ``width * most_cuts`` rows; the cuts are all that is
    gathered.  Empty tables have no partners to offer: every row of the other counts."""
    pairs = pairs or DIFF_PAIRS
    sides = []
    for df, order, columns in ((source, source_order or ["txn_id"], [a for a, _ in pairs]),
                               (target, target_order or ["txn_id", "load_ts", "batch_id"], [b for _, b in pairs])):
        keys = [F.col(f"`{c}`").alias(f"key{k}") for k, c in enumerate(order)]
        value = F.xxhash64(*[comparable(df, c) for c in columns]).alias("value")
        sides.append(with_row_index(df.select(F.struct("*").alias("row"), value, *keys), [F.col(f"key{k}") for k in range(len(order))], "position"))
    rows = sides[0].select(F.lit(False).alias("in_target"), "value", "position").union(
        sides[1].select(F.lit(True), "value", "position"))
    sizes = [side.count() for side in sides]

    cuts = _cuts(rows, max(width, -(-sizes[0] // most_cuts)))
    pieces = rows.mapInArrow(_in_pieces(cuts), "in_target boolean, value long, position long, piece long")
    shared = pieces.groupBy("piece", "value").agg(F.min("in_target").alias("a"), F.max("in_target").alias("b")).where("a != b")
    lonely = pieces.join(shared, ["piece", "value"], "left_anti").select("in_target", "position")
    unpaired = (pieces.join(shared, ["piece", "value"], "left_semi").groupBy("piece")
                .applyInPandas(_without_partner, "in_target boolean, position long"))
    found = lonely.union(unpaired).checkpoint()

    spark = source.sparkSession
    left = []
    for name, side, own in zip(("source", "target"), sides, (~F.col("in_target"), F.col("in_target"))):
        kept = side.join(found.where(own), "position", "left_semi").select("position", "row")
        kept.write.parquet(f"{path}/{name}")
        left.append(spark.read.schema(kept.schema).parquet(f"{path}/{name}").select("position"))
    return left[0].union(left[1]).agg(F.lit(sizes[0]).cast("long").alias("source_rows"), F.lit(sizes[1]).cast("long").alias("target_rows"),
                                      F.count("*").cast("double").alias("unaligned_rows"))
