"""Finding the few differing rows of two large tables.

Both tables are summed up by ranges of the key.  Where the checksums of a
range agree, its rows agree; unequal ranges are split again, until they hold
few keys.  Only rows of unequal ranges are then compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators.rowcheck import DIFF_PAIRS, keyed_row_diff


def comparable(df: DataFrame, name: str) -> Column:
    """A column in a form that hashes alike for equal values on both sides."""
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.DecimalType):
        value = value.cast("decimal(38,10)")
    return F.struct(value.isNull(), value)


def _range_sums(df: DataFrame, key: str, columns: list[str], start: int, width: int) -> DataFrame:
    """Row count and order-free checksum of each range of ``width`` keys."""
    row = F.xxhash64(F.col(f"`{key}`"), *[comparable(df, c) for c in columns])
    part = F.floor((F.col(f"`{key}`").cast("decimal(20,0)") - start) / width).cast("long")
    return df.where(F.col(f"`{key}`").isNotNull()).groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(row, 32)).alias("high"))


def _merged(ranges: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """At most ``most`` ranges that cover the given ones, over the smallest gaps."""
    ranges = sorted(ranges)
    gaps = sorted((b[0] - a[1] for a, b in zip(ranges, ranges[1:])), reverse=True)
    least = max(gaps[most - 1] if len(gaps) >= most else 1, 1)
    out = ranges[:1]
    for lo, hi in ranges[1:]:
        if lo - out[-1][1] <= least:
            out[-1] = (out[-1][0], hi)
        else:
            out.append((lo, hi))
    return out


def _within(key: str, ranges: list[tuple[int, int]]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"`{key}`").between(lo, hi) for lo, hi in ranges], F.lit(False))


def differing_ranges(source: DataFrame, target: DataFrame, key: str = "txn_id", pairs: list[tuple[str, str]] | None = None,
                     fanout: int = 1000, few: int = 1000, most: int = 200) -> list[tuple[int, int]]:
    """Ranges (first key, last key) that hold all rows in which the tables
    differ, a missing or repeated row included; none for equal tables.

    ``key`` is an integer.  Every round splits the unequal ranges into
    ``fanout`` parts and reads only their rows, until a part spans at most ``few``
    keys.  At most ``most`` ranges are followed, so that the filter stays short:
    beyond that, neighbours are joined over the smallest gaps."""
    pairs = pairs or DIFF_PAIRS
    name = F.col(f"`{key}`")
    ends = source.select(name.alias("k")).union(target.select(name.alias("k"))).agg(F.min("k"), F.max("k")).first()
    if ends[0] is None:
        return []
    ranges, width = [(ends[0], ends[1])], ends[1] - ends[0] + 1
    while width > few and ranges:
        width = max(few, -(-width // fanout))
        sides = [_range_sums(df.where(_within(key, ranges)), key, columns, ends[0], width)
                 for df, columns in ((source, [a for a, _ in pairs]), (target, [b for _, b in pairs]))]
        same = reduce(lambda a, b: a & b, [sides[0][c].eqNullSafe(sides[1][c]) for c in ("n", "low", "high")])
        unequal = sides[0].join(sides[1], sides[0]["part"] == sides[1]["part"], "full").where(~same).select(F.coalesce(sides[0]["part"], sides[1]["part"]))
        ranges = _merged([(ends[0] + r[0] * width, ends[0] + (r[0] + 1) * width - 1) for r in unequal.collect()], most)
    return ranges


def located_row_diff(source: DataFrame, target: DataFrame, key: str = "txn_id", pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """What :func:`~parity.operators.rowcheck.keyed_row_diff` returns, for
    tables that differ in few places: rows outside unequal key ranges are not
    joined, and the scans skip them where the tables are sorted by key."""
    kept = _within(key, differing_ranges(source, target, key, pairs))
    return keyed_row_diff(source.where(kept), target.where(kept), key, pairs)
