"""Differences located by checksums of key ranges, and columns paired by
their values, on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F

from parity.operators import range_diff
from parity.operators.column_match import match_columns_by_value

PAIRS = [("amount", "amount"), ("memo", "note")]


def _sides(spark, n=60_000):
    amount = lambda scale: (F.col("id") % 997 / 4).cast(f"decimal(12,{scale})").alias("amount")
    source = spark.range(n).select(F.col("id").alias("txn_id"), amount(2), F.concat(F.lit("memo "), F.col("id") % 50).alias("memo"))
    target = spark.range(n).select(F.col("id").alias("txn_id"), amount(4), F.concat(F.lit("memo "), F.col("id") % 50).alias("note"),
                                   F.lit(datetime.datetime(2025, 1, 1)).alias("load_ts"))
    return source, target


def test_equal_tables_have_no_differing_ranges(spark):
    assert range_diff.differing_ranges(*_sides(spark), pairs=PAIRS) == []


def test_few_changes_are_found_and_little_is_read(spark):
    source, target = _sides(spark)
    target = target.where("txn_id != 100").withColumn("note", F.when(F.col("txn_id").isin(7, 59_999), None).otherwise(F.col("note")))
    ranges = range_diff.differing_ranges(source, target, pairs=PAIRS)
    assert all(any(lo <= k <= hi for lo, hi in ranges) for k in (7, 100, 59_999))
    assert sum(hi - lo + 1 for lo, hi in ranges) <= 2000
    got = range_diff.located_row_diff(source, target, pairs=PAIRS).collect()
    assert sorted(map(tuple, got)) == [(7, "memo", "memo 7", None), (59_999, "memo", "memo 49", None)]


def test_no_more_ranges_than_asked_for():
    ranges = [(i * 100, i * 100 + 9 + (i == 5) * 85) for i in range(20)]
    merged = range_diff._merged(ranges, 4)
    assert len(merged) <= 4 and all(any(lo <= a and b <= hi for lo, hi in merged) for a, b in ranges)


def test_columns_are_paired_by_value(spark):
    source = spark.range(500).select(F.col("id").alias("a"), (F.col("id") * 3).cast("string").alias("b"), F.lit("x").alias("c"), F.lit(None).cast("string").alias("d"))
    target = spark.range(100, 500).select((F.col("id") * 3).alias("p"), F.col("id").cast("string").alias("q"), F.lit("y").alias("r"))
    got = {r[0]: (r[1], r[2]) for r in match_columns_by_value(source, target).collect()}
    assert got == {"a": ("q", 0.8), "b": ("p", 0.8)}
    assert {(r[0], r[1], r[2]) for r in match_columns_by_value(source, source).collect()} == {(c, c, 1.0) for c in "abc"}
