"""Matching transactions by what they say when their ids can't be trusted."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.ordering import rank_within_groups

# Functions that run in tasks travel with the job: executors need pyarrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP = ["account_id", "amount"]


def _pair_days(days: list[dict], most: int) -> Iterator[tuple]:
    """Pair the rows of one account and amount, given as ``day``, ``s`` and
    ``t`` (source and target rows of that day) in order of day.

    Yields (source day, first source row, target day, first target row, rows).
    Taking the earliest rows that still fit always gives as many pairs as can be."""
    sides = [[[d["day"], 0, d[k]] for d in days if d[k]] for k in ("s", "t")]
    i = j = 0
    while i < len(sides[0]) and j < len(sides[1]):
        s, t = sides[0][i], sides[1][j]
        if abs(s[0] - t[0]) <= most:
            n = min(s[2], t[2])
            yield s[0], s[1], t[0], t[1], n
            for side in (s, t):
                side[1] += n
                side[2] -= n
        elif s[0] < t[0]:
            s[2] = 0
        else:
            t[2] = 0
        i += s[2] == 0
        j += t[2] == 0


def _links(days: DataFrame, most: int) -> DataFrame:
    """Which rows of which days pair up, one row for each run of pairs."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for i, group in enumerate(batch.column("days").to_pylist()):
                for link in _pair_days(group, most):
                    at.append(i)
                    found.append(link)
            keys = [batch.column(k).take(pa.array(at, pa.int64())) for k in _GROUP]
            yield pa.record_batch([*keys, *(pa.array([f[i] for f in found], pa.int64()) for i in range(5))],
                                  names=[*_GROUP, "s_day", "s_from", "t_day", "t_from", "n"])

    # One entry for each day, so even a group with very many rows is short.
    groups = days.groupBy(*_GROUP).agg(F.array_sort(F.collect_list(F.struct("day", "s", "t"))).alias("days"))
    return groups.where("exists(days, d -> d.s > 0) and exists(days, d -> d.t > 0)").mapInArrow(
        pair, "account_id long, amount decimal(38,2), s_day long, s_from long, t_day long, t_from long, n long")


def match_without_ids(source: DataFrame, target: DataFrame, out_dir: str, days: int = 2) -> DataFrame:
    """Pair source and target rows of equal account and amount whose dates lie
    at most ``days`` apart, as many pairs as possible, each row in one at most.

    Returns account_id, source_rows, target_rows and matched_rows for every
    account of either side.  Rows without account, amount or date stay single.
    Stores below the new folder ``out_dir``: ``pairs`` (source_txn_id,
    target_txn_id) and ``unmatched`` (side, txn_id, account_id)."""
    spark = source.sparkSession
    one = lambda df, side, account: df.select(F.lit(side).alias("side"), "txn_id", F.col(account).alias("account_id"), F.col("amount").cast("decimal(38,2)").alias("amount"),
                                              F.unix_date("txn_date").cast("long").alias("day"))
    rows = one(source, "s", "account_id").union(one(target, "t", "acct_id"))
    full = F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("day").isNotNull()
    # Numbered within side and day; a group of any size stays split over many tasks.
    rank_within_groups(rows.where(full), [*_GROUP, "day", "side"], [F.col("txn_id")], "seq").write.parquet(f"{out_dir}/rows")
    numbered = spark.read.parquet(f"{out_dir}/rows")
    per_day = numbered.groupBy(*_GROUP, "day").agg(F.count_if(F.col("side") == "s").alias("s"), F.count_if(F.col("side") == "t").alias("t"))
    _links(per_day, days).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")

    pair = links.select(*_GROUP, "s_day", "t_day", "s_from", "t_from", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("k"))
    side = lambda name: numbered.where(F.col("side") == name).select(*_GROUP, F.col("day").alias(f"{name}_day"), F.col("seq").alias(f"{name}_seq"), F.col("txn_id").alias(f"{name}_id"))
    pair = pair.select(*_GROUP, "s_day", "t_day", (F.col("s_from") + F.col("k")).alias("s_seq"), (F.col("t_from") + F.col("k")).alias("t_seq"))
    (pair.join(side("s"), [*_GROUP, "s_day", "s_seq"]).join(side("t"), [*_GROUP, "t_day", "t_seq"])
     .select(F.col("s_id").alias("source_txn_id"), F.col("t_id").alias("target_txn_id")).write.parquet(f"{out_dir}/pairs"))

    used = pair.select(*_GROUP, F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_day").alias("day"), F.col(f"{s}_seq").alias("seq")) for s in "st"])))
    single = numbered.join(used, [*_GROUP, "side", "day", "seq"], "left_anti").select("side", "txn_id", "account_id")
    single.union(rows.where(~full).select("side", "txn_id", "account_id")).withColumn(
        "side", F.when(F.col("side") == "s", "source").otherwise("target")).write.parquet(f"{out_dir}/unmatched")

    counts = rows.groupBy("account_id").agg(F.count_if(F.col("side") == "s").alias("source_rows"), F.count_if(F.col("side") == "t").alias("target_rows"))
    matched = links.groupBy("account_id").agg(F.sum("n").alias("matched_rows"))
    return counts.join(matched, "account_id", "left").withColumn("matched_rows", F.coalesce("matched_rows", F.lit(0)))
