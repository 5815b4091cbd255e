"""Distributed row numbering without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  Here
the rows are range-partitioned and sorted on the order keys, each row gets
its position inside its partition, the per-partition counts (one row per
partition, so a size bounded by the partition count) are turned into offsets,
and the offsets are broadcast back.  The sorted rows are checkpointed first
so that range boundaries and positions cannot move between the passes.

A hash of the whole row is the last sort key, so many rows sharing the same
order keys (a hot key) are spread over several range partitions instead of
landing in one task; rows equal in every order key are interchangeable for
the callers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order: list[Column], index_col: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based ``index_col`` following ``order`` (a total order
    up to rows that are equal in every order key)."""
    return _indexed(df, order, index_col, num_partitions).drop("_pid")


def _indexed(df: DataFrame, order: list[Column], index_col: str, num_partitions: int | None = None) -> DataFrame:
    """:func:`with_row_index` with the number ``_pid`` of each row's range."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_tb")
    keyed = df.withColumn("_tb", tiebreak)
    sort_keys = list(order) + [F.col("_tb")]
    ordered = keyed.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, F.col("_off") + F.col("_pos") + F.lit(1))
            .drop("_pos", "_off", "_tb"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       rank_col: str = "seq") -> DataFrame:
    """1-based position of each row inside its group under ``order``.

    Unlike ``row_number().over(Window.partitionBy(group))``, one group may hold
    any share of the rows: the global index is computed by range partitioning
    over (group, order), which splits a hot group over many ranges.  Rows then
    meet their group's first index by group and range, so a hot group stays
    split."""
    indexed = _indexed(df, [F.col(f"`{g}`") for g in group_cols] + list(order), "_gidx")
    names = [f"_g{i}" for i in range(len(group_cols))]
    # one row per group and range
    parts = indexed.groupBy(F.col("_pid").alias("_part"), *[F.col(f"`{g}`").alias(n) for g, n in zip(group_cols, names)]).agg(
        F.min("_gidx").alias("_first"))
    firsts = parts.withColumn("_first", F.min("_first").over(Window.partitionBy(*names)))
    on = [F.col("_pid") == F.col("_part"), *[indexed[f"`{g}`"].eqNullSafe(firsts[n]) for g, n in zip(group_cols, names)]]
    return (indexed.join(firsts, on)
            .withColumn(rank_col, F.col("_gidx") - F.col("_first") + F.lit(1))
            .drop("_gidx", "_first", "_pid", "_part", *names))
