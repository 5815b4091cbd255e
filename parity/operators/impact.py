"""What a failing mapping spoils: the tables that are fed from its target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.session import ensure_checkpoint_dir


def _table(side: str):
    return F.struct(F.col(f"{side}_conn_id").alias("conn_id"), F.col(f"{side}_schema").alias("schema_name"), F.col(f"{side}_table").alias("table_name"))


def failing_mappings(mappings: DataFrame, runs: DataFrame) -> DataFrame:
    """Active mappings whose newest finished run failed or had failed checks:
    mapping_id, run_id and top (the target table)."""
    newest = runs.where(F.col("status").isin("completed", "failed")).groupBy("mapping_id").agg(
        F.max(F.struct("created_at", "run_id", "status", "failed_checks")).alias("r"))
    bad = newest.where((F.col("r.status") == "failed") | (F.col("r.failed_checks") > 0)).select("mapping_id", "r.run_id")
    return mappings.where("is_active").select("mapping_id", _table("target").alias("top")).join(bad, "mapping_id")


def failure_impact(mappings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per active failing mapping, how many tables can be reached from its
    target through active mappings (the target included), and over how many
    mappings the farthest of them is fed.

    Each step follows all mappings once from the tables found last, for every
    distinct target at the same time, so circles end and no table counts twice."""
    ensure_checkpoint_dir(mappings.sparkSession)
    failing = failing_mappings(mappings, runs).checkpoint()
    feeds = mappings.where("is_active").select(_table("source").alias("at"), _table("target").alias("next")).where("at != next").distinct().checkpoint()
    last = failing.select("top", F.col("top").alias("at"), F.lit(0).alias("steps")).distinct()
    found, steps = last, 0
    while not last.isEmpty():
        steps += 1
        last = (last.join(feeds, "at").select("top", F.col("next").alias("at")).distinct()
                .join(found, ["top", "at"], "left_anti").withColumn("steps", F.lit(steps)).checkpoint())
        found = found.union(last)
    reach = found.groupBy("top").agg(F.count("*").alias("affected_tables"), F.max("steps").alias("farthest"))
    return failing.join(reach, "top").select("mapping_id", "run_id", "affected_tables", "farthest")
