"""Timeliness of the warehouse copy: how late each load batch landed rows
relative to when they were posted in the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_HOURS = 24


def late_load_batches(target: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per load batch: rows, rows with a posting time, rows loaded more than
    ``late_hours`` after posting, and the worst lateness in hours.  One
    partially aggregated group-by on batch_id."""
    lag = (F.unix_micros(F.col("load_ts").cast("timestamp"))
           - F.unix_micros(F.col("posted_at").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return target.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("posted_at").alias("posted_rows"),
        F.count_if(lag > F.lit(late_hours)).alias("late_rows"),
        F.max(lag).alias("max_lag_hours"))


LATE_LOAD_BATCHES_SQL = """
SELECT batch_id, COUNT(*) AS rows, COUNT(posted_at) AS posted_rows,
  COUNT(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(posted_at) > 24 * 3600000000) AS late_rows,
  MAX((epoch_us(load_ts) - epoch_us(posted_at)) / 3600000000.0) AS max_lag_hours
FROM ledger_tgt GROUP BY batch_id
"""
