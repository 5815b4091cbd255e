"""Intermediate tables in the shared work folder, so that later steps read a
stored result instead of repeating the work, also after an executor is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parity.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it
    back.  The folder stays: results that are still lazy may read it."""
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
