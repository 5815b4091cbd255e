"""Browsing sources: a page of a table in a stated order, and a health probe
of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.ordering import with_row_index
from parity.sources.tables import table_path


def source_preview(df: DataFrame, order_by: list[str], offset: int = 0,
                   limit: int = 100) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` under ``order_by``.  Spark plans this
    as a top-(offset+limit) per partition followed by a merge, so no full
    sort of the table happens."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must be non-negative")
    return df.orderBy(*order_by).offset(offset).limit(limit)


SOURCE_PREVIEW_SQL = "SELECT * FROM ledger_src ORDER BY txn_id LIMIT 100 OFFSET 0"


def write_paged_copy(df: DataFrame, order_by: list[str], path: str, rows_per_range: int = 1_000_000) -> None:
    """Write a sorted copy of ``df`` from which any page can be read quickly.
    Each folder holds a range of ``rows_per_range`` rows and is named by its
    number; ``row_index`` is the row's place in the order, from 1."""
    indexed = with_row_index(df, [F.col(f"`{c}`") for c in order_by], "row_index")
    ranges = indexed.withColumn("page_range", F.floor((F.col("row_index") - 1) / rows_per_range).cast("long"))
    ranges.repartitionByRange("row_index").sortWithinPartitions("row_index").write.partitionBy("page_range").parquet(path)


def read_page(spark: SparkSession, path: str, page: int, size: int = 100, rows_per_range: int = 1_000_000) -> DataFrame:
    """Page ``page`` (from 1) of a copy written by :func:`write_paged_copy`
    with the same ``rows_per_range``.  However far back the page lies, only
    the one or two ranges that hold it are read."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    first, last = (page - 1) * size + 1, page * size
    rows = spark.read.parquet(path)
    held = rows.where(F.col("page_range").between((first - 1) // rows_per_range, (last - 1) // rows_per_range))
    return held.where(F.col("row_index").between(first, last)).orderBy("row_index").drop("page_range")


def source_health(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """Per table name: can it be opened, does it hold a row (reads at most one
    row), and how many top-level columns it has."""
    rows = []
    for name in names:
        try:
            df = spark.read.parquet(table_path(base_dir, name))
            n_cols = len(df.columns)
            has_rows = bool(df.limit(1).count())
            rows.append((name, True, has_rows, n_cols, "ok" if has_rows else "table is empty"))
        except Exception as exc:  # the probe reports any failure to open as data
            rows.append((name, False, False, None, f"cannot read table: {type(exc).__name__}"))
    return spark.createDataFrame(
        rows, "table_name string, readable boolean, has_rows boolean, n_columns int, message string")
