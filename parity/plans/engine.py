"""Comparing two sides: checks on column pairs -> verdict rows.

Each side is profiled once (see :func:`parity.operators.checks.side_values`);
the two small long-form results are joined on (check, operation) and turned
into verdicts.  Nothing but the aggregate rows (one per check) ever leaves the
scans, so the cost is two scans however many checks a run has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.types import normalized_type
from parity.functions.verdict import exact_verdict, recompute_verdict
from parity.operators.checks import MEAN_AS_DOUBLE, EXACT_NUMERIC_TYPES, Check, side_values

ROW_LEVEL_OPS = {"pattern_match", "contains_check"}
COUNT_OPS = {"count", "row_count", "null_check", "distinct_count", "duplicate_check",
             "unique_check", "length_sum_check", "sum_length", "regex_check", "range_check",
             "starts_with_check", "ends_with_check", "precision_check", "scale_check"}

VERDICT_COLUMNS = ["cm_id", "source_column", "target_column", "operation", "source_value",
                   "target_value", "is_match", "difference", "error"]


@dataclass(frozen=True)
class PairCheck:
    """One rule: an operation on a (source column, target column) pair."""
    source_column: str
    target_column: str
    operation: str
    cm_id: int | None = None
    param: str | None = None
    rule_id: int | None = None


def _kind(pc: PairCheck, src: DataFrame, tgt: DataFrame) -> str:
    if pc.operation == "data_type_check":
        return "type"
    if pc.operation in ROW_LEVEL_OPS:
        return "rows"
    if pc.operation in COUNT_OPS:
        return "exact"
    if pc.operation in ("sum", "avg", "min", "max", "equals", "equals_check"):
        types = []
        for df, name in ((src, pc.source_column), (tgt, pc.target_column)):
            by_lower = {f.name.lower(): f.dataType for f in df.schema.fields}
            types.append(by_lower.get(name.lower()))
        if all(isinstance(t, EXACT_NUMERIC_TYPES) for t in types):
            return "exact"
        if any(isinstance(t, (T.FloatType, T.DoubleType)) for t in types):
            return "tolerance"
    return "exact"


def _mixed_mean(pc: PairCheck, src: DataFrame, tgt: DataFrame) -> bool:
    """Whether a mean is asked for of two exact columns of different types,
    whose plain averages would be rounded differently."""
    kinds = [{f.name.lower(): f.dataType for f in df.schema.fields}.get(name.lower())
             for df, name in ((src, pc.source_column), (tgt, pc.target_column))]
    return pc.operation == "avg" and all(isinstance(t, EXACT_NUMERIC_TYPES) for t in kinds) and len({(type(t), getattr(t, "scale", 0)) for t in kinds}) > 1


def compare_sides(source: DataFrame, target: DataFrame, checks: list[PairCheck]) -> DataFrame:
    """Evaluate every pair check on both sides and return one verdict row per
    check: VERDICT_COLUMNS."""
    spark = source.sparkSession
    src_checks, tgt_checks, meta = [], [], []
    for i, pc in enumerate(checks):
        key = str(i)
        param = MEAN_AS_DOUBLE if _mixed_mean(pc, source, target) else pc.param
        src_checks.append(Check(key, pc.source_column, pc.operation, param))
        tgt_checks.append(Check(key, pc.target_column, pc.operation, param))
        meta.append((key, pc.cm_id, pc.source_column, pc.target_column, pc.operation,
                     _kind(pc, source, target)))
    needs_rows = any(pc.operation in ROW_LEVEL_OPS for pc in checks)
    if needs_rows:
        src_checks.append(Check("__rows__", "__rows__", "row_count"))
        tgt_checks.append(Check("__rows__", "__rows__", "row_count"))
    s = side_values(_with_rows_column(source, needs_rows), src_checks)
    t = side_values(_with_rows_column(target, needs_rows), tgt_checks)
    meta_df = spark.createDataFrame(
        meta, "check_key string, cm_id bigint, source_column string, target_column string, "
              "operation string, kind string")
    joined = (F.broadcast(meta_df)
              .join(s.select("check_key", "operation", F.col("value").alias("sv"),
                             F.col("error").alias("se")), ["check_key", "operation"], "left")
              .join(t.select("check_key", "operation", F.col("value").alias("tv"),
                             F.col("error").alias("te")), ["check_key", "operation"], "left"))
    if needs_rows:
        rows = (s.where(F.col("check_key") == "__rows__").select(F.col("value").alias("s_rows"))
                .withColumn("_one", F.lit(1))
                .join(t.where(F.col("check_key") == "__rows__")
                      .select(F.col("value").alias("t_rows")).withColumn("_one", F.lit(1)), "_one"))
        joined = joined.withColumn("_one", F.lit(1)).join(F.broadcast(rows), "_one", "left")
    else:
        joined = joined.withColumn("s_rows", F.lit(None).cast("string")) \
                       .withColumn("t_rows", F.lit(None).cast("string"))
    return _verdicts(joined, {m[5] for m in meta})


def _with_rows_column(df: DataFrame, needed: bool) -> DataFrame:
    return df.withColumn("__rows__", F.lit(1)) if needed else df


def _verdicts(j: DataFrame, kinds: set[str]) -> DataFrame:
    """Verdict columns; only the verdict kinds present among the checks are
    built, which keeps the generated code (and its compile time) small."""
    sv, tv = F.col("sv"), F.col("tv")
    error = F.concat_ws("; ", F.col("se"), F.col("te"))
    has_error = F.col("se").isNotNull() | F.col("te").isNotNull()
    kind = F.col("kind")
    is_match = F.when(has_error, F.lit(False))
    difference = F.when(has_error, F.lit("N/A"))
    if "type" in kinds:
        st, tt = normalized_type(sv), normalized_type(tv)
        type_match = (st.base == tt.base) & (F.to_json(st.args) == F.to_json(tt.args))
        is_match = is_match.when(kind == "type", type_match)
        difference = difference.when(kind == "type", F.when(type_match, F.lit("0")).otherwise(F.lit("1")))
    if "rows" in kinds:
        sf, tf = sv.try_cast("bigint"), tv.try_cast("bigint")
        rows_match = (sf == 0) & (tf == 0) & (F.col("s_rows") == F.col("t_rows"))
        is_match = is_match.when(kind == "rows", F.coalesce(rows_match, F.lit(False)))
        difference = difference.when(kind == "rows", F.when(rows_match, F.lit("0"))
                                     .otherwise((sf - tf).cast("string")))
    if "tolerance" in kinds:
        tol = recompute_verdict(F.col("operation"), sv, tv)
        is_match = is_match.when(kind == "tolerance", tol.is_match)
        difference = difference.when(kind == "tolerance", tol.difference)
    exact = exact_verdict(sv, tv)
    is_match = is_match.otherwise(exact.is_match)
    difference = difference.otherwise(exact.difference)
    return j.select(
        "cm_id", "source_column", "target_column", "operation",
        F.col("sv").alias("source_value"), F.col("tv").alias("target_value"),
        is_match.alias("is_match"), difference.alias("difference"),
        F.when(has_error, error).alias("error"),
    )
