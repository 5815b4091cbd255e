"""Aggregate checks: one value per column and operation on one side.

Every check becomes a Spark aggregate expression.  All checks of one side are
evaluated together: the plain aggregates in one ``agg`` (one scan), the
distinct counts in aggregates of up to MAX_DISTINCT_PER_AGG columns, and all
checksums in one long-form aggregate; the parts are unioned, so Spark runs
them as one job.
Results come back in long form ``(check_key, operation, value)`` with the
value as text, which is how verdicts are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions import checksum
from parity.functions.text import (
    DEFAULT_PATTERN, DEFAULT_SUBSTRING, WHOLE_DEFAULT_PATTERN, canonical_text, contains_literal,
    first_char_between_a_and_z, last_char_between_a_and_z, timestamp_text,
)
from parity.functions.types import APPLICABLE_OPS, KNOWN_OPERATIONS, type_category_py

# Operations a run can still execute besides the menu ones: retired checks
# kept by old rules (first/last character in 'A'..'z', and two synonyms of
# sum and min) and the digit checks of numeric columns.
RETIRED_OPERATIONS = {"starts_with_check": None, "ends_with_check": None,
                      "equals": "sum", "equals_check": "min"}
DIGIT_OPERATIONS = ["precision_check", "scale_check"]
EXECUTABLE_OPERATIONS = set(KNOWN_OPERATIONS) | set(RETIRED_OPERATIONS) | set(DIGIT_OPERATIONS)

DISTINCT_OPS = {"distinct_count", "unique_check", "duplicate_check"}
HASH_OPS = {"case_insensitive_check", "hash_validation"}
# Distinct columns sharing one aggregate.  Spark evaluates several
# count_distinct in one aggregate by replicating each row once per distinct
# column (an Expand) and de-duplicating map-side; sharing keeps the number of
# scans and stages small, the cap bounds the replication factor.  Measured
# at sf0.1: one shared aggregate beat one aggregate per column (fewer stages).
MAX_DISTINCT_PER_AGG = 8

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
EXACT_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType)
# Operations that only count rows or nulls, allowed on nested columns too.
NESTED_SAFE_OPS = {"count", "row_count", "null_check", "data_type_check"}


@dataclass(frozen=True)
class Check:
    """One operation on one column of one side.  ``key`` ties the source and
    target halves of a pair together; ``param`` is the substring of a contains
    check or the regular expression of a pattern check."""
    key: str
    column: str
    operation: str
    param: str | None = None


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    return c.cast("string")


def _not_nan(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def check_error(check: Check, dtype: T.DataType | None) -> str | None:
    """Why a check cannot run on this column, or None when it can."""
    if check.operation not in EXECUTABLE_OPERATIONS:
        return f"unknown operation {check.operation}"
    if dtype is None:
        return f"column {check.column} not found"
    if isinstance(dtype, NESTED_TYPES) and check.operation not in NESTED_SAFE_OPS:
        return f"{check.operation} is not supported on nested column {check.column}"
    if check.operation in ("sum", "avg", "range_check", "equals", *DIGIT_OPERATIONS) \
            and not _is_numeric(dtype):
        return f"{check.operation} needs a numeric column, {check.column} is {dtype.simpleString()}"
    return None


def _pattern_error(spark: SparkSession, check: Check) -> str | None:
    """Why a user's pattern cannot run, found before the table is read."""
    if check.operation != "pattern_match" or not check.param or not check.param.strip():
        return None
    try:
        spark.range(1).select(F.lit("").rlike(check.param)).collect()
    except Exception as error:  # whatever the engine reports about the pattern
        return f"invalid pattern {check.param}: {str(error).splitlines()[0]}"
    return None


#: Parameter of ``avg`` that gives exact columns of any type the same text for the same mean.
MEAN_AS_DOUBLE = "double"


def hash_text(op: str, c: Column, dtype: T.DataType) -> Column:
    """The text a checksum check hashes: lower-cased for the case-insensitive
    check, canonical otherwise.  All checksum checks of a side are evaluated
    together by :func:`parity.functions.checksum.checksums_long`."""
    if op == "case_insensitive_check":
        return F.lower(c.cast("string"))
    return canonical_text(c, dtype)


def plain_aggregate(check: Check, c: Column, dtype: T.DataType) -> Column:
    """The text value of a non-distinct check as an aggregate expression."""
    op = RETIRED_OPERATIONS.get(check.operation) or check.operation
    if op == "count":
        return F.count(c).cast("string")
    if op == "row_count":
        return F.count(F.lit(1)).cast("string")
    if op == "null_check":
        return F.count_if(c.isNull()).cast("string")
    if op in ("min", "max", "min_date", "max_date"):
        agg = F.min if op.startswith("min") else F.max
        return _value_text(agg(_not_nan(c, dtype)), dtype)
    if op == "sum":
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return F.sum(c.cast("decimal(38,0)")).cast("string")
        return F.sum(_not_nan(c, dtype)).cast("string")
    if op == "avg":
        if check.param == MEAN_AS_DOUBLE:
            scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
            return (F.sum(c.cast(f"decimal(38,{scale})")).cast("double") / F.count(c)).cast("string")
        return F.avg(_not_nan(c, dtype)).cast("string")
    if op in ("length_sum_check", "sum_length"):
        return F.coalesce(F.sum(F.length(c.cast("string"))), F.lit(0)).cast("string")
    if op == "regex_check":
        return F.count_if(c.cast("string").rlike(WHOLE_DEFAULT_PATTERN)).cast("string")
    if op == "range_check":
        return F.count_if(_not_nan(c, dtype) >= F.lit(0)).cast("string")
    if op == "trim_check":
        padded = F.count_if(c.cast("string") != F.trim(c.cast("string")))
        return F.when(padded > 0, F.lit("Found")).otherwise(F.lit("Not Found"))
    if op == "contains_check":
        needle = DEFAULT_SUBSTRING if check.param is None else check.param
        return F.count_if(~F.coalesce(contains_literal(c.cast("string"), needle),
                                      F.lit(False))).cast("string")
    if op == "pattern_match":
        pattern = check.param if check.param and check.param.strip() else DEFAULT_PATTERN
        return F.count_if(~F.coalesce(c.cast("string").rlike(pattern),
                                      F.lit(False))).cast("string")
    if op in DIGIT_OPERATIONS:
        return _digit_check(op, c, dtype)
    if op in ("starts_with_check", "ends_with_check"):
        fn = first_char_between_a_and_z if op == "starts_with_check" else last_char_between_a_and_z
        return F.count_if(fn(c.cast("string"))).cast("string")
    raise ValueError(f"no aggregate for {op}")


def _digit_check(op: str, c: Column, dtype: T.DataType) -> Column:
    """precision_check: the largest total digit count, integer digits without
    leading zeros plus decimals (a decimal column's declared scale), at least
    1; scale_check: the largest number of decimals without trailing zeros.
    Digits are counted in the number's text, so no size or scale is cut; NaN
    and infinities are skipped."""
    finite = c if not isinstance(dtype, (T.FloatType, T.DoubleType)) else \
        F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    text = F.when(finite == 0, "0").otherwise(F.abs(finite).cast("string"))
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    whole = F.length(F.regexp_replace(F.regexp_extract(text, r"^(\d*)", 1), "^0+", ""))
    decimals = F.length(F.regexp_replace(F.regexp_extract(text, r"\.(\d*)", 1), "0+$", ""))
    int_digits, frac_digits = F.greatest(F.lit(0), whole + exponent), F.greatest(F.lit(0), decimals - exponent)
    if op == "scale_check":
        return F.max(F.when(finite.isNotNull(), frac_digits)).cast("string")
    scale = F.lit(dtype.scale) if isinstance(dtype, T.DecimalType) else frac_digits
    return F.max(F.when(finite.isNotNull(), F.greatest(F.lit(1), int_digits + scale))).cast("string")


def _chunks(items: list, size: int) -> list[list]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def side_values(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate the checks on one side.  Returns (check_key, operation, value,
    error): value is text; error is set (and value 'ERROR') for checks that
    cannot run, found from the schema before anything executes."""
    spark = df.sparkSession
    types_by_lower = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
    schema = "check_key string, operation string, value string, error string"
    parts: list[DataFrame] = []
    literal_rows = []
    plain: list[tuple[str, str, str, Column]] = []
    distinct_cols: dict[str, list[Check]] = {}
    hashed: list[tuple[str, Check, Column]] = []
    for i, chk in enumerate(checks):
        found = types_by_lower.get(chk.column.lower())
        name, dtype = found if found else (chk.column, None)
        err = check_error(chk, dtype) or _pattern_error(spark, chk)
        if err:
            literal_rows.append((chk.key, chk.operation, "ERROR", err))
            continue
        if chk.operation == "data_type_check":
            literal_rows.append((chk.key, chk.operation, dtype.simpleString(), None))
            continue
        c = F.col(f"`{name}`")
        if chk.operation in HASH_OPS:
            hashed.append((f"{i}", chk, hash_text(chk.operation, c, dtype)))
            continue
        if chk.operation in DISTINCT_OPS:
            distinct_cols.setdefault(name, []).append(chk)
            continue
        plain.append((chk.key, chk.operation, f"v{i}", plain_aggregate(chk, c, dtype)))
    if literal_rows:
        parts.append(spark.createDataFrame(literal_rows, schema))
    if hashed:
        sums = checksum.checksums_long(df, [(k, text) for k, _, text in hashed])
        keys = spark.createDataFrame([(k, chk.key, chk.operation) for k, chk, _ in hashed],
                                     "key string, check_key string, operation string")
        parts.append(F.broadcast(keys).join(sums, "key", "left").select(
            "check_key", "operation", F.col("checksum").alias("value"),
            F.lit(None).cast("string").alias("error")))
    if plain:
        row = df.agg(*[col.alias(alias) for _, _, alias, col in plain])
        parts.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("check_key"), F.lit(op).alias("operation"),
                     F.col(alias).cast("string").alias("value"),
                     F.lit(None).cast("string").alias("error"))
            for k, op, alias, _ in plain]))))
    for group in _chunks(sorted(distinct_cols), MAX_DISTINCT_PER_AGG):
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        aggs += [F.count_distinct(F.col(f"`{name}`")).alias(f"d{j}") for j, name in enumerate(group)]
        row = df.select(*[F.col(f"`{n}`") for n in group]).agg(*aggs)
        cols = []
        for j, name in enumerate(group):
            for chk in distinct_cols[name]:
                if chk.operation == "duplicate_check":
                    val = F.col("n_rows") - F.col(f"d{j}")
                else:
                    val = F.col(f"d{j}")
                cols.append(F.struct(F.lit(chk.key).alias("check_key"),
                                     F.lit(chk.operation).alias("operation"),
                                     val.cast("string").alias("value"),
                                     F.lit(None).cast("string").alias("error")))
        parts.append(row.select(F.inline(F.array(*cols))))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def applicable_checks(df: DataFrame, params: dict[str, str] | None = None) -> list[Check]:
    """Every applicable check of every column, by the column's type category
    (from its Spark type text and name); keys are the column names."""
    params = params or {}
    out = []
    for f in df.schema.fields:
        cat = type_category_py(f.dataType.simpleString(), f.name)
        for op in APPLICABLE_OPS[cat]:
            p = params.get(f"{f.name}:{op}", params.get(f"__all__:{op}"))
            out.append(Check(f.name, f.name, op, p))
    return out
