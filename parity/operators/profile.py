"""Column profiles of whole tables: counts, numeric and date extremes, text
measures, checksums, parameterised substring/pattern failures.

Every profile is a single aggregate per table (distinct counts in shared
aggregates of up to eight columns, see :mod:`parity.operators.checks`),
unpivoted to one row per (table, column) with ``inline``.  Input is a mapping of table name to
DataFrame, so the same profile runs on files, catalog tables or JDBC reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions import checksum
from parity.functions.text import (
    DEFAULT_PATTERN, DEFAULT_SUBSTRING, WHOLE_DEFAULT_PATTERN, canonical_text, contains_literal,
    first_char_between_a_and_z, last_char_between_a_and_z,
)
from parity.operators.checks import MAX_DISTINCT_PER_AGG, applicable_checks, side_values
from parity.functions.types import type_category_py


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _per_column(table: str, df: DataFrame, columns: list[str],
                metrics: dict[str, callable], types: dict[str, str]) -> DataFrame:
    """One aggregate over ``df`` computing every metric of every column, then
    one row per column: (table_name, column_name, metric...)."""
    aggs = []
    for i, c in enumerate(columns):
        for m, fn in metrics.items():
            aggs.append(fn(c).alias(f"c{i}_{m}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        *[F.col(f"c{i}_{m}").cast(types[m]).alias(m) for m in metrics])
               for i, c in enumerate(columns)]
    return row.select(F.inline(F.array(*structs)))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


# ---------------------------------------------------------------- counts

def profile_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, non-nulls, nulls, exact distinct non-null values and duplicates
    (rows minus distinct, so every null counts) of every column."""
    frames = []
    for table, df in tables.items():
        cols = df.columns
        counts = _per_column(table, df, cols, {
            "row_count": lambda c: F.count(F.lit(1)),
            "non_null": lambda c: F.count(_q(c)),
        }, {"row_count": "bigint", "non_null": "bigint"})
        distinct = _union([
            _per_column(table, df.select(*[_q(c) for c in group]), group,
                        {"distinct_count": lambda c: F.count_distinct(_q(c))},
                        {"distinct_count": "bigint"})
            for group in [cols[i:i + MAX_DISTINCT_PER_AGG]
                          for i in range(0, len(cols), MAX_DISTINCT_PER_AGG)]])
        frames.append(counts.join(F.broadcast(distinct), ["table_name", "column_name"]))
    out = _union(frames)
    return out.select(
        "table_name", "column_name", "row_count", "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        "distinct_count",
        (F.col("row_count") - F.col("distinct_count")).alias("duplicate_count"),
        (F.col("non_null") == F.col("distinct_count")).alias("is_unique"),
    )


PROFILE_COUNTS_SQL = """
WITH cols AS (
  SELECT 'ledger_src' AS table_name, c.column_name, c.v FROM (
    SELECT * FROM (SELECT CAST(txn_id AS VARCHAR) AS txn_id, CAST(account_id AS VARCHAR) AS account_id,
      CAST(amount AS VARCHAR) AS amount, currency, status, CAST(txn_date AS VARCHAR) AS txn_date,
      CAST(posted_at AS VARCHAR) AS posted_at, CAST(fx_rate AS VARCHAR) AS fx_rate, branch_code, memo, ref_code
      FROM ledger_src) UNPIVOT INCLUDE NULLS (v FOR column_name IN (txn_id, account_id, amount, currency,
      status, txn_date, posted_at, fx_rate, branch_code, memo, ref_code))) c
  UNION ALL
  SELECT 'ledger_tgt', c.column_name, c.v FROM (
    SELECT * FROM (SELECT CAST(txn_id AS VARCHAR) AS txn_id, CAST(acct_id AS VARCHAR) AS acct_id,
      CAST(amount AS VARCHAR) AS amount, currency_code, status, CAST(txn_date AS VARCHAR) AS txn_date,
      CAST(posted_at AS VARCHAR) AS posted_at, CAST(fx_rate AS VARCHAR) AS fx_rate, branch_code, narrative,
      ref_code, CAST(load_ts AS VARCHAR) AS load_ts, CAST(batch_id AS VARCHAR) AS batch_id
      FROM ledger_tgt) UNPIVOT INCLUDE NULLS (v FOR column_name IN (txn_id, acct_id, amount, currency_code,
      status, txn_date, posted_at, fx_rate, branch_code, narrative, ref_code, load_ts, batch_id))) c
)
SELECT table_name, column_name, COUNT(*) AS row_count, COUNT(v) AS non_null,
  COUNT(*) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count,
  COUNT(*) - COUNT(DISTINCT v) AS duplicate_count, COUNT(v) = COUNT(DISTINCT v) AS is_unique
FROM cols GROUP BY table_name, column_name
"""


# ---------------------------------------------------------------- numbers

NUMERIC_MEASURES = ["amount", "fx_rate"]


def numeric_aggregates(tables: dict[str, DataFrame],
                       columns: list[str] | None = None) -> DataFrame:
    """Sum, average, min, max and non-negative count of numeric columns; null
    and NaN ignored, infinities kept; exact decimals, reported as double."""
    frames = []
    for table, df in tables.items():
        cols = [c for c in (columns or NUMERIC_MEASURES) if c in df.columns]

        def clean(c: str) -> Column:
            dt_ = _dtype(df, c)
            if isinstance(dt_, (T.FloatType, T.DoubleType)):
                return F.when(~F.isnan(_q(c)), _q(c))
            return _q(c)

        frames.append(_per_column(table, df, cols, {
            "sum_value": lambda c: F.sum(clean(c)),
            # exact sum over the count, divided once in double
            "avg_value": lambda c: F.sum(clean(c)).cast("double") / F.count(clean(c)),
            "min_value": lambda c: F.min(clean(c)),
            "max_value": lambda c: F.max(clean(c)),
            "range_count": lambda c: F.count_if(clean(c) >= F.lit(0)),
        }, {"sum_value": "double", "avg_value": "double", "min_value": "double",
            "max_value": "double", "range_count": "bigint"}))
    return _union(frames)


NUMERIC_AGGREGATES_SQL = """
WITH v AS (
  SELECT 'ledger_src' AS table_name, 'amount' AS column_name, CAST(amount AS DOUBLE) AS x,
         amount AS d FROM ledger_src
  UNION ALL SELECT 'ledger_tgt', 'amount', CAST(amount AS DOUBLE), amount FROM ledger_tgt
  UNION ALL SELECT 'ledger_src', 'fx_rate', CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END, NULL FROM ledger_src
  UNION ALL SELECT 'ledger_tgt', 'fx_rate', CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END, NULL FROM ledger_tgt
)
SELECT table_name, column_name,
  CASE WHEN column_name = 'amount' THEN CAST(SUM(d) AS DOUBLE) ELSE SUM(x) END AS sum_value,
  CASE WHEN column_name = 'amount' THEN CAST(SUM(d) AS DOUBLE) / NULLIF(COUNT(d), 0)
       ELSE SUM(x) / NULLIF(COUNT(x), 0) END AS avg_value,
  MIN(x) AS min_value, MAX(x) AS max_value,
  COUNT(*) FILTER (WHERE x >= 0) AS range_count
FROM v GROUP BY table_name, column_name
"""


# ---------------------------------------------------------------- dates

DATE_COLUMNS = {"ledger_src": ["txn_date", "posted_at"],
                "ledger_tgt": ["txn_date", "posted_at", "load_ts"]}


def date_extremes(tables: dict[str, DataFrame],
                  columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Earliest and latest value of date/timestamp columns as text."""
    frames = []
    for table, df in tables.items():
        wanted = (columns or DATE_COLUMNS).get(table)
        cols = wanted if wanted is not None else [
            f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]

        def text(c: Column, name: str) -> Column:
            return canonical_text(c, _dtype(df, name))

        frames.append(_per_column(table, df, cols, {
            "min_value": lambda c: text(F.min(_q(c)), c),
            "max_value": lambda c: text(F.max(_q(c)), c),
        }, {"min_value": "string", "max_value": "string"}))
    return _union(frames)


def _ts_sql(c: str) -> str:
    return (f"strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")


DATE_EXTREMES_SQL = f"""
SELECT 'ledger_src' AS table_name, 'txn_date' AS column_name, CAST(MIN(txn_date) AS VARCHAR) AS min_value,
       CAST(MAX(txn_date) AS VARCHAR) AS max_value FROM ledger_src
UNION ALL SELECT 'ledger_tgt', 'txn_date', CAST(MIN(txn_date) AS VARCHAR), CAST(MAX(txn_date) AS VARCHAR) FROM ledger_tgt
UNION ALL SELECT 'ledger_src', 'posted_at', {_ts_sql('MIN(posted_at)')}, {_ts_sql('MAX(posted_at)')} FROM ledger_src
UNION ALL SELECT 'ledger_tgt', 'posted_at', {_ts_sql('MIN(posted_at)')}, {_ts_sql('MAX(posted_at)')} FROM ledger_tgt
UNION ALL SELECT 'ledger_tgt', 'load_ts', {_ts_sql('MIN(load_ts)')}, {_ts_sql('MAX(load_ts)')} FROM ledger_tgt
"""


# ---------------------------------------------------------------- text

def text_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Length sum (code points), space-padded values, default-pattern matches
    and values starting/ending with a character in 'A'..'z', per string
    column.  Nulls count nowhere."""
    frames = []
    for table, df in tables.items():
        frames.append(_per_column(table, df, _string_columns(df), {
            "length_sum": lambda c: F.coalesce(F.sum(F.length(_q(c))), F.lit(0)),
            "trim_count": lambda c: F.count_if(_q(c) != F.trim(_q(c))),
            "pattern_count": lambda c: F.count_if(_q(c).rlike(WHOLE_DEFAULT_PATTERN)),
            "starts_count": lambda c: F.count_if(first_char_between_a_and_z(_q(c))),
            "ends_count": lambda c: F.count_if(last_char_between_a_and_z(_q(c))),
        }, {"length_sum": "bigint", "trim_count": "bigint", "pattern_count": "bigint",
            "starts_count": "bigint", "ends_count": "bigint"}))
    return _union(frames)


# Every text value of both ledgers as (table_name, column_name, v), for the
# SQL statements of the text profiles.
_TEXT_VALUES_SQL = """
  SELECT 'ledger_src' AS table_name, column_name, v FROM (SELECT currency, status, branch_code, memo, ref_code
    FROM ledger_src) UNPIVOT INCLUDE NULLS (v FOR column_name IN (currency, status, branch_code, memo, ref_code))
  UNION ALL
  SELECT 'ledger_tgt', column_name, v FROM (SELECT currency_code, status, branch_code, narrative, ref_code
    FROM ledger_tgt) UNPIVOT INCLUDE NULLS (v FOR column_name IN (currency_code, status, branch_code, narrative,
    ref_code))"""


TEXT_PROFILE_SQL = f"""
WITH v AS ({_TEXT_VALUES_SQL})
SELECT table_name, column_name,
  COALESCE(SUM(length(v)), 0) AS length_sum,
  COUNT(*) FILTER (WHERE v <> trim(v, ' ')) AS trim_count,
  COUNT(*) FILTER (WHERE regexp_full_match(v, '[a-zA-Z0-9_\\-\\.\\t\\n\\v\\f\\r @]+')) AS pattern_count,
  COUNT(*) FILTER (WHERE length(v) > 0 AND substr(v, 1, 1) >= 'A' AND substr(v, 1, 1) <= 'z') AS starts_count,
  COUNT(*) FILTER (WHERE length(v) > 0 AND substr(v, length(v), 1) >= 'A' AND substr(v, length(v), 1) <= 'z')
    AS ends_count
FROM v GROUP BY table_name, column_name
"""


# ---------------------------------------------------------------- checksums

def column_checksum(tables: dict[str, DataFrame], exclude: tuple[str, ...] = ("fx_rate",)) -> DataFrame:
    """Order-free checksum of the canonical text of every column's values and
    the number of values hashed (see :mod:`parity.functions.checksum`)."""
    frames = []
    for table, df in tables.items():
        cols = [c for c in df.columns if c not in exclude]
        long = checksum.checksums_long(df, [(c, canonical_text(_q(c), _dtype(df, c))) for c in cols])
        frames.append(long.select(F.lit(table).alias("table_name"), F.col("key").alias("column_name"),
                                  "checksum", "hashed_values"))
    return _union(frames)


def _h_sql(x: str) -> str:
    words = [f"(('0x' || substr(md5({x}), {1 + 8 * i}, 8))::BIGINT % 2147483647)" for i in range(4)]
    return f"((8 * {words[0]} + 4 * {words[1]} + 2 * {words[2]} + {words[3]}) % 2147483647)"


def _ts_text_sql(c: str) -> str:
    return (f"strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")


def _checksum_sql(table: str, cols: dict[str, str]) -> str:
    parts = []
    for name, text in cols.items():
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                     f"md5(CAST(COALESCE(SUM({_h_sql(text)}), 0) AS VARCHAR)) AS checksum, "
                     f"COUNT({text}) AS hashed_values FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_CHECKSUM_SQL = (
    _checksum_sql("ledger_src", {
        "txn_id": "CAST(txn_id AS VARCHAR)", "account_id": "CAST(account_id AS VARCHAR)",
        "amount": "CAST(amount AS VARCHAR)", "currency": "currency", "status": "status",
        "txn_date": "CAST(txn_date AS VARCHAR)", "posted_at": _ts_text_sql("posted_at"),
        "branch_code": "branch_code", "memo": "memo", "ref_code": "ref_code"})
    + "\nUNION ALL " +
    _checksum_sql("ledger_tgt", {
        "txn_id": "CAST(txn_id AS VARCHAR)", "acct_id": "CAST(acct_id AS VARCHAR)",
        "amount": "CAST(amount AS VARCHAR)", "currency_code": "currency_code", "status": "status",
        "txn_date": "CAST(txn_date AS VARCHAR)", "posted_at": _ts_text_sql("posted_at"),
        "branch_code": "branch_code", "narrative": "narrative", "ref_code": "ref_code",
        "load_ts": _ts_text_sql("load_ts"), "batch_id": "CAST(batch_id AS VARCHAR)"}))


CI_CHECKSUM_SQL = f"""
WITH v AS ({_TEXT_VALUES_SQL})
SELECT table_name, column_name,
  md5(CAST(COALESCE(SUM({_h_sql('lower(v)')}), 0) AS VARCHAR)) AS ci_checksum, MIN(lower(v)) AS min_lower
FROM v GROUP BY table_name, column_name
"""


def ci_checksum(tables: dict[str, DataFrame]) -> DataFrame:
    """Checksum of lower-cased values and the smallest lower-cased value of
    every string column: equal checksums prove the case-insensitive
    multisets equal (up to hash collisions)."""
    frames = []
    for table, df in tables.items():
        cols = _string_columns(df)
        sums = checksum.checksums_long(df, [(c, F.lower(_q(c))) for c in cols])
        mins = _per_column(table, df, cols, {"min_lower": lambda c: F.min(F.lower(_q(c)))},
                           {"min_lower": "string"})
        frames.append(sums.join(F.broadcast(mins), F.col("key") == F.col("column_name"))
                      .select("table_name", "column_name", F.col("checksum").alias("ci_checksum"),
                              "min_lower"))
    return _union(frames)


# ---------------------------------------------------------------- parameterised

def contains_fail(tables: dict[str, DataFrame], needle: str = DEFAULT_SUBSTRING) -> DataFrame:
    """Rows of each string column not containing ``needle`` literally (null
    fails) and rows that do."""
    frames = []
    for table, df in tables.items():
        frames.append(_per_column(table, df, _string_columns(df), {
            "fail_count": lambda c: F.count_if(~F.coalesce(contains_literal(_q(c), needle),
                                                           F.lit(False))),
            "pass_count": lambda c: F.count_if(contains_literal(_q(c), needle)),
        }, {"fail_count": "bigint", "pass_count": "bigint"}))
    return _union(frames)


def pattern_fail(tables: dict[str, DataFrame], pattern: str | None = None) -> DataFrame:
    """Rows of each string column where ``pattern`` finds no match (null
    fails) and rows where it does; a blank pattern means the default one."""
    pat = pattern if pattern and pattern.strip() else DEFAULT_PATTERN
    frames = []
    for table, df in tables.items():
        frames.append(_per_column(table, df, _string_columns(df), {
            "fail_count": lambda c: F.count_if(~F.coalesce(_q(c).rlike(pat), F.lit(False))),
            "match_count": lambda c: F.count_if(_q(c).rlike(pat)),
        }, {"fail_count": "bigint", "match_count": "bigint"}))
    return _union(frames)


PATTERN_FAIL_SQL = f"""
WITH v AS ({_TEXT_VALUES_SQL})
SELECT table_name, column_name,
  COUNT(*) FILTER (WHERE v IS NULL OR NOT regexp_full_match(v, '[a-zA-Z0-9_\\-\\.\\t\\n\\v\\f\\r @]+'))
    AS fail_count,
  COUNT(*) FILTER (WHERE regexp_full_match(v, '[a-zA-Z0-9_\\-\\.\\t\\n\\v\\f\\r @]+')) AS match_count
FROM v GROUP BY table_name, column_name
"""


CONTAINS_FAIL_SQL = """
WITH v AS (
  SELECT 'ledger_src' AS table_name, * FROM (SELECT currency, status, branch_code, memo, ref_code FROM ledger_src)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (currency, status, branch_code, memo, ref_code))
  UNION ALL
  SELECT 'ledger_tgt', * FROM (SELECT currency_code, status, branch_code, narrative, ref_code FROM ledger_tgt)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (currency_code, status, branch_code, narrative, ref_code))
)
SELECT table_name, column_name,
  COUNT(*) FILTER (WHERE v IS NULL OR strpos(v, ' ') = 0) AS fail_count,
  COUNT(*) FILTER (WHERE strpos(v, ' ') > 0) AS pass_count
FROM v GROUP BY table_name, column_name
"""


# ---------------------------------------------------------------- precision

def precision_scale(tables: dict[str, DataFrame], column: str = "amount",
                    declared_scale: int = 2) -> DataFrame:
    """Largest total digits (integer digits without leading zeros plus the
    declared scale, at least 1) and largest decimals without trailing zeros."""
    frames = []
    for table, df in tables.items():
        plain = F.regexp_replace(F.abs(_q(column)).cast("string"), "^-", "")
        int_part = F.regexp_extract(plain, r"^(\d*)", 1)
        frac_part = F.regexp_extract(plain, r"\.(\d*)$", 1)
        int_digits = F.length(F.regexp_replace(int_part, "^0+", ""))
        frac_digits = F.length(F.regexp_replace(frac_part, "0+$", ""))
        frames.append(df.agg(
            F.max(F.when(_q(column).isNotNull(),
                         F.greatest(F.lit(1), int_digits + F.lit(declared_scale))))
            .cast("int").alias("max_precision"),
            F.max(F.when(_q(column).isNotNull(), frac_digits)).cast("int").alias("max_scale"),
        ).select(F.lit(table).alias("table_name"), "max_precision", "max_scale"))
    return _union(frames)


PRECISION_SCALE_SQL = """
WITH v AS (
  SELECT 'ledger_src' AS table_name, CAST(abs(amount) AS VARCHAR) AS t FROM ledger_src WHERE amount IS NOT NULL
  UNION ALL SELECT 'ledger_tgt', CAST(abs(amount) AS VARCHAR) FROM ledger_tgt WHERE amount IS NOT NULL),
p AS (SELECT table_name, length(ltrim(split_part(t, '.', 1), '0')) AS i,
        length(rtrim(split_part(t, '.', 2), '0')) AS f FROM v)
SELECT n.table_name, CAST(MAX(greatest(1, i + 2)) AS INTEGER) AS max_precision, CAST(MAX(f) AS INTEGER) AS max_scale
FROM (SELECT 'ledger_src' AS table_name UNION ALL SELECT 'ledger_tgt') n LEFT JOIN p ON p.table_name = n.table_name
GROUP BY n.table_name
"""


# ---------------------------------------------------------------- approximate

def approx_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-value estimates of every column.

    The table is unpivoted to (column, 64-bit hash of the value) and grouped
    by column, so each HLL sketch is a small per-group buffer merged
    partially on every partition; one wide row holding a sketch per column is
    several times slower.  Nulls are left out; repeated rows cannot change a
    sketch.  ``rsd`` 0.01 keeps the error far below 5 %."""
    frames = []
    for table, df in tables.items():
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.when(_q(c).isNotNull(), F.xxhash64(_q(c))).alias("h"))
                   for c in df.columns]
        est = (df.select(F.inline(F.array(*entries)))
               .groupBy(F.col("column_name").alias("_c"))
               .agg(F.approx_count_distinct("h", rsd).cast("double").alias("_a")))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        frames.append(F.broadcast(names).join(est, F.col("column_name") == F.col("_c"), "left")
                      .select(F.lit(table).alias("table_name"), "column_name",
                              F.coalesce("_a", F.lit(0.0)).alias("approx_distinct")))
    return _union(frames)


# ---------------------------------------------------------------- batch

def batch_profile(table: str, df: DataFrame, params: dict[str, str] | None = None) -> DataFrame:
    """Every applicable check of every column of one side in one pass, in
    long form (table_name, column_name, category, operation, value)."""
    checks = applicable_checks(df, params)
    values = side_values(df, checks)
    spark = df.sparkSession
    cats = spark.createDataFrame(
        [(f.name, type_category_py(f.dataType.simpleString(), f.name)) for f in df.schema.fields],
        "check_key string, category string")
    return (values.join(F.broadcast(cats), "check_key")
            .select(F.lit(table).alias("table_name"), F.col("check_key").alias("column_name"),
                    "category", "operation", "value", "error"))

