"""Date filters applied to tables: specific-date and range filters, which
filter applies to each side of a run, and what each mapping's own filter
keeps of the ledger tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.dates import (
    COMPARISON_OPS, as_timestamp, clean_date_param_py, compare, compare_column, resolve_filter_columns,
)
from parity.operators.rule_batch import filter_key, ledger_mappings, rows_kept, with_filters


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _total(cond: Column, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, _q(amount))), F.lit(0)).cast("decimal(38,2)")


def date_filter_specific(source: DataFrame, date_column: str = "txn_date",
                         value: str = "2025-01-01", amount: str = "amount") -> DataFrame:
    """Rows and amount total passing ``date_column op value`` for each of the
    five comparison operators, all in one aggregate (one scan)."""
    d = _q(date_column).cast("timestamp_ntz")
    v = as_timestamp(F.lit(value))
    aggs = []
    for i, op in enumerate(COMPARISON_OPS):
        cond = F.coalesce(compare(d, op, v), F.lit(False))
        aggs += [F.count_if(cond).alias(f"r{i}"), _total(cond, amount).alias(f"t{i}")]
    row = source.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(op).alias("op"), F.col(f"r{i}").alias("rows"), F.col(f"t{i}").alias("total"))
        for i, op in enumerate(COMPARISON_OPS)])))


DATE_FILTER_SPECIFIC_SQL = """
SELECT op, rows, total FROM (
  SELECT '=' AS op, COUNT(*) FILTER (WHERE txn_date = DATE '2025-01-01') AS rows,
    CAST(COALESCE(SUM(amount) FILTER (WHERE txn_date = DATE '2025-01-01'), 0) AS DECIMAL(38,2)) AS total FROM ledger_src
  UNION ALL SELECT '>', COUNT(*) FILTER (WHERE txn_date > DATE '2025-01-01'),
    CAST(COALESCE(SUM(amount) FILTER (WHERE txn_date > DATE '2025-01-01'), 0) AS DECIMAL(38,2)) FROM ledger_src
  UNION ALL SELECT '<', COUNT(*) FILTER (WHERE txn_date < DATE '2025-01-01'),
    CAST(COALESCE(SUM(amount) FILTER (WHERE txn_date < DATE '2025-01-01'), 0) AS DECIMAL(38,2)) FROM ledger_src
  UNION ALL SELECT '>=', COUNT(*) FILTER (WHERE txn_date >= DATE '2025-01-01'),
    CAST(COALESCE(SUM(amount) FILTER (WHERE txn_date >= DATE '2025-01-01'), 0) AS DECIMAL(38,2)) FROM ledger_src
  UNION ALL SELECT '<=', COUNT(*) FILTER (WHERE txn_date <= DATE '2025-01-01'),
    CAST(COALESCE(SUM(amount) FILTER (WHERE txn_date <= DATE '2025-01-01'), 0) AS DECIMAL(38,2)) FROM ledger_src)
"""


def date_filter_range(source: DataFrame, date_column: str = "posted_at",
                      start: str | None = "2024-03-01", end: str | None = "2024-06-30",
                      op_start: str = ">=", op_end: str = "<=",
                      amount: str = "amount") -> DataFrame:
    """Rows and amount total inside a range with independent start and end
    operators; either bound may be None.  The predicate is a plain
    comparison on the column, so parquet min/max statistics can skip row
    groups."""
    if op_start not in (">=", ">") or op_end not in ("<=", "<"):
        raise ValueError("range operators must be >=/> and <=/<")
    if start is not None and end is not None and clean_date_param_py(start) > clean_date_param_py(end):
        raise ValueError(f"range start {start} is after end {end}")
    dtype = dict(source.dtypes)[date_column]
    for op, value in ((op_start, start), (op_end, end)):
        if value is not None:
            source = source.where(compare_column(date_column, dtype, op, value))
    return source.agg(F.count("*").alias("rows"), _total(F.lit(True), amount).alias("total"))


DATE_FILTER_RANGE_SQL = """
SELECT COUNT(*) FILTER (WHERE posted_at >= TIMESTAMP '2024-03-01 00:00:00' AND posted_at <= TIMESTAMP '2024-06-30 00:00:00') AS rows,
  CAST(COALESCE(SUM(amount) FILTER (WHERE posted_at >= TIMESTAMP '2024-03-01 00:00:00'
    AND posted_at <= TIMESTAMP '2024-06-30 00:00:00'), 0) AS DECIMAL(38,2)) AS total
FROM ledger_src
"""


def date_filter_resolution(runs: DataFrame, mappings: DataFrame) -> DataFrame:
    """For every run and side, the filter that applies: the side's own
    filter when set, else the mapping's common filter with the run's dates."""
    m = mappings.withColumnRenamed("mapping_id", "_m")
    j = runs.select("run_id", "mapping_id", F.col("date_filter_start").alias("_rs"),
                    F.col("date_filter_end").alias("_re")) \
        .join(m, F.col("mapping_id") == F.col("_m"))
    sides = F.array(
        F.struct(F.lit("source").alias("side"),
                 resolve_filter_columns("source", F.col("_rs"), F.col("_re")).alias("f")),
        F.struct(F.lit("target").alias("side"),
                 resolve_filter_columns("target", F.col("_rs"), F.col("_re")).alias("f")))
    return j.select("run_id", F.inline(sides)).select(
        "run_id", "side", "f.filter_column", "f.filter_type", "f.op_start", "f.value_start",
        "f.op_end", "f.value_end")


def _resolution_sql(with_runs: bool = True) -> str:
    def side(sd: str) -> str:
        use = (f"(COALESCE(m.{sd}_date_filter_type, 'none') <> 'none' AND "
               f"trim(COALESCE(m.{sd}_date_column, '')) <> '')")
        col = f"CASE WHEN {use} THEN m.{sd}_date_column ELSE m.date_filter_column END"
        typ = f"CASE WHEN {use} THEN m.{sd}_date_filter_type ELSE m.date_filter_type END"
        rs = "COALESCE(r.date_filter_start, m.date_filter_start)" if with_runs else "m.date_filter_start"
        re_ = "COALESCE(r.date_filter_end, m.date_filter_end)" if with_runs else "m.date_filter_end"
        st = f"CASE WHEN {use} THEN m.{sd}_date_filter_start ELSE {rs} END"
        en = f"CASE WHEN {use} THEN m.{sd}_date_filter_end ELSE {re_} END"
        ops = f"CASE WHEN {use} THEN m.{sd}_date_operator ELSE m.date_operator END"
        ors = f"CASE WHEN {use} THEN m.{sd}_date_range_operator_start ELSE '>=' END"
        ore = f"CASE WHEN {use} THEN m.{sd}_date_range_operator_end ELSE '<=' END"
        inactive = (f"(trim(COALESCE({col}, '')) = '' OR COALESCE({typ}, '') NOT IN ('specific', 'range') "
                    f"OR ({typ} = 'specific' AND ({st}) IS NULL) "
                    f"OR ({typ} = 'range' AND ({st}) IS NULL AND ({en}) IS NULL))")
        key = "r.run_id" if with_runs else "m.mapping_id"
        source = ("check_runs r JOIN recon_mappings m ON m.mapping_id = r.mapping_id" if with_runs
                  else "recon_mappings m")
        return f"""SELECT {key}, '{sd}' AS side,
  CASE WHEN {inactive} THEN NULL ELSE {col} END AS filter_column,
  CASE WHEN {inactive} THEN 'none' ELSE {typ} END AS filter_type,
  CASE WHEN {inactive} THEN NULL WHEN {typ} = 'specific' THEN {ops} WHEN ({st}) IS NOT NULL THEN {ors} END AS op_start,
  CASE WHEN {inactive} THEN NULL ELSE {st} END AS value_start,
  CASE WHEN {inactive} OR {typ} = 'specific' OR ({en}) IS NULL THEN NULL ELSE {ore} END AS op_end,
  CASE WHEN {inactive} OR {typ} = 'specific' THEN NULL ELSE {en} END AS value_end
FROM {source}"""
    return side("source") + "\nUNION ALL\n" + side("target")


DATE_FILTER_RESOLUTION_SQL = _resolution_sql()


def _filtered_counts_sql() -> str:
    def clean(v: str) -> str:
        return f"TRY_CAST(regexp_replace(replace({v}, 'T', ' '), ' 00:00$', '') AS TIMESTAMP)"

    def cmp(op: str, col: str, val: str) -> str:
        return (f"CASE {op} WHEN '=' THEN {col} = {val} WHEN '>' THEN {col} > {val} WHEN '<' THEN {col} < {val} "
                f"WHEN '>=' THEN {col} >= {val} WHEN '<=' THEN {col} <= {val} END")

    def side(sd: str, table: str, cols: list[str]) -> str:
        col = "CASE lower(f.filter_column) " + " ".join(
            f"WHEN '{c}' THEN CAST(l.{c} AS TIMESTAMP)" for c in cols) + " END"
        known = "lower(f.filter_column) IN (" + ", ".join(f"'{c}'" for c in cols) + ")"
        cond = (f"CASE WHEN f.filter_type = 'none' OR NOT ({known}) THEN TRUE ELSE COALESCE("
                f"(f.value_start IS NULL OR {cmp('f.op_start', col, clean('f.value_start'))}) AND "
                f"(f.value_end IS NULL OR {cmp('f.op_end', col, clean('f.value_end'))}), FALSE) END")
        return (f"SELECT f.mapping_id, '{sd}' AS side, COUNT(*) FILTER (WHERE {cond}) AS rows "
                f"FROM f CROSS JOIN {table} l WHERE f.side = '{sd}' GROUP BY f.mapping_id")
    mappings = ("(SELECT * FROM recon_mappings WHERE is_active AND source_table = 'ledger_src' "
                "AND target_table = 'ledger_tgt') m")
    resolved = _resolution_sql(with_runs=False).replace("FROM recon_mappings m", f"FROM {mappings}")
    return (f"WITH f AS ({resolved})\n"
            + side("source", "ledger_src", ["txn_date", "posted_at"]) + "\nUNION ALL\n"
            + side("target", "ledger_tgt", ["txn_date", "posted_at", "load_ts"]))


MAPPING_FILTERED_COUNTS_SQL = _filtered_counts_sql()


def mapping_filtered_counts(mappings: DataFrame, source: DataFrame, target: DataFrame,
                            source_table: str = "ledger_src",
                            target_table: str = "ledger_tgt") -> DataFrame:
    """Rows of each side kept by each active mapping's own date filter.  Each
    side is read once; mappings with equal filters share one count."""
    own = with_filters(ledger_mappings(mappings, source_table, target_table))

    def counted(side: str, df: DataFrame) -> DataFrame:
        kept = rows_kept(df, own.select(F.col(f"{side}_filter").alias("filter")))
        keyed = own.select("mapping_id", filter_key(F.col(f"{side}_filter")).alias("filter"))
        return keyed.join(kept, "filter", "left").select("mapping_id", F.lit(side).alias("side"),
                                                         F.coalesce("rows", F.lit(0)).alias("rows"))

    return counted("source", source).union(counted("target", target))
