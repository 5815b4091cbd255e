"""Runs: compare two tables under a set of rules, store the verdicts and the
run-history row, and hand the verdicts back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.plans import sinks
from parity.plans.engine import PairCheck, compare_sides
from parity.sources.tables import LEDGER_PAIRS

# Checks every ledger column pair gets in the core reconciliation.
CORE_COUNT_OPS = ["row_count", "count", "null_check", "distinct_count", "duplicate_check"]
# Extra checks of the amount pair.
CORE_AMOUNT_OPS = ["sum", "min", "max"]

CORE_COLUMNS = ["source_column", "target_column", "operation", "source_value", "target_value",
                "is_match", "difference"]


def _core_sql() -> str:
    def stats(col: str, table: str) -> str:
        return (f"SELECT CAST(COUNT(*) AS VARCHAR) AS row_count, CAST(COUNT({col}) AS VARCHAR) AS count, "
                f"CAST(COUNT(*) - COUNT({col}) AS VARCHAR) AS null_check, "
                f"CAST(COUNT(DISTINCT {col}) AS VARCHAR) AS distinct_count, "
                f"CAST(COUNT(*) - COUNT(DISTINCT {col}) AS VARCHAR) AS duplicate_check"
                + (f", CAST(SUM({col}) AS VARCHAR) AS sum, CAST(MIN({col}) AS VARCHAR) AS min, "
                   f"CAST(MAX({col}) AS VARCHAR) AS max" if col == "amount" else "")
                + f" FROM {table}")
    parts = []
    for a, b in LEDGER_PAIRS:
        ops = CORE_COUNT_OPS + (CORE_AMOUNT_OPS if a == "amount" else [])
        for op in ops:
            parts.append(f"SELECT '{a}' AS source_column, '{b}' AS target_column, '{op}' AS operation, "
                         f"(SELECT {op} FROM ({stats(a, 'ledger_src')})) AS sv, "
                         f"(SELECT {op} FROM ({stats(b, 'ledger_tgt')})) AS tv")
    body = " UNION ALL ".join(parts)
    return f"""
WITH v AS ({body}),
n AS (SELECT *, TRY_CAST(sv AS DECIMAL(38,10)) AS sn, TRY_CAST(tv AS DECIMAL(38,10)) AS tn FROM v)
SELECT source_column, target_column, operation, sv AS source_value, tv AS target_value,
  CASE WHEN sv IS NULL AND tv IS NULL THEN TRUE WHEN sv IS NULL OR tv IS NULL THEN FALSE ELSE sn = tn END AS is_match,
  CASE WHEN sv IS NULL AND tv IS NULL THEN '0' WHEN sv IS NULL OR tv IS NULL THEN 'N/A' WHEN sn = tn THEN '0'
       WHEN sn - tn = floor(sn - tn) THEN CAST(CAST(sn - tn AS DECIMAL(38,0)) AS VARCHAR)
       ELSE CAST(CAST(round(sn - tn, 2) AS DECIMAL(38,2)) AS VARCHAR) END AS difference
FROM n
"""


def core_checks() -> list[PairCheck]:
    checks = []
    for s, t in LEDGER_PAIRS:
        ops = CORE_COUNT_OPS + (CORE_AMOUNT_OPS if s == "amount" else [])
        checks += [PairCheck(s, t, op) for op in ops]
    return checks


def run_and_store(spark: SparkSession, source: DataFrame, target: DataFrame,
                  checks: list[PairCheck], store: str | None = None,
                  mapping_id: int | None = None, workflow_id: int | None = None,
                  trigger_type: str = "manual",
                  parameters: dict[str, str] | None = None) -> tuple[int, DataFrame, DataFrame]:
    """Evaluate ``checks`` on the two sides, append the verdicts under a new
    run id and the run's history row.  Returns (run_id, verdicts, run_row),
    both read back from the stored tables."""
    store = store or sinks.default_store(spark)
    started = dt.datetime.now()
    run_id = sinks.new_run_id()
    run_date = started.date()
    verdicts = compare_sides(source, target, checks)
    stored = sinks.write_verdicts(verdicts, store, run_id, run_date)
    counters = sinks.check_counters(stored).withColumn("mapping_id", F.lit(mapping_id).cast("bigint"))
    run_row = sinks.write_history(counters, store, run_id, started, trigger_type, workflow_id, parameters)
    return run_id, stored, run_row


def reconcile_ledger_core(spark: SparkSession, source: DataFrame, target: DataFrame,
                          store: str | None = None) -> DataFrame:
    """Counts on every column pair plus sum/min/max of the amount, one
    verdict per (source column, operation), stored as a new run."""
    _, stored, _ = run_and_store(spark, source, target, core_checks(), store)
    return stored.select(*CORE_COLUMNS).orderBy("source_column", "operation")


RECONCILE_LEDGER_CORE_SQL = _core_sql()


# ---------------------------------------------------------------- saved mappings

RUN_COLUMNS = ["run_id", "cm_id", "source_column", "target_column", "operation", "source_value",
               "target_value", "is_match", "difference", "error"]
RUN_SCHEMA = ("run_id bigint, cm_id bigint, source_column string, target_column string, "
              "operation string, source_value string, target_value string, is_match boolean, "
              "difference string, error string")


def resolve_param_py(params: dict[str, str], column: str, operation: str) -> str | None:
    """The parameter a contains/pattern rule uses in a run (see
    :func:`parity.operators.rules.resolve_param`, the same rule as a column
    expression)."""
    from parity.functions.text import DEFAULT_PATTERN, DEFAULT_SUBSTRING
    found = params.get(f"{column}:{operation}", params.get(f"__all__:{operation}"))
    if operation == "pattern_match":
        return found if found is not None and found.strip() else DEFAULT_PATTERN
    if operation == "contains_check":
        return DEFAULT_SUBSTRING if found is None else found
    return None


def _mapping_row(mappings: DataFrame, mapping_id: int):
    rows = mappings.where(F.col("mapping_id") == F.lit(mapping_id)).limit(1).collect()
    if not rows:
        raise ValueError(f"mapping {mapping_id} not found")
    return rows[0]


def mapping_filters(mappings: DataFrame, mapping_id: int, run_start: str | None = None,
                    run_end: str | None = None):
    """The resolved (source, target) filters of one mapping for a run."""
    from parity.functions.dates import DateFilter, resolve_filter_columns
    m = mappings.where(F.col("mapping_id") == F.lit(mapping_id))
    rs, re_ = F.lit(run_start).cast("string"), F.lit(run_end).cast("string")
    row = m.select(resolve_filter_columns("source", rs, re_).alias("s"),
                   resolve_filter_columns("target", rs, re_).alias("t")).first()
    out = []
    for f in (row["s"], row["t"]):
        out.append(DateFilter(kind=f["filter_type"], column=f["filter_column"], op_start=f["op_start"],
                              value_start=f["value_start"], op_end=f["op_end"],
                              value_end=f["value_end"]))
    return out[0], out[1]


def _rule_checks(rules: list, params: dict[str, str]) -> list[PairCheck]:
    return [PairCheck(r["source_column"], r["target_column"], r["operation"], r["cm_id"],
                      resolve_param_py(params, r["source_column"], r["operation"]), r["rule_id"])
            for r in rules]


def run_mapping(spark: SparkSession, base_dir: str, mappings: DataFrame, rules: DataFrame,
                mapping_id: int, params: dict[str, str] | None = None,
                selected_columns: str | None = None, workflow_id: int | None = None,
                trigger_type: str = "manual", store: str | None = None) -> DataFrame:
    """Run one saved mapping end to end: resolve each side's date filter,
    evaluate every active rule (one per column pair and operation) on both
    filtered tables, store the verdicts and the run row."""
    from parity.operators.rules import active_rules
    from parity.sources.tables import read_table
    params = dict(params or {})
    m = _mapping_row(mappings, mapping_id)
    s_filter, t_filter = mapping_filters(mappings, mapping_id, params.get("date_start"),
                                         params.get("date_end"))
    s_filter.validate()
    t_filter.validate()
    chosen = active_rules(rules.where(F.col("mapping_id") == F.lit(mapping_id)))
    if selected_columns is not None:
        items = [x.strip().lower() for x in selected_columns.split(",") if x.strip()]
        if items:
            chosen = chosen.where(F.lower(F.trim(F.col("source_column"))).isin(items))
    rule_rows = chosen.orderBy("cm_id", "operation").collect()
    source = read_table(spark, base_dir, m["source_table"])
    target = read_table(spark, base_dir, m["target_table"])
    s_cond, t_cond = s_filter.condition(dict(source.dtypes)), t_filter.condition(dict(target.dtypes))
    if s_cond is not None:
        source = source.where(s_cond)
    if t_cond is not None:
        target = target.where(t_cond)
    _, stored, _ = run_and_store(spark, source, target, _rule_checks(rule_rows, params), store,
                                 mapping_id=mapping_id, workflow_id=workflow_id,
                                 trigger_type=trigger_type, parameters=params)
    return stored.select(*RUN_COLUMNS)


def quick_validate(spark: SparkSession, source: DataFrame, target: DataFrame,
                   params: dict[str, str] | None = None, selected_ops: list[str] | None = None,
                   store: str | None = None) -> DataFrame:
    """Pair every source column with the target column of the same name
    (ignoring case), attach every operation applicable to the source column's
    type (optionally only ``selected_ops``), run them and store the verdicts."""
    from parity.functions.types import APPLICABLE_OPS, type_category_py
    params = params or {}
    by_lower = {f.name.lower(): f.name for f in target.schema.fields}
    checks = []
    for cm, f in enumerate(source.schema.fields, start=1):
        t = by_lower.get(f.name.lower())
        if t is None:
            continue
        for op in APPLICABLE_OPS[type_category_py(f.dataType.simpleString(), f.name)]:
            if selected_ops and op not in selected_ops:
                continue
            checks.append(PairCheck(f.name, t, op, cm, resolve_param_py(params, f.name, op)))
    _, stored, _ = run_and_store(spark, source, target, checks, store, parameters=params)
    return stored.select(*RUN_COLUMNS)
