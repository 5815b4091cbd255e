"""Reports over stored verdicts and the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.functions.text import title_words

# Report labels of operations; any other operation is shown with its words
# capitalised (case_insensitive_check -> Case Insensitive Check).
OPERATION_LABELS = {
    "count": "Count",
    "row_count": "Row Count Match",
    "distinct_count": "Distinct Count",
    "null_check": "Null Check",
    "data_type_check": "Data Type Check",
    "duplicate_check": "Duplicate Check",
    "min": "Minimum",
    "max": "Maximum",
    "sum": "Sum",
    "avg": "Average",
    "length_sum_check": "Length Sum Check",
    "sum_length": "Sum Length",
    "regex_check": "Regex Check",
    "unique_check": "Unique Check",
    "range_check": "Range Check",
    "min_date": "Min Date",
    "max_date": "Max Date",
}


def operation_label(op: Column) -> Column:
    expr = None
    for k, v in OPERATION_LABELS.items():
        expr = F.when(op == k, F.lit(v)) if expr is None else expr.when(op == k, F.lit(v))
    return expr.otherwise(title_words(op))


def _pair_names(rules: DataFrame) -> DataFrame:
    """Source column of each column pair (smallest rule_id), one row per cm_id."""
    return rules.groupBy(F.col("cm_id").alias("_cm")).agg(
        F.min_by("source_column", "rule_id").alias("column_name"))


def report_validation(results: DataFrame, runs: DataFrame, mappings: DataFrame,
                      rules: DataFrame, run_id: int) -> DataFrame:
    """The validation report of one run: upper-cased source table, column,
    labelled values (null shown as 0), MATCH/MISMATCH and difference,
    numbered by (cm_id, operation, result_id)."""
    r = results.where(F.col("run_id") == F.lit(run_id))
    run = runs.where(F.col("run_id") == F.lit(run_id)).select(F.col("run_id").alias("_r"), "mapping_id")
    m = mappings.select(F.col("mapping_id").alias("_m"), F.upper("source_table").alias("table_name"))
    j = (r.join(run, r["run_id"] == run["_r"], "left")
         .join(m, F.col("mapping_id") == F.col("_m"), "left")
         .join(_pair_names(rules), F.col("cm_id") == F.col("_cm"), "left"))
    label = operation_label(F.col("operation"))
    w = Window.orderBy("cm_id", "operation", "result_id")  # one run's verdicts: a bounded set
    return j.select(
        F.row_number().over(w).cast("int").alias("line"), "result_id", "table_name", "column_name",
        F.concat(label, F.lit("_src = "), F.coalesce("source_value", F.lit("0"))).alias("source_label"),
        F.concat(label, F.lit("_target = "), F.coalesce("target_value", F.lit("0"))).alias("target_label"),
        F.when(F.col("is_match"), F.lit("MATCH")).otherwise(F.lit("MISMATCH")).alias("result"),
        "difference")


def _title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(replace({x}, '_', ' ')), ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')")


REPORT_NOTIFICATION_SQL = f"""
WITH r AS (SELECT * FROM check_results WHERE run_id = (SELECT MAX(run_id) FROM check_results)),
n AS (SELECT cm_id, arg_min_null(source_column, rule_id) AS column_name FROM col_checks GROUP BY cm_id)
SELECT r.result_id, COALESCE(n.column_name, 'None') || ' - ' || {_title_sql('r.operation')} AS rule_name,
  COALESCE(r.source_value, 'None') AS source_text, COALESCE(r.target_value, 'None') AS target_text,
  CASE WHEN r.is_match THEN 'PASSED' ELSE 'FAILED' END AS status,
  CASE WHEN r.is_match THEN '' ELSE COALESCE(r.difference, '') END AS error_text
FROM r LEFT JOIN n ON n.cm_id = r.cm_id
"""


def _report_validation_sql() -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in OPERATION_LABELS.items())
    label = f"(CASE r.operation {cases} ELSE {_title_sql('r.operation')} END)"
    return f"""
WITH r AS (SELECT * FROM check_results WHERE run_id = (SELECT MAX(run_id) FROM check_results)),
n AS (SELECT cm_id, arg_min_null(source_column, rule_id) AS column_name FROM col_checks GROUP BY cm_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY r.cm_id, r.operation, r.result_id) AS INTEGER) AS line, r.result_id,
  upper(m.source_table) AS table_name, n.column_name,
  {label} || '_src = ' || COALESCE(r.source_value, '0') AS source_label,
  {label} || '_target = ' || COALESCE(r.target_value, '0') AS target_label,
  CASE WHEN r.is_match THEN 'MATCH' ELSE 'MISMATCH' END AS result, r.difference
FROM r LEFT JOIN check_runs cr ON cr.run_id = r.run_id LEFT JOIN recon_mappings m ON m.mapping_id = cr.mapping_id
LEFT JOIN n ON n.cm_id = r.cm_id
"""


REPORT_VALIDATION_SQL = _report_validation_sql()


def report_notification(results: DataFrame, rules: DataFrame, run_id: int) -> DataFrame:
    """Rows of the e-mailed run report: 'column - Operation Words', both
    values ('None' when null), PASSED/FAILED and the difference of failures."""
    r = results.where(F.col("run_id") == F.lit(run_id))
    j = r.join(_pair_names(rules), F.col("cm_id") == F.col("_cm"), "left")
    return j.select(
        "result_id",
        F.concat(F.coalesce("column_name", F.lit("None")), F.lit(" - "),
                 title_words(F.col("operation"))).alias("rule_name"),
        F.coalesce("source_value", F.lit("None")).alias("source_text"),
        F.coalesce("target_value", F.lit("None")).alias("target_text"),
        F.when(F.col("is_match"), F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(F.col("is_match"), F.lit("")).otherwise(F.coalesce("difference", F.lit("")))
        .alias("error_text"))


def notification_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """E-mail report rows straight from a run's verdict rows."""
    return verdicts.select(
        "run_id",
        F.concat(F.col("source_column"), F.lit(" - "), title_words(F.col("operation"))).alias("rule_name"),
        F.coalesce("source_value", F.lit("None")).alias("source_text"),
        F.coalesce("target_value", F.lit("None")).alias("target_text"),
        F.when(F.col("is_match"), F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(F.col("is_match"), F.lit("")).otherwise(F.coalesce("difference", F.lit("")))
        .alias("error_text"))


# Audit action groups and the phrases (lower case) that put an event in them.
AUDIT_GROUPS = [
    ("User Login", ["user login"]),
    ("User Logout", ["user logout"]),
    ("User Created", ["user created", "created user"]),
    ("Data Source Created", ["created connection", "data source created"]),
    ("Mapping Created", ["created mapping", "mapping created"]),
    ("Mapping Deleted", ["deleted mapping", "mapping deleted"]),
    ("Validation Run", ["validation run", "run validation", "started validation",
                        "validation started"]),
    ("Validation Completed", ["validation completed", "completed validation"]),
    ("Validation Failed", ["validation failed"]),
    ("Workflow Created", ["created workflow", "workflow created"]),
    ("Workflow Triggered", ["workflow executed", "workflow triggered", "triggered workflow",
                            "run workflow"]),
    ("Workflow Deleted", ["deleted workflow", "workflow deleted"]),
    ("Report Generated", ["report generated", "generated report"]),
    ("Report Downloaded", ["report downloaded", "downloaded report", "report exported"]),
]
OTHER_GROUP = "Other"


def action_groups(action: Column) -> Column:
    """Array of the groups an action text falls in (ignoring case), or
    ['Other'] when none.  Evaluated per row inside whole-stage codegen; no
    join against the phrase list."""
    low = F.lower(action)
    hits = [F.when(_any_contains(low, phrases), F.lit(name))
            for name, phrases in AUDIT_GROUPS]
    groups = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return F.when(F.size(groups) == 0, F.array(F.lit(OTHER_GROUP))).otherwise(groups)


def _any_contains(low: Column, phrases: list[str]) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | F.coalesce(low.contains(p), F.lit(False))
    return cond


def audit_group_counts(events: DataFrame) -> DataFrame:
    """Events per (action group, level); an event may count in several
    groups, and events in none count as Other."""
    return (events.select(F.explode(action_groups(F.col("action"))).alias("action_group"), "level")
            .groupBy("action_group", "level").agg(F.count(F.lit(1)).alias("events")))


AUDIT_GROUP_COUNTS_SQL = """
WITH g(action_group, phrase) AS (VALUES
  ('User Login','user login'),('User Logout','user logout'),('User Created','user created'),
  ('User Created','created user'),('Data Source Created','created connection'),
  ('Data Source Created','data source created'),('Mapping Created','created mapping'),
  ('Mapping Created','mapping created'),('Mapping Deleted','deleted mapping'),('Mapping Deleted','mapping deleted'),
  ('Validation Run','validation run'),('Validation Run','run validation'),('Validation Run','started validation'),
  ('Validation Run','validation started'),('Validation Completed','validation completed'),
  ('Validation Completed','completed validation'),('Validation Failed','validation failed'),
  ('Workflow Created','created workflow'),('Workflow Created','workflow created'),
  ('Workflow Triggered','workflow executed'),('Workflow Triggered','workflow triggered'),
  ('Workflow Triggered','triggered workflow'),('Workflow Triggered','run workflow'),
  ('Workflow Deleted','deleted workflow'),('Workflow Deleted','workflow deleted'),
  ('Report Generated','report generated'),('Report Generated','generated report'),
  ('Report Downloaded','report downloaded'),('Report Downloaded','downloaded report'),
  ('Report Downloaded','report exported')),
m AS (SELECT DISTINCT e.id, e.level, g.action_group FROM audit_events e JOIN g ON contains(lower(e.action), g.phrase)),
o AS (SELECT e.id, e.level, 'Other' AS action_group FROM audit_events e WHERE e.id NOT IN (SELECT id FROM m))
SELECT action_group, level, COUNT(*) AS events FROM (SELECT * FROM m UNION ALL SELECT * FROM o)
GROUP BY action_group, level
"""


AUDIT_FILTER_SQL = AUDIT_GROUP_COUNTS_SQL.split("SELECT action_group, level, COUNT(*)")[0] + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY e.ts DESC, e.id DESC) AS INTEGER) AS pos, e.id, e.ts, e.user_id, e.action,
  e.level
FROM audit_events e WHERE e.id IN (SELECT id FROM m WHERE action_group = 'Validation Completed')
ORDER BY e.ts DESC, e.id DESC LIMIT 200
"""


def audit_filter(events: DataFrame, group: str, level: str | None = None,
                 limit: int = 200) -> DataFrame:
    """The newest ``limit`` events of one action group (and level), as the
    audit page lists them."""
    e = events.where(F.array_contains(action_groups(F.col("action")), F.lit(group)))
    if level is not None:
        e = e.where(F.col("level") == level)
    top = e.select("id", "ts", "user_id", "action", "level") \
        .orderBy(F.col("ts").desc(), F.col("id").desc()).limit(limit)
    w = Window.orderBy(F.col("ts").desc(), F.col("id").desc())  # over the `limit` rows only
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "id", "ts", "user_id",
                      "action", "level")


# Help entries of the check operations per category: what each computes
# and what a match or a mismatch means.  Written for this library.
OPERATION_HELP = [
    ("string", "null_check", "Null Check", "Counts null values of the column.",
     "Both sides hold the same number of nulls.", "The null counts differ."),
    ("string", "length_sum_check", "Length Sum Check", "Adds up the lengths of all values in characters.",
     "The total lengths are equal.", "The total lengths differ, so some text was padded, cut or changed."),
    ("string", "sum_length", "Sum Length", "Same as the length sum check.",
     "The total lengths are equal.", "The total lengths differ."),
    ("string", "duplicate_check", "Duplicate Check", "Rows minus distinct non-null values.",
     "Both sides repeat values equally often.", "One side has more repeated or null values."),
    ("string", "case_insensitive_check", "Case Insensitive Check",
     "Compares the lower-cased values as multisets via a checksum.",
     "The values agree once case is ignored.", "Some value differs beyond letter case."),
    ("string", "trim_check", "Trim Check", "Looks for values with leading or trailing spaces.",
     "Both sides agree on whether padded values exist.", "Only one side has padded values."),
    ("string", "contains_check", "Contains Check", "Counts rows that lack a required substring.",
     "Every row on both sides contains the substring.", "Some rows lack the substring."),
    ("string", "pattern_match", "Pattern Match", "Counts rows that fail a regular expression.",
     "Every row on both sides matches the pattern.", "Some rows fail the pattern."),
    ("string", "regex_check", "Regex Check",
     "Counts values made only of letters, digits, spaces and _ - . @.",
     "Both sides have as many such values.", "The counts differ."),
    ("string", "count", "Count", "Counts non-null values.", "Equal counts.", "The counts differ."),
    ("string", "row_count", "Row Count Match", "Counts all rows, nulls included.",
     "Both tables have the same number of rows.", "The row counts differ."),
    ("string", "unique_check", "Unique Check", "Counts distinct non-null values.",
     "Equal numbers of distinct values.", "The distinct counts differ."),
    ("string", "distinct_count", "Distinct Count", "Counts distinct non-null values.",
     "Equal numbers of distinct values.", "The distinct counts differ."),
    ("string", "data_type_check", "Data Type Check",
     "Compares declared types after folding dialect synonyms.",
     "Same base type, length, precision and scale.", "The declared types differ."),
    ("string", "hash_validation", "Hash Validation", "Order-free checksum of all values.",
     "The checksums are equal.", "The checksums differ, so some value changed."),
    ("integer", "null_check", "Null Check", "Counts null values.", "Equal null counts.",
     "The null counts differ."),
    ("integer", "min", "Minimum", "Smallest value.", "Equal minimums.", "The minimums differ."),
    ("integer", "max", "Maximum", "Largest value.", "Equal maximums.", "The maximums differ."),
    ("integer", "sum", "Sum", "Total of all values.", "Equal totals.", "The totals differ."),
    ("integer", "avg", "Average", "Mean of the non-null values.", "Equal means.",
     "The means differ."),
    ("integer", "range_check", "Range Check", "Counts values that are zero or more.",
     "Equal counts of non-negative values.", "The counts differ."),
    ("integer", "duplicate_check", "Duplicate Check", "Rows minus distinct non-null values.",
     "Equal duplicate counts.", "The duplicate counts differ."),
    ("integer", "count", "Count", "Counts non-null values.", "Equal counts.", "The counts differ."),
    ("integer", "row_count", "Row Count Match", "Counts all rows.", "Equal row counts.",
     "The row counts differ."),
    ("integer", "unique_check", "Unique Check", "Counts distinct non-null values.",
     "Equal distinct counts.", "The distinct counts differ."),
    ("integer", "distinct_count", "Distinct Count", "Counts distinct non-null values.",
     "Equal distinct counts.", "The distinct counts differ."),
    ("integer", "data_type_check", "Data Type Check", "Compares declared numeric types.",
     "Same type, precision and scale.", "The declared types differ."),
    ("integer", "hash_validation", "Hash Validation", "Order-free checksum of all values.",
     "The checksums are equal.", "The checksums differ."),
    ("date", "min_date", "Min Date", "Earliest date or time.", "Equal earliest values.",
     "The earliest values differ."),
    ("date", "max_date", "Max Date", "Latest date or time.", "Equal latest values.",
     "The latest values differ."),
    ("date", "null_check", "Null Check", "Counts null values.", "Equal null counts.",
     "The null counts differ."),
    ("date", "duplicate_check", "Duplicate Check", "Rows minus distinct non-null values.",
     "Equal duplicate counts.", "The duplicate counts differ."),
    ("date", "count", "Count", "Counts non-null values.", "Equal counts.", "The counts differ."),
    ("date", "row_count", "Row Count Match", "Counts all rows.", "Equal row counts.",
     "The row counts differ."),
    ("date", "unique_check", "Unique Check", "Counts distinct non-null values.",
     "Equal distinct counts.", "The distinct counts differ."),
    ("date", "distinct_count", "Distinct Count", "Counts distinct non-null values.",
     "Equal distinct counts.", "The distinct counts differ."),
    ("date", "hash_validation", "Hash Validation", "Order-free checksum of all values.",
     "The checksums are equal.", "The checksums differ."),
]


def op_catalog_search(spark: SparkSession, rules: DataFrame, term: str = "",
                      category: str = "string") -> DataFrame:
    """Help entries of one category whose operation, label, logic, match or
    mismatch text contains the term ignoring case, with how many active
    rules use each operation."""
    help_df = spark.createDataFrame(
        OPERATION_HELP, "category string, operation string, label string, logic string, "
                        "on_match string, on_mismatch string")
    t = term.strip().lower()
    hit = F.lit(False)
    for c in ["label", "operation", "logic", "on_match", "on_mismatch"]:
        hit = hit | F.lower(F.col(c)).contains(t)
    usage = rules.where(F.col("is_active")).groupBy(F.col("operation").alias("_op")) \
        .agg(F.count(F.lit(1)).alias("active_rules"))
    h = help_df.where((F.col("category") == category.lower()) & hit)
    return (h.join(usage, h["operation"] == usage["_op"], "left")
            .select("category", "operation", "label", "logic", "on_match", "on_mismatch",
                    F.coalesce("active_rules", F.lit(0)).alias("active_rules")))

