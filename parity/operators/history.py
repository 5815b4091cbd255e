"""Queries over run history and stored verdicts: outcome labels, search,
per-mapping history, dashboard counters, recomputed counters and verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.functions.dates import clean_date_param
from parity.functions.verdict import recompute_verdict
from parity.operators.ordering import rank_within_groups, with_row_index
from parity.session import ensure_checkpoint_dir

PAGE_SIZE = 100


def pass_rate(passed: Column, total: Column) -> Column:
    """100 * passed / total rounded to one decimal, halves away from zero,
    computed in exact decimals; 0 when total is 0."""
    exact = passed.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)) \
        .otherwise(F.round(exact, 1).cast("double"))


def run_status(runs: DataFrame) -> DataFrame:
    """Overall outcome label, pass rate and grade band of each run from its
    recorded status and counters."""
    rate = pass_rate(F.col("passed_checks"), F.col("total_checks"))
    overall = (F.when(F.col("status") == "failed", F.lit("Failed"))
               .when(F.col("failed_checks") == 0, F.lit("Success"))
               .when(F.col("passed_checks") > 0, F.lit("Partially Successful"))
               .otherwise(F.lit("Failed")))
    return runs.select("run_id", overall.alias("overall"), rate.alias("pass_rate")) \
        .withColumn("grade", F.when(F.col("pass_rate") >= 90, F.lit("pass"))
                    .when(F.col("pass_rate") >= 70, F.lit("neutral")).otherwise(F.lit("fail")))


RUN_STATUS_SQL = """
SELECT run_id,
  CASE WHEN status = 'failed' THEN 'Failed' WHEN failed_checks = 0 THEN 'Success'
       WHEN passed_checks > 0 THEN 'Partially Successful' ELSE 'Failed' END AS overall,
  CASE WHEN total_checks = 0 THEN 0.0
       ELSE CAST(round(CAST(passed_checks AS DECIMAL(20,0)) * 100 / total_checks, 1) AS DOUBLE) END AS pass_rate,
  CASE WHEN (CASE WHEN total_checks = 0 THEN 0.0 ELSE round(CAST(passed_checks AS DECIMAL(20,0)) * 100 / total_checks, 1) END) >= 90 THEN 'pass'
       WHEN (CASE WHEN total_checks = 0 THEN 0.0 ELSE round(CAST(passed_checks AS DECIMAL(20,0)) * 100 / total_checks, 1) END) >= 70 THEN 'neutral'
       ELSE 'fail' END AS grade
FROM check_runs
"""


def run_search(runs: DataFrame, mappings: DataFrame, term: str | None = None,
               status: str | None = None, trigger_type: str | None = None,
               day: str | None = None) -> DataFrame:
    """Runs matching every given filter, ranked newest first (created_at,
    then run_id), numbered oldest = 1 and paged by 100.  The ranking is a
    distributed index, not a single-partition window."""
    m = mappings.select(F.col("mapping_id").alias("_mid"), F.col("name").alias("mapping_name"))
    r = runs.join(m, runs["mapping_id"] == m["_mid"], "left").drop("_mid")
    if term is not None:
        r = r.where(F.coalesce(F.lower("mapping_name").contains(term.lower()), F.lit(False)))
    if status is not None:
        r = r.where(F.col("status") == status)
    if trigger_type is not None:
        r = r.where(F.col("trigger_type") == trigger_type)
    if day is not None:
        r = r.where(F.to_date("created_at") == F.lit(day).cast("date"))
    r = r.select("run_id", "mapping_name", "status", "created_at")
    ranked = with_row_index(r, [F.col("created_at").desc(), F.col("run_id").desc()], "rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_matches")).withColumn("_one", F.lit(1))
    return (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("run_id", "mapping_name", "status", "created_at", "rank",
                    (F.col("_matches") - F.col("rank") + 1).alias("number"),
                    F.ceil(F.col("rank") / PAGE_SIZE).cast("int").alias("page")))


RUN_SEARCH_SQL = """
WITH r AS (SELECT r.run_id, m.name AS mapping_name, r.status, r.created_at FROM check_runs r
           LEFT JOIN recon_mappings m ON m.mapping_id = r.mapping_id
           WHERE COALESCE(contains(lower(m.name), 'sync'), FALSE) AND r.status = 'completed'),
k AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC, run_id DESC) AS rank, COUNT(*) OVER () AS n FROM r)
SELECT run_id, mapping_name, status, created_at, rank, n - rank + 1 AS number,
  CAST(ceil(rank / 100.0) AS INTEGER) AS page FROM k
"""

VERDICT_RECOMPUTE_SQL = r"""
WITH v AS (SELECT result_id, operation, source_value AS s, target_value AS t, is_match AS m0, difference AS d0,
             TRY_CAST(trim(source_value) AS DECIMAL(38,10)) AS sn, TRY_CAST(trim(target_value) AS DECIMAL(38,10)) AS tn
           FROM check_results),
w AS (SELECT *,
  CASE WHEN s = 'ERROR' OR t = 'ERROR' THEN FALSE
       WHEN s IS NULL AND t IS NULL THEN TRUE
       WHEN s IS NULL OR t IS NULL THEN FALSE
       WHEN sn IS NOT NULL AND tn IS NOT NULL THEN
         CASE WHEN operation IN ('count','row_count','distinct_count','duplicate_check','null_check','unique_check')
                THEN sn = tn
              WHEN sn = floor(sn) AND tn = floor(tn) AND sn <> tn THEN FALSE
              ELSE abs(sn - tn) <= greatest(abs(sn), abs(tn)) * 0.000000001 END
       ELSE trim(s) = trim(t) END AS m FROM v),
x AS (SELECT *,
  CASE WHEN s = 'ERROR' OR t = 'ERROR' THEN 'N/A'
       WHEN s IS NULL AND t IS NULL THEN '0'
       WHEN s IS NULL OR t IS NULL THEN 'N/A'
       WHEN m THEN '0'
       WHEN sn IS NOT NULL AND tn IS NOT NULL THEN
         CASE WHEN sn - tn = floor(sn - tn) THEN CAST(CAST(sn - tn AS DECIMAL(38,0)) AS VARCHAR)
              ELSE CAST(CAST(round(sn - tn, 2) AS DECIMAL(38,2)) AS VARCHAR) END
       ELSE '1' END AS d FROM w)
SELECT result_id, m AS is_match, d AS difference, COALESCE(m = m0 AND d = d0, FALSE) AS agrees FROM x
"""


def mapping_search(mappings: DataFrame, links: DataFrame, term: str = "") -> DataFrame:
    """Active mappings whose name, description, table names or connection
    names contain the trimmed term ignoring case (empty term: all)."""
    t = term.strip().lower()
    sl = links.select(F.col("conn_id").alias("_s"), F.col("name").alias("source_connection"))
    tl = links.select(F.col("conn_id").alias("_t"), F.col("name").alias("target_connection"))
    m = (mappings.where(F.col("is_active"))
         .join(sl, F.col("source_conn_id") == F.col("_s"), "left")
         .join(tl, F.col("target_conn_id") == F.col("_t"), "left"))
    fields = ["name", "description", "source_table", "target_table", "source_connection",
              "target_connection"]
    hit = F.lit(False)
    for f in fields:
        hit = hit | F.coalesce(F.lower(F.col(f)).contains(t), F.lit(False))
    return m.where(hit).select("mapping_id", "name", "source_connection", "target_connection")


MAPPING_SEARCH_SQL = """
SELECT m.mapping_id, m.name, s.name AS source_connection, t.name AS target_connection
FROM recon_mappings m LEFT JOIN data_links s ON s.conn_id = m.source_conn_id
LEFT JOIN data_links t ON t.conn_id = m.target_conn_id
WHERE m.is_active AND (
  COALESCE(contains(lower(m.name), 'sync'), FALSE) OR COALESCE(contains(lower(m.description), 'sync'), FALSE)
  OR COALESCE(contains(lower(m.source_table), 'sync'), FALSE) OR COALESCE(contains(lower(m.target_table), 'sync'), FALSE)
  OR COALESCE(contains(lower(s.name), 'sync'), FALSE) OR COALESCE(contains(lower(t.name), 'sync'), FALSE))
"""


def mapping_runs(runs: DataFrame) -> DataFrame:
    """Each mapping's runs numbered from 1 for the newest; a mapping with a
    huge history is split over many tasks (see rank_within_groups)."""
    r = runs.select("mapping_id", "run_id", "status", "created_at")
    return rank_within_groups(r, ["mapping_id"], [F.col("created_at").desc(),
                                                  F.col("run_id").desc()], "seq") \
        .select("mapping_id", "run_id", "seq", "status", "created_at")


MAPPING_RUNS_SQL = """
SELECT mapping_id, run_id,
  ROW_NUMBER() OVER (PARTITION BY mapping_id ORDER BY created_at DESC, run_id DESC) AS seq, status, created_at
FROM check_runs
"""


def kpi_counts(links: DataFrame, mappings: DataFrame, workflows: DataFrame,
               runs: DataFrame) -> DataFrame:
    """Dashboard counters in one aggregate over the four tables tagged and
    unioned (one job, no joins)."""
    parts = [
        links.select(F.lit("c").alias("t"), F.col("is_active").alias("flag")),
        mappings.select(F.lit("m").alias("t"), F.col("is_active").alias("flag")),
        workflows.select(F.lit("w").alias("t"), F.col("is_active").alias("flag")),
        runs.select(F.lit("r").alias("t"), (F.col("status") == "completed").alias("flag")),
        runs.select(F.lit("f").alias("t"), (F.col("status") == "failed").alias("flag")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    on = lambda tag: F.count_if((F.col("t") == tag) & F.coalesce(F.col("flag"), F.lit(False)))
    return u.agg(on("c").alias("active_connections"), on("m").alias("active_mappings"),
                 on("w").alias("active_workflows"), on("r").alias("completed_runs"),
                 on("f").alias("failed_runs"))


KPI_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM data_links WHERE is_active) AS active_connections,
  (SELECT COUNT(*) FROM recon_mappings WHERE is_active) AS active_mappings,
  (SELECT COUNT(*) FROM flow_defs WHERE is_active) AS active_workflows,
  (SELECT COUNT(*) FROM check_runs WHERE status = 'completed') AS completed_runs,
  (SELECT COUNT(*) FROM check_runs WHERE status = 'failed') AS failed_runs
"""


def latest_runs(runs: DataFrame, mappings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs (top-n per partition, then merged) with their
    mapping names."""
    top = runs.select("run_id", "mapping_id", "status", "trigger_type", "created_at") \
        .orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(n)
    m = mappings.select(F.col("mapping_id").alias("_m"), F.col("name").alias("mapping_name"))
    j = top.join(m, top["mapping_id"] == m["_m"], "left")
    w = Window.orderBy(F.col("created_at").desc(), F.col("run_id").desc())  # over the n rows only
    return j.select(F.row_number().over(w).cast("int").alias("pos"), "run_id", "mapping_name",
                    "status", "trigger_type", "created_at")


LATEST_RUNS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY r.created_at DESC, r.run_id DESC) AS INTEGER) AS pos, r.run_id,
  m.name AS mapping_name, r.status, r.trigger_type, r.created_at
FROM (SELECT * FROM check_runs ORDER BY created_at DESC, run_id DESC LIMIT 10) r
LEFT JOIN recon_mappings m ON m.mapping_id = r.mapping_id
"""


def mapping_health(runs: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per mapping: run counts by status, latest run and its status, mean
    recorded pass rate over runs with checks.  Partially aggregated, so a
    mapping with most of the history is no hot task."""
    rate = F.when(F.col("total_checks") > 0,
                  F.col("passed_checks").cast("double") * 100.0 / F.col("total_checks"))
    g = runs.groupBy(F.col("mapping_id").alias("_m")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "completed").alias("n_completed"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.max("created_at").alias("last_run_at"),
        F.max_by("status", F.struct("created_at", "run_id")).alias("last_status"),
        F.avg(rate).alias("avg_pass_rate"))
    j = mappings.select("mapping_id", "name").join(g, F.col("mapping_id") == F.col("_m"), "left")
    return j.select("mapping_id", "name",
                    F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
                    F.coalesce("n_completed", F.lit(0)).alias("n_completed"),
                    F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
                    "last_run_at", "last_status", "avg_pass_rate")


MAPPING_HEALTH_SQL = """
SELECT m.mapping_id, m.name, COALESCE(g.n_runs, 0) AS n_runs, COALESCE(g.n_completed, 0) AS n_completed,
  COALESCE(g.n_failed, 0) AS n_failed, g.last_run_at, g.last_status, g.avg_pass_rate
FROM recon_mappings m LEFT JOIN (
  SELECT mapping_id, COUNT(*) AS n_runs, COUNT(*) FILTER (WHERE status = 'completed') AS n_completed,
    COUNT(*) FILTER (WHERE status = 'failed') AS n_failed, MAX(created_at) AS last_run_at,
    arg_max_null(status, (created_at, run_id)) AS last_status,
    AVG(CASE WHEN total_checks > 0 THEN passed_checks * 100.0 / total_checks END) AS avg_pass_rate
  FROM check_runs GROUP BY mapping_id) g ON g.mapping_id = m.mapping_id
"""


def latest_verdicts(results: DataFrame) -> DataFrame:
    """Stored verdicts with retries removed: per (run, column pair,
    operation) the row with the highest result_id."""
    cols = [c for c in results.columns if c not in ("run_id", "cm_id", "operation")]
    g = results.groupBy("run_id", "cm_id", "operation").agg(
        F.max_by(F.struct(*cols), F.col("result_id")).alias("r"))
    return g.select("run_id", "cm_id", "operation", *[F.col(f"r.{c}").alias(c) for c in cols])


def merged_run_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """The whole run-history table with counters replaced from the latest
    stored verdicts (runs without verdicts unchanged) and a pass_rate column;
    every other column is kept as it is."""
    merged = run_totals_upsert(runs, results).select(
        F.col("run_id").alias("_r"), F.col("total_checks").alias("_t"),
        F.col("passed_checks").alias("_p"), F.col("failed_checks").alias("_f"),
        F.col("pass_rate").alias("_rate"))
    j = runs.join(merged, runs["run_id"] == merged["_r"], "left")
    cols = [F.col("_t").alias(c) if c == "total_checks" else F.col("_p").alias(c) if c == "passed_checks"
            else F.col("_f").alias(c) if c == "failed_checks" else F.col(c)
            for c in runs.columns if c != "pass_rate"]
    return j.select(*cols, F.col("_rate").alias("pass_rate"))


def run_totals_upsert(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Run history with counters recomputed from the latest stored verdicts;
    runs without verdicts keep their stored counters.  Recomputing from the
    verdicts makes applying the merge twice a no-op."""
    v = latest_verdicts(results.select("result_id", "run_id", "cm_id", "operation", "is_match"))
    c = v.groupBy(F.col("run_id").alias("_r")).agg(
        F.count(F.lit(1)).cast("int").alias("_t"),
        F.count_if(F.col("is_match")).cast("int").alias("_p"))
    j = runs.join(c, runs["run_id"] == c["_r"], "left")
    total = F.coalesce(F.col("_t"), F.col("total_checks")).cast("int")
    passed = F.coalesce(F.col("_p"), F.col("passed_checks")).cast("int")
    failed = F.when(F.col("_t").isNotNull(), F.col("_t") - F.col("_p")) \
        .otherwise(F.col("failed_checks")).cast("int")
    return j.select("run_id", "status", total.alias("total_checks"), passed.alias("passed_checks"),
                    failed.alias("failed_checks"), pass_rate(passed, total).alias("pass_rate"))


RUN_TOTALS_UPSERT_SQL = """
WITH v AS (SELECT run_id, cm_id, operation, arg_max_null(is_match, result_id) AS is_match
           FROM check_results GROUP BY run_id, cm_id, operation),
c AS (SELECT run_id, COUNT(*) AS t, COUNT(*) FILTER (WHERE is_match) AS p FROM v GROUP BY run_id),
j AS (SELECT r.run_id, r.status, CAST(COALESCE(c.t, r.total_checks) AS INTEGER) AS total_checks,
        CAST(COALESCE(c.p, r.passed_checks) AS INTEGER) AS passed_checks,
        CAST(CASE WHEN c.t IS NOT NULL THEN c.t - c.p ELSE r.failed_checks END AS INTEGER) AS failed_checks
      FROM check_runs r LEFT JOIN c ON c.run_id = r.run_id)
SELECT *, CASE WHEN total_checks = 0 THEN 0.0
  ELSE CAST(round(CAST(passed_checks AS DECIMAL(20,0)) * 100 / total_checks, 1) AS DOUBLE) END AS pass_rate FROM j
"""


def results_sink_rows(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Verdict rows to store: retries removed, with the run's calendar date."""
    v = latest_verdicts(results.select("result_id", "run_id", "cm_id", "operation", "source_value",
                                       "target_value", "is_match", "difference"))
    r = runs.select(F.col("run_id").alias("_r"), F.to_date("created_at").alias("run_date"))
    j = v.join(r, v["run_id"] == r["_r"], "left")
    return j.select("result_id", "run_id", "run_date", "cm_id", "operation", "source_value",
                    "target_value", "is_match", "difference")


RESULTS_SINK_SQL = """
WITH v AS (SELECT run_id, cm_id, operation, MAX(result_id) AS result_id FROM check_results
           GROUP BY run_id, cm_id, operation)
SELECT c.result_id, c.run_id, CAST(r.created_at AS DATE) AS run_date, c.cm_id, c.operation, c.source_value,
  c.target_value, c.is_match, c.difference
FROM v JOIN check_results c ON c.result_id = v.result_id LEFT JOIN check_runs r ON r.run_id = c.run_id
"""


def verdict_recompute(results: DataFrame) -> DataFrame:
    """Match flag and difference recomputed from each stored pair of values,
    and whether they agree with what was stored."""
    v = recompute_verdict(F.col("operation"), F.col("source_value"), F.col("target_value"))
    return results.select(
        "result_id", v.is_match.alias("is_match"), v.difference.alias("difference"),
        (F.coalesce(v.is_match == F.col("is_match"), F.lit(False))
         & F.coalesce(v.difference == F.col("difference"), F.lit(False))).alias("agrees"))


def param_date_cleaning(runs: DataFrame) -> DataFrame:
    """Every date parameter of every run (filter columns and the date_start /
    date_end entries of its parameters) with its cleaned form."""
    entries = F.array(
        F.struct(F.lit("date_filter_start").alias("name"), F.col("date_filter_start").alias("raw_value")),
        F.struct(F.lit("date_filter_end").alias("name"), F.col("date_filter_end").alias("raw_value")),
        F.struct(F.lit("date_start").alias("name"),
                 F.try_element_at("parameters", F.lit("date_start")).alias("raw_value")),
        F.struct(F.lit("date_end").alias("name"),
                 F.try_element_at("parameters", F.lit("date_end")).alias("raw_value")),
    )
    return (runs.select("run_id", F.inline(entries))
            .where(F.col("raw_value").isNotNull())
            .select("run_id", "name", "raw_value", clean_date_param(F.col("raw_value")).alias("clean_value")))


PARAM_DATE_CLEANING_SQL = """
WITH v AS (
  SELECT run_id, 'date_filter_start' AS name, date_filter_start AS raw_value FROM check_runs
  UNION ALL SELECT run_id, 'date_filter_end', date_filter_end FROM check_runs
  UNION ALL SELECT run_id, 'date_start', parameters['date_start'] FROM check_runs
  UNION ALL SELECT run_id, 'date_end', parameters['date_end'] FROM check_runs)
SELECT run_id, name, raw_value,
  CASE WHEN length(raw_value) >= 10 AND raw_value[5] = '-' AND raw_value[8] = '-'
       THEN regexp_replace(replace(raw_value, 'T', ' '), ' 00:00$', '')
       ELSE raw_value END AS clean_value
FROM v WHERE raw_value IS NOT NULL
"""


def run_duration_stats(runs: DataFrame, mappings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per mapping, how long its completed runs took (completed_at -
    started_at, seconds): count, mean, median and 90th percentile, maximum.
    Percentiles come from a mergeable sketch (``percentile_approx``) whose
    size is bounded by ``accuracy``, so a mapping holding most runs never has
    its durations gathered in one task."""
    secs = (F.unix_micros(F.col("completed_at").cast("timestamp"))
            - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(1_000_000.0)
    done = runs.where((F.col("status") == "completed") & F.col("started_at").isNotNull()
                      & F.col("completed_at").isNotNull()).select("mapping_id", secs.alias("s"))
    g = done.groupBy(F.col("mapping_id").alias("_m")).agg(
        F.count(F.lit(1)).alias("completed_runs"),
        F.avg("s").alias("mean_seconds"),
        F.percentile_approx("s", [0.5, 0.9], accuracy).alias("q"),
        F.max("s").alias("max_seconds"))
    m = mappings.select("mapping_id", "name")
    return m.join(g, m["mapping_id"] == g["_m"]).select(
        "mapping_id", "name", "completed_runs", "mean_seconds",
        F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p90_seconds"), "max_seconds")


def verdict_changes(results: DataFrame, runs: DataFrame, long_history: int = 100_000) -> DataFrame:
    """Verdicts that differ from the one before of the same check (column pair
    and operation), in the order of their runs: 'broke' or 'recovered'.

    Verdicts are shuffled once, by check: one task drops the retries of a check
    and reads its history in order.  Checks with more than ``long_history``
    stored verdicts would be too much for one task.  Theirs are numbered and
    joined with the number before, so that each is shared out between tasks."""
    ensure_checkpoint_dir(results.sparkSession)
    check, order = ["cm_id", "operation"], [F.col("run_at"), F.col("run_id")]
    known = results.select("result_id", "run_id", *check, "is_match", "source_value", "target_value").dropna(subset=check)
    dates = runs.select("run_id", F.col("created_at").alias("run_at"))
    # At most one check for every ``long_history`` verdicts, so small enough to broadcast.
    long = known.groupBy(*check).count().where(F.col("count") > long_history).select(*check).checkpoint()

    history = Window.partitionBy(*check).orderBy(*order)
    usual = latest_verdicts(known.join(F.broadcast(long), check, "left_anti").repartition(*check)).join(dates, "run_id").withColumns(
        {"previous_run_id": F.lag("run_id").over(history), "was_match": F.lag("is_match").over(history)})

    numbered = rank_within_groups(latest_verdicts(known.join(F.broadcast(long), check, "left_semi")).join(dates, "run_id"), check, order)
    before = numbered.select(*check, (F.col("seq") + 1).alias("seq"), F.col("run_id").alias("previous_run_id"), F.col("is_match").alias("was_match"))
    return (usual.unionByName(numbered.join(before, [*check, "seq"]).drop("seq")).where("is_match != was_match")
            .select(*check, "run_id", "previous_run_id", "run_at",
                    F.when(F.col("is_match"), "recovered").otherwise("broke").alias("change"), "source_value", "target_value"))


VERDICT_CHANGES_SQL = """
WITH v AS (SELECT * FROM check_results QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id, cm_id, operation ORDER BY result_id DESC) = 1),
o AS (SELECT v.*, r.created_at AS run_at, LAG(is_match) OVER w AS was, LAG(v.run_id) OVER w AS previous_run_id
      FROM v JOIN check_runs r ON r.run_id = v.run_id WINDOW w AS (PARTITION BY cm_id, operation ORDER BY r.created_at, v.run_id))
SELECT cm_id, operation, run_id, previous_run_id, run_at, CASE WHEN is_match THEN 'recovered' ELSE 'broke' END AS change,
  source_value, target_value
FROM o WHERE is_match <> was
"""
