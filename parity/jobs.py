"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(``<base_dir>/<table>.parquet``), reads what it needs and returns a
DataFrame.  Jobs that store results (runs, sinks, ingest, the trigger
stream) write below the shared work folder named by ``spark.checkpoint.dir``
and return what they stored, read back.  Parameters of parameterised
operators have the defaults documented on each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import (
    alignment, catalog, column_match, filters, history, hotspots, id_free_match, impact, landed_recon, load_profile, loads, preflight, profile, range_diff, repair, reports, rowcheck,
    rules as rule_ops, sql_recon, triggers,
)
from parity.plans import batches, runs, sinks
from parity.session import fresh_work_path
from parity.sources import browse, files, jdbc
from parity.sources.tables import ledgers, read_table
from parity.streaming import flags as flag_stream
from parity.streaming import loads as load_stream
from parity.streaming import outcomes

LEDGER_SOURCE = "ledger_src"
LEDGER_TARGET = "ledger_tgt"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _both(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    s, t = ledgers(spark, base_dir)
    return {LEDGER_SOURCE: s, LEDGER_TARGET: t}


# ---------------------------------------------------------------- catalog & mapping

def list_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogs and schemas each connection exposes, with table counts."""
    return catalog.list_schemas(_t(spark, base_dir, "column_catalog"), _t(spark, base_dir, "data_links"))


def list_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables and views per connection and schema, without repeats."""
    return catalog.list_tables(_t(spark, base_dir, "column_catalog"))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column with its first listing's attributes."""
    return catalog.describe_columns(_t(spark, base_dir, "column_catalog"))


def type_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check category (INTEGER, DATE, BOOLEAN, VARCHAR) of every listed column."""
    return catalog.type_categories(_t(spark, base_dir, "column_catalog"))


def applicable_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operations applicable to every listed column."""
    return catalog.applicable_ops(_t(spark, base_dir, "column_catalog"))


def auto_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-name column pairs of every mapping with all applicable operations."""
    return catalog.auto_map(_t(spark, base_dir, "recon_mappings"), _t(spark, base_dir, "column_catalog"))


def type_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule types filled from the introspected schema where missing."""
    return catalog.type_backfill(_t(spark, base_dir, "col_checks"), _t(spark, base_dir, "recon_mappings"),
                                 _t(spark, base_dir, "column_catalog"))


def pair_columns_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual pairing: by name ignoring case, else by position."""
    return catalog.pair_columns_positional(_t(spark, base_dir, "recon_mappings"),
                                           _t(spark, base_dir, "column_catalog"))


def data_type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared source vs target type of every column pair."""
    return catalog.data_type_check(_t(spark, base_dir, "col_checks"))


def active_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules a run executes, one per column pair and operation."""
    return rule_ops.active_rules(_t(spark, base_dir, "col_checks"))


def rules_needing_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active contains/pattern rules of active mappings and their parameter keys."""
    return rule_ops.rules_needing_params(_t(spark, base_dir, "col_checks"),
                                         _t(spark, base_dir, "recon_mappings"))


def rule_param_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameter each contains/pattern rule uses in each run of its mapping."""
    return rule_ops.rule_param_lookup(_t(spark, base_dir, "check_runs"), _t(spark, base_dir, "col_checks"))


def workflow_rule_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules every active workflow's run evaluates after its column selection."""
    return rule_ops.workflow_rule_plan(_t(spark, base_dir, "flow_defs"),
                                       _t(spark, base_dir, "recon_mappings"),
                                       _t(spark, base_dir, "col_checks"))


def rule_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rules that cannot execute, and why."""
    s, t = ledgers(spark, base_dir)
    return rule_ops.rule_validity(_t(spark, base_dir, "col_checks"), _t(spark, base_dir, "recon_mappings"),
                                  s.schema, t.schema)


# ---------------------------------------------------------------- profiles

def profile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null, distinct and duplicate counts of every ledger column."""
    return profile.profile_counts(_both(spark, base_dir))


def numeric_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, average, extremes and non-negative count of amount and fx_rate."""
    return profile.numeric_aggregates(_both(spark, base_dir))


def date_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest values of the ledger date columns."""
    return profile.date_extremes(_both(spark, base_dir))


def text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length sums, padding, pattern and letter counts of ledger text columns."""
    return profile.text_profile(_both(spark, base_dir))


def column_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-free checksum of every ledger column except fx_rate."""
    return profile.column_checksum(_both(spark, base_dir))


def ci_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-insensitive checksum and smallest lower-cased value of text columns."""
    return profile.ci_checksum(_both(spark, base_dir))


def contains_fail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each text column lacking the substring (default: a space)."""
    return profile.contains_fail(_both(spark, base_dir))


def pattern_fail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each text column failing the pattern (default pattern)."""
    return profile.pattern_fail(_both(spark, base_dir))


def precision_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest total digits and decimals used by the amount on each side."""
    return profile.precision_scale(_both(spark, base_dir))


def approx_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog distinct-value estimates of every ledger column."""
    return profile.approx_distinct_profile(_both(spark, base_dir))


def batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """All applicable checks of every ledger_src column in one pass, long form."""
    return profile.batch_profile(LEDGER_SOURCE, _t(spark, base_dir, LEDGER_SOURCE))


# ---------------------------------------------------------------- filters

def date_filter_specific(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and totals passing txn_date op 2025-01-01 for every operator."""
    return filters.date_filter_specific(_t(spark, base_dir, LEDGER_SOURCE))


def date_filter_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and total with 2024-03-01 <= posted_at <= 2024-06-30."""
    return filters.date_filter_range(_t(spark, base_dir, LEDGER_SOURCE))


def date_filter_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter that applies to each side of every run."""
    return filters.date_filter_resolution(_t(spark, base_dir, "check_runs"),
                                          _t(spark, base_dir, "recon_mappings"))


def mapping_filtered_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows each active ledger mapping's own filter keeps, per side."""
    s, t = ledgers(spark, base_dir)
    return filters.mapping_filtered_counts(_t(spark, base_dir, "recon_mappings"), s, t)


# ---------------------------------------------------------------- triggers

def latest_ready_date(flags: DataFrame, workflows: DataFrame) -> str:
    """The latest ETL date on which some workflow trigger name has a ready
    flag: the day a trigger check looks at."""
    names = workflows.where(F.col("trigger_name").isNotNull()).select("trigger_name").distinct()
    d = (flags.where(F.col("hwm_flag") == triggers.READY).join(names, "trigger_name", "left_semi")
         .agg(F.max("etl_date")).first()[0])
    return str(d) if d is not None else "1970-01-01"


def trigger_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready flags per workflow trigger name on the latest ready ETL date."""
    flags, flows = _t(spark, base_dir, "hwm_flags"), _t(spark, base_dir, "flow_defs")
    return triggers.trigger_ready(flows, flags, latest_ready_date(flags, flows))


def trigger_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ready flag row per trigger name on the latest ETL date."""
    flags, flows = _t(spark, base_dir, "hwm_flags"), _t(spark, base_dir, "flow_defs")
    return triggers.trigger_row(flows, flags, latest_ready_date(flags, flows))


def trigger_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triggered or timed-out flag workflows on the latest ETL date."""
    flags, flows = _t(spark, base_dir, "hwm_flags"), _t(spark, base_dir, "flow_defs")
    return triggers.trigger_status(flows, flags, latest_ready_date(flags, flows))


def _start_flagged_runs(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Process the flags that arrived since the last call with this store and
    run the workflows they ask for; returns the workflows."""
    flows, mappings = _t(spark, base_dir, "flow_defs"), _t(spark, base_dir, "recon_mappings")
    waiting = batches.flag_workflows(flows, mappings)
    starter = batches.workflow_starter(waiting, mappings, _t(spark, base_dir, "col_checks"), *ledgers(spark, base_dir), store)
    flag_stream.start_flag_trigger(spark, base_dir, store, f"{store}/_checkpoint", workflows=waiting,
                                   glob="hwm_flags.parquet", on_fire=starter).awaitTermination()
    return waiting


def flag_stream_trigger(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Read the flag table as a stream, start the workflows bound to each fired
    trigger name and return the fired (trigger_name, etl_date) pairs.  Given
    the ``store`` of an earlier call, it goes on where that one stopped."""
    store = store or fresh_work_path(spark, "flag-trigger")
    _start_flagged_runs(spark, base_dir, store)
    return flag_stream.fired_pairs(spark, store)


def flag_workflow_runs(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Run every flag-triggered workflow once per ready ETL date and return
    the runs with their check totals.  ``store`` as in flag_stream_trigger."""
    store = store or fresh_work_path(spark, "flag-trigger")
    return batches.workflow_runs(spark, store, _start_flagged_runs(spark, base_dir, store))


def load_stream_recon(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Reconcile the warehouse loads with the source as a stream; totals per
    load batch.  Given an earlier ``store``, only new load files are read."""
    store = store or fresh_work_path(spark, "load-recon")
    source = _t(spark, base_dir, LEDGER_SOURCE)
    load_stream.start_load_recon(spark, base_dir, source, store, glob="ledger_tgt.parquet").awaitTermination()
    return load_stream.load_totals(spark, store)


# ---------------------------------------------------------------- runs & sinks

def reconcile_ledger_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and amount aggregates of every ledger column pair, stored as a run."""
    s, t = ledgers(spark, base_dir)
    return runs.reconcile_ledger_core(spark, s, t)


def _ledger_mapping_ids(mappings: DataFrame) -> DataFrame:
    return mappings.where(F.col("is_active") & (F.col("source_table") == LEDGER_SOURCE)
                          & (F.col("target_table") == LEDGER_TARGET))


def reconcile_mapping(spark: SparkSession, base_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Run a saved ledger mapping (default: the first active one) with the
    parameters and dates of its latest recorded run."""
    mappings = _t(spark, base_dir, "recon_mappings")
    if mapping_id is None:
        mapping_id = _ledger_mapping_ids(mappings).agg(F.min("mapping_id")).first()[0]
    if mapping_id is None:
        return spark.createDataFrame([], runs.RUN_SCHEMA)
    last = (_t(spark, base_dir, "check_runs").where(F.col("mapping_id") == F.lit(mapping_id))
            .orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(1).collect())
    params = dict(last[0]["parameters"] or {}) if last else {}
    if last and last[0]["date_filter_start"] is not None:
        params.setdefault("date_start", last[0]["date_filter_start"])
    if last and last[0]["date_filter_end"] is not None:
        params.setdefault("date_end", last[0]["date_filter_end"])
    return runs.run_mapping(spark, base_dir, mappings, _t(spark, base_dir, "col_checks"), mapping_id,
                            params)


def quick_validate_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auto-pair all ledger columns by name, run every applicable check, store."""
    s, t = ledgers(spark, base_dir)
    return runs.quick_validate(spark, s, t)


def scheduled_workflow_run(spark: SparkSession, base_dir: str,
                           workflow_id: int | None = None) -> DataFrame:
    """Run a workflow (default: the first active one on a ledger mapping):
    its mapping restricted to the selected columns; stores verdicts, the run
    row and the notification rows of the e-mailed report.  No such workflow:
    no run, no rows."""
    mappings = _t(spark, base_dir, "recon_mappings")
    flows = _t(spark, base_dir, "flow_defs").where(F.col("is_active"))
    if workflow_id is None:
        ids = _ledger_mapping_ids(mappings).select("mapping_id")
        workflow_id = flows.join(ids, "mapping_id").agg(F.min("workflow_id")).first()[0]
    wf = flows.where(F.col("workflow_id") == F.lit(workflow_id)).first() if workflow_id else None
    if wf is None:
        return spark.createDataFrame([], runs.RUN_SCHEMA)
    rules = _t(spark, base_dir, "col_checks")
    verdicts = runs.run_mapping(spark, base_dir, mappings, rules, wf["mapping_id"],
                                selected_columns=wf["selected_columns"], workflow_id=workflow_id,
                                trigger_type="scheduled")
    store = sinks.default_store(spark)
    (reports.notification_from_verdicts(verdicts)
     .withColumn("recipient", F.lit(wf["recipient_email"]))
     .write.mode("append").parquet(f"{store}/outbox"))
    return verdicts


def nightly_ledger_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the aggregate rules of all active ledger mappings in one batch and
    store verdicts and run history."""
    return batches.nightly_run(_t(spark, base_dir, "recon_mappings"), _t(spark, base_dir, "col_checks"),
                               *ledgers(spark, base_dir), sinks.default_store(spark))


def row_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the text rules of every ledger mapping's newest run row by row;
    the stored verdicts also hold the first failing values."""
    verdicts = batches.text_rule_run(_t(spark, base_dir, "check_runs"), _t(spark, base_dir, "recon_mappings"),
                                     _t(spark, base_dir, "col_checks"), *ledgers(spark, base_dir), sinks.default_store(spark))
    return verdicts.select("rule_id", "run_id", "operation", "status", "source_fail", "target_fail", "first_source_fail",
                           "first_target_fail")


def target_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each transaction needs to bring the warehouse copy in line with the
    source.  Writes the repaired copy to ``out_dir`` (default: a new folder)."""
    s, t = ledgers(spark, base_dir)
    work = fresh_work_path(spark, "target-repair")
    repair.compare_keys(s, t).write.parquet(f"{work}/compared")
    compared = spark.read.parquet(f"{work}/compared")
    repair.repaired_copy(s, t, compared).write.parquet(out_dir or f"{work}/{LEDGER_TARGET}.parquet")
    return repair.repair_actions(compared)


def sql_pair_recon(spark: SparkSession, base_dir: str, **statements) -> DataFrame:
    """Compare one SQL statement per side; by default rows and total amount
    per currency over a year.  Other statements and values: see
    parity.operators.sql_recon."""
    return sql_recon.sql_pair_recon(_both(spark, base_dir), **statements)


def mapping_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full names of both tables of every active mapping, and what keeps them
    from being read."""
    return preflight.mapping_preflight(_t(spark, base_dir, "recon_mappings"), _t(spark, base_dir, "data_links"),
                                       _t(spark, base_dir, "column_catalog"), _both(spark, base_dir))


def mapping_schema_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that one table of a mapping lacks or whose types disagree."""
    return catalog.mapping_schema_diff(_t(spark, base_dir, "recon_mappings"), _t(spark, base_dir, "column_catalog"))


def verdict_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The runs in which a check broke or recovered."""
    return history.verdict_changes(_t(spark, base_dir, "check_results"), _t(spark, base_dir, "check_runs"))


def results_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored verdicts, retries removed, appended to a results table
    partitioned by run date (see sinks.replace_run for storing one run
    again); returns the current rows of the table."""
    rows = history.results_sink_rows(_t(spark, base_dir, "check_results"),
                                     _t(spark, base_dir, "check_runs"))
    path = fresh_work_path(spark, "results-sink")
    sinks.write_results_by_date(rows, path)
    return sinks.read_results(spark, path).select(
        "result_id", "run_id", "run_date", "cm_id", "operation", "source_value", "target_value",
        "is_match", "difference")


def run_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the run history into a history table, merge counters recomputed
    from the stored verdicts into it by run_id (twice: the merge is
    idempotent), and return the merged counters."""
    path = fresh_work_path(spark, "run-history")
    recorded = _t(spark, base_dir, "check_runs")
    rate = history.pass_rate(F.col("passed_checks"), F.col("total_checks"))
    sinks.write_version(recorded.withColumn("pass_rate", rate), path)
    results = _t(spark, base_dir, "check_results")
    sinks.upsert_run_totals(spark, path, results)
    sinks.upsert_run_totals(spark, path, results)
    return sinks.read_latest(spark, path).select("run_id", "status", "total_checks", "passed_checks",
                                           "failed_checks", "pass_rate")


# ---------------------------------------------------------------- history & reports

def run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome label, pass rate and grade of every run."""
    return history.run_status(_t(spark, base_dir, "check_runs"))


def verdict_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored verdicts recomputed from their values, with agreement."""
    return history.verdict_recompute(_t(spark, base_dir, "check_results"))


def param_date_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date parameters of every run with their cleaned form."""
    return history.param_date_cleaning(_t(spark, base_dir, "check_runs"))


def run_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed runs of mappings whose name contains 'sync', newest first."""
    return history.run_search(_t(spark, base_dir, "check_runs"), _t(spark, base_dir, "recon_mappings"),
                              term="sync", status="completed")


def mapping_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active mappings matching 'sync' in any searchable text."""
    return history.mapping_search(_t(spark, base_dir, "recon_mappings"),
                                  _t(spark, base_dir, "data_links"), "sync")


def mapping_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mapping's runs numbered newest first."""
    return history.mapping_runs(_t(spark, base_dir, "check_runs"))


def kpi_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counters."""
    return history.kpi_counts(_t(spark, base_dir, "data_links"), _t(spark, base_dir, "recon_mappings"),
                              _t(spark, base_dir, "flow_defs"), _t(spark, base_dir, "check_runs"))


def latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest runs with mapping names."""
    return history.latest_runs(_t(spark, base_dir, "check_runs"), _t(spark, base_dir, "recon_mappings"))


def mapping_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-history summary of every mapping."""
    return history.mapping_health(_t(spark, base_dir, "check_runs"), _t(spark, base_dir, "recon_mappings"))


def run_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mapping, count, mean, median, 90th percentile and maximum duration
    of its completed runs, in seconds."""
    return history.run_duration_stats(_t(spark, base_dir, "check_runs"),
                                      _t(spark, base_dir, "recon_mappings"))


def late_load_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per warehouse load batch, rows loaded more than a day after posting."""
    return loads.late_load_batches(_t(spark, base_dir, "ledger_tgt"))


def _latest_result_run(results: DataFrame) -> int:
    return results.agg(F.max("run_id")).first()[0]


def report_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report of the newest run with stored verdicts."""
    results = _t(spark, base_dir, "check_results")
    return reports.report_validation(results, _t(spark, base_dir, "check_runs"),
                                     _t(spark, base_dir, "recon_mappings"),
                                     _t(spark, base_dir, "col_checks"), _latest_result_run(results))


def report_notification(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail report rows of the newest run with stored verdicts."""
    results = _t(spark, base_dir, "check_results")
    return reports.report_notification(results, _t(spark, base_dir, "col_checks"),
                                       _latest_result_run(results))


def audit_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit events per action group and level."""
    return reports.audit_group_counts(_t(spark, base_dir, "audit_events"))


def audit_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 200 'Validation Completed' audit events."""
    return reports.audit_filter(_t(spark, base_dir, "audit_events"), "Validation Completed")


def op_catalog_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Help entries of string checks mentioning 'count', with rule usage."""
    return reports.op_catalog_search(spark, _t(spark, base_dir, "col_checks"), "count", "string")


# ---------------------------------------------------------------- row level

def row_ci_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose status differs ignoring case, or on one side only."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_ci_keyed(s, t)


def row_ci_multiset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased status values whose counts differ."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_ci_multiset(s, t)


def row_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status rows failing the letters-and-spaces pattern, per side."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_pattern(s, t)


def row_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memo rows lacking a space, per side."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_contains(s, t)


def row_first_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten transactions whose amount differs, with row numbers."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_first_failures(s, t)


def row_ordered_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position-by-position status comparison in transaction order."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_ordered_compare(s, t)


def row_precheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text pairs whose case-insensitive checksums prove them equal."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.row_precheck(s, t)


def column_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiset of March 2024 amounts."""
    return rowcheck.column_values(_t(spark, base_dir, LEDGER_SOURCE))


def keyed_row_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every differing (transaction, column) against the latest target row."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.keyed_row_diff(s, t)


def key_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids missing, extra or repeated."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.key_reconciliation(s, t)


def account_balance_recon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose counts or totals differ."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.account_balance_recon(s, t)


def daily_count_recon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day counts and totals on both sides."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.daily_count_recon(s, t)


def drift_explained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text pair, keyed differences and how many cleaning explains."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.drift_explained(s, t)


def amount_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed amount differences by size band (cents drift vs real changes)."""
    s, t = ledgers(spark, base_dir)
    return rowcheck.amount_drift(s, t)


# ---------------------------------------------------------------- sources

def folder_file_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable files of each file connection, ranked, default marked."""
    return files.folder_file_listing(_t(spark, base_dir, "data_links"), _t(spark, base_dir, "landed_files"))


def landed_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every landed file (under its own name, as a typed table, or in
    quarantine) and return each file's detected shape."""
    out = fresh_work_path(spark, "landed")
    paths = files.ingest_landed_files(_t(spark, base_dir, "landed_files"), out)
    return spark.read.parquet(paths["shapes"])


def landed_file_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled, empty and distinct values and totals of every landed column."""
    return files.landed_file_checks(_t(spark, base_dir, "landed_files"))


def landed_ledger_recon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file and ledger column, the records compared and those that
    the source ledger lacks or holds with another value."""
    return landed_recon.landed_ledger_recon(_t(spark, base_dir, "landed_files"), _t(spark, base_dir, LEDGER_SOURCE),
                                            fresh_work_path(spark, "landed-recon"))


def match_without_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, ledger rows that find a counterpart of equal amount within
    two days, whatever their ids."""
    return id_free_match.match_without_ids(*ledgers(spark, base_dir), fresh_work_path(spark, "id-free-match"))


def failure_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per failing mapping, the tables fed from its target."""
    return impact.failure_impact(_t(spark, base_dir, "recon_mappings"), _t(spark, base_dir, "check_runs"))


def trigger_outcomes(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Follow the flag table as a stream and tell for every flag-triggered
    workflow and awaited date whether it was triggered in time.  ``store`` as
    in flag_stream_trigger."""
    store = store or fresh_work_path(spark, "trigger-outcomes")
    flows = _t(spark, base_dir, "flow_defs")
    outcomes.start_outcome_stream(spark, base_dir, store, f"{store}/_checkpoint", flows, glob="hwm_flags.parquet").awaitTermination()
    return outcomes.trigger_outcomes(spark, store, flows)


def mismatch_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads, accounts, currencies, statuses and branches, alone or in pairs,
    with at least twice the usual share of wrong warehouse rows."""
    return hotspots.mismatch_hotspots(*ledgers(spark, base_dir))


def ledger_page(spark: SparkSession, base_dir: str, page: int = 100) -> DataFrame:
    """A page far down the source ledger, by posting time, read from a sorted
    copy without touching the pages before it."""
    path = fresh_work_path(spark, "paged-ledger")
    browse.write_paged_copy(_t(spark, base_dir, LEDGER_SOURCE), ["posted_at", "txn_id"], path)
    return browse.read_page(spark, path, page)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every column of the warehouse ledger stood after each load, from
    stored summaries of the single loads."""
    path = fresh_work_path(spark, "load-summaries")
    load_profile.add_new_loads(_t(spark, base_dir, LEDGER_TARGET), path)
    return load_profile.profile_history(load_profile.read_summaries(spark, path))


def load_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts and rates of each warehouse load outside the range that earlier
    loads make usual."""
    path = fresh_work_path(spark, "load-summaries")
    target = _t(spark, base_dir, LEDGER_TARGET)
    load_profile.add_new_loads(target, path)
    return load_profile.load_range_check(target, load_profile.read_summaries(spark, path), ["amount", "fx_rate"])


def located_row_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed difference of the ledgers, read only where checksums differ."""
    return range_diff.located_row_diff(*ledgers(spark, base_dir))


def aligned_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the two ordered ledgers that stay without an equal partner, so
    that a missing row counts once; stores them with their positions."""
    return alignment.aligned_compare(*ledgers(spark, base_dir), fresh_work_path(spark, "unaligned"))


def match_columns_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledgers' columns paired by the values they hold."""
    return column_match.match_columns_by_value(*ledgers(spark, base_dir))


def jdbc_source_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL, driver and parallel-read options of every database connection."""
    return jdbc.jdbc_scan_plans(_t(spark, base_dir, "data_links"))


def source_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page (100 rows) of ledger_src by txn_id."""
    return browse.source_preview(_t(spark, base_dir, LEDGER_SOURCE), ["txn_id"], 0, 100)


def source_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readability, emptiness and width of the two ledger tables."""
    return browse.source_health(spark, base_dir, [LEDGER_SOURCE, LEDGER_TARGET])
