"""DuckDB SQL that states the expected result of queries with an exact SQL
form, keyed by job name.  Each statement lives beside its operator; tests
run it on the same tables and compare."""

from __future__ import annotations

from parity.operators import (
    filters, history, loads, preflight, profile, reports, rowcheck, sql_recon,
)
from parity.plans import runs
from parity.sources import browse, files, jdbc

# The ETL date trigger jobs look at: the latest date with a ready flag of a
# workflow trigger name.
_LATEST_READY = ("(SELECT MAX(etl_date) FROM hwm_flags WHERE hwm_flag = 'Y' AND trigger_name IN "
                 "(SELECT trigger_name FROM flow_defs WHERE trigger_name IS NOT NULL))")


def _on_latest_date(sql: str) -> str:
    return (sql.replace("DATE '{d}'", _LATEST_READY)
            .replace("'{d} '", f"CAST({_LATEST_READY} AS VARCHAR) || ' '"))


ORACLE_SQL = {
    "date_filter_resolution": filters.DATE_FILTER_RESOLUTION_SQL,
    "mapping_filtered_counts": filters.MAPPING_FILTERED_COUNTS_SQL,
    "folder_file_listing": files.FOLDER_FILE_LISTING_SQL,
    "param_date_cleaning": history.PARAM_DATE_CLEANING_SQL,
    "profile_counts": profile.PROFILE_COUNTS_SQL,
    "numeric_aggregates": profile.NUMERIC_AGGREGATES_SQL,
    "date_extremes": profile.DATE_EXTREMES_SQL,
    "contains_fail": profile.CONTAINS_FAIL_SQL,
    "text_profile": profile.TEXT_PROFILE_SQL,
    "column_checksum": profile.COLUMN_CHECKSUM_SQL,
    "ci_checksum": profile.CI_CHECKSUM_SQL,
    "pattern_fail": profile.PATTERN_FAIL_SQL,
    "precision_scale": profile.PRECISION_SCALE_SQL,
    "audit_group_counts": reports.AUDIT_GROUP_COUNTS_SQL,
    "date_filter_specific": filters.DATE_FILTER_SPECIFIC_SQL,
    "date_filter_range": filters.DATE_FILTER_RANGE_SQL,
    "run_totals_upsert": history.RUN_TOTALS_UPSERT_SQL,
    "results_sink": history.RESULTS_SINK_SQL,
    "run_status": history.RUN_STATUS_SQL,
    "mapping_search": history.MAPPING_SEARCH_SQL,
    "mapping_runs": history.MAPPING_RUNS_SQL,
    "kpi_counts": history.KPI_COUNTS_SQL,
    "latest_runs": history.LATEST_RUNS_SQL,
    "mapping_health": history.MAPPING_HEALTH_SQL,
    "row_ci_keyed": rowcheck.ROW_CI_KEYED_SQL,
    "row_ci_multiset": rowcheck.ROW_CI_MULTISET_SQL,
    "row_contains": rowcheck.ROW_CONTAINS_SQL,
    "row_pattern": rowcheck.ROW_PATTERN_SQL,
    "row_precheck": rowcheck.ROW_PRECHECK_SQL,
    "reconcile_ledger_core": runs.RECONCILE_LEDGER_CORE_SQL,
    "source_preview": browse.SOURCE_PREVIEW_SQL,
    "keyed_row_diff": rowcheck.KEYED_ROW_DIFF_SQL,
    "amount_drift": rowcheck.AMOUNT_DRIFT_SQL,
    "late_load_batches": loads.LATE_LOAD_BATCHES_SQL,
    "drift_explained": rowcheck.DRIFT_EXPLAINED_SQL,
    "jdbc_source_scan": jdbc.JDBC_SCAN_PLANS_SQL,
    "run_search": history.RUN_SEARCH_SQL,
    "verdict_recompute": history.VERDICT_RECOMPUTE_SQL,
    "report_notification": reports.REPORT_NOTIFICATION_SQL,
    "report_validation": reports.REPORT_VALIDATION_SQL,
    "audit_filter": reports.AUDIT_FILTER_SQL,
    "row_first_failures": rowcheck.ROW_FIRST_FAILURES_SQL,
    "row_ordered_compare": rowcheck.ROW_ORDERED_COMPARE_SQL,
    "column_values": rowcheck.COLUMN_VALUES_SQL,
    "key_reconciliation": rowcheck.KEY_RECONCILIATION_SQL,
    "account_balance_recon": rowcheck.ACCOUNT_BALANCE_RECON_SQL,
    "daily_count_recon": rowcheck.DAILY_COUNT_RECON_SQL,
    "mapping_preflight": preflight.MAPPING_PREFLIGHT_SQL,
    "sql_pair_recon": sql_recon.SQL_PAIR_RECON_SQL,
    "verdict_changes": history.VERDICT_CHANGES_SQL,
}
