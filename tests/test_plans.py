"""Plan shape: profiles scan each side once per aggregate group, use no
Python UDFs, and date filters reach the parquet scan."""

from parity import jobs
from parity.operators import filters
from parity.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, sf01):
    for name in ["profile_counts", "text_profile", "column_checksum", "keyed_row_diff",
                 "row_ci_keyed", "account_balance_recon", "audit_group_counts"]:
        plan = _plan(getattr(jobs, name)(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_text_profile_reads_one_scan_per_table(spark, sf01):
    plan = _plan(jobs.text_profile(spark, sf01))
    assert plan.count("FileScan parquet") == 2


def test_grouped_reconciliations_shuffle_once(spark, sf01):
    import re
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ["account_balance_recon", "daily_count_recon", "key_reconciliation", "row_ci_multiset"]:
            df = getattr(jobs, name)(spark, sf01)
            plan = df._jdf.queryExecution().executedPlan().toString()
            shuffles = len(re.findall(r"Exchange hashpartitioning", plan))
            assert shuffles == 1 and "Join" not in plan, (name, plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_plain_checks_scan_each_side_once(spark, sf01):
    from parity.plans.engine import PairCheck, compare_sides
    from parity.sources.tables import ledgers
    s, t = ledgers(spark, sf01)
    checks = [PairCheck(a, b, op) for a, b in [("amount", "amount"), ("status", "status"),
                                               ("txn_date", "txn_date")]
              for op in ["count", "null_check", "row_count", "min", "max"]]
    plan = _plan(compare_sides(s, t, checks))
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
