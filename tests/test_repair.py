"""The repaired copy of the warehouse, the load stream and other statements."""

import os

from parity import jobs
from parity.operators.preflight import named_table
from parity.sources.tables import read_table


def test_flag_runs_resume(spark, sf01, scratch):
    store = os.path.join(scratch, "flags")
    first = {tuple(r) for r in jobs.flag_workflow_runs(spark, sf01, store).collect()}
    again = [tuple(r) for r in jobs.flag_workflow_runs(spark, sf01, store).collect()]
    assert first and len(again) == len(first) and set(again) == first


def test_sql_values_are_never_sql(spark, sf01):
    count = "SELECT 1 AS k, COUNT(*) AS n FROM {} WHERE status = :status"
    got = jobs.sql_pair_recon(spark, sf01, source_sql=count.format("ledger_src"), target_sql=count.format("ledger_tgt"),
                              params={"status": "x' OR '1' = '1"}, keys=("k",)).collect()
    assert [(r.source_n, r.target_n, r.is_match) for r in got] == [(0, 0, True)]


def test_tables_by_one_two_and_three_part_names(spark, sf01):
    files = read_table(spark, sf01, "data_links").limit(0)
    spark.range(3).write.mode("overwrite").option("path", f"{spark.conf.get('spark.checkpoint.dir')}/named").saveAsTable("named_rows")
    for name in ("`named_rows`", "`default`.`named_rows`", "`spark_catalog`.`default`.`named_rows`"):
        assert named_table(spark, name, files).count() == 3
    for name in ("`absent`", "`absent`.`named_rows`", "`absent`.`default`.`named_rows`"):
        assert named_table(spark, name, files).count() == 0
