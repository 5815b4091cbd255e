"""Jobs without an SQL statement of their result, checked against direct
computations on the same tables."""

from pyspark.sql import functions as F

from parity import jobs
from parity.sources import browse, jdbc
from parity.sources.tables import read_table


def test_batch_profile_agrees_with_profiles(spark, sf01):
    bp = {(r["column_name"], r["operation"]): r["value"] for r in jobs.batch_profile(spark, sf01).collect()}
    pc = {r["column_name"]: r for r in jobs.profile_counts(spark, sf01).collect()
          if r["table_name"] == "ledger_src"}
    for col, r in pc.items():
        assert bp[(col, "row_count")] == str(r["row_count"])
        assert bp[(col, "null_check")] == str(r["null_count"])
        assert bp[(col, "distinct_count")] == str(r["distinct_count"])
        assert bp[(col, "duplicate_check")] == str(r["duplicate_count"])
    cs = {r["column_name"]: r["checksum"] for r in jobs.column_checksum(spark, sf01).collect()
          if r["table_name"] == "ledger_src"}
    assert bp[("memo", "hash_validation")] == cs["memo"]
    ci = {r["column_name"]: r["ci_checksum"] for r in jobs.ci_checksum(spark, sf01).collect()
          if r["table_name"] == "ledger_src"}
    assert bp[("status", "case_insensitive_check")] == ci["status"]


def test_jdbc_urls_and_default_ports(spark):
    # made-up connections for the test
    rows = [(1, "pg", "postgresql", "db.example.test", None, "sales"),
            (2, "my", "mysql", "my.example.test", 3307, "crm"),
            (3, "ora", "oracle", "ora.example.test", None, "ORCL"),
            (4, "db2", "db2", "d2.example.test", None, "BANK"),
            (5, "trino", "lakehouse", "lh.example.test", None, "hive"),
            (6, "files", "csv", None, None, None)]
    links = spark.createDataFrame(rows, "conn_id bigint, name string, connection_type string, host string, "
                                        "port int, database_name string") \
        .withColumn("driver", F.lit(None).cast("string")).withColumn("is_active", F.lit(True))
    got = {r["conn_id"]: (r["url"], r["driver"]) for r in jdbc.jdbc_scan_plans(links).collect()}
    assert got[1] == ("jdbc:postgresql://db.example.test:5432/sales", "org.postgresql.Driver")
    assert got[2][0] == "jdbc:mysql://my.example.test:3307/crm"
    assert got[3][0] == "jdbc:oracle:thin:@//ora.example.test:1521/ORCL"
    assert got[4][0] == "jdbc:db2://d2.example.test:50000/BANK"
    assert got[5][0] == "jdbc:trino://lh.example.test:443/hive"
    assert 6 not in got


def test_source_health_reports_unreadable(spark, sf01):
    got = {r["table_name"]: r for r in browse.source_health(spark, sf01, ["ledger_src", "nope"]).collect()}
    assert got["ledger_src"]["readable"] and got["ledger_src"]["has_rows"]
    assert got["ledger_src"]["n_columns"] == 11
    assert not got["nope"]["readable"] and got["nope"]["n_columns"] is None


def test_scheduled_run_keeps_selected_columns(spark, sf01):
    out = jobs.scheduled_workflow_run(spark, sf01)
    if out.count() == 0:
        return
    plan = jobs.workflow_rule_plan(spark, sf01)
    flows = read_table(spark, sf01, "flow_defs")
    mappings = read_table(spark, sf01, "recon_mappings")
    ids = jobs._ledger_mapping_ids(mappings).select("mapping_id")
    wid = flows.where("is_active").join(ids, "mapping_id").agg(F.min("workflow_id")).first()[0]
    planned = {(r["cm_id"], r["operation"]) for r in plan.where(F.col("workflow_id") == wid).collect()}
    ran = {(r["cm_id"], r["operation"]) for r in out.collect()}
    assert ran == planned


def test_op_catalog_search_filters_text(spark, sf01):
    got = jobs.op_catalog_search(spark, sf01).collect()
    assert got and all("count" in " ".join([r["label"], r["operation"], r["logic"], r["on_match"],
                                            r["on_mismatch"]]).lower() for r in got)
    assert {r["category"] for r in got} == {"string"}


def test_run_duration_stats_brute_force(spark, sf01):
    import pyarrow.parquet as pq
    import os
    rows = pq.read_table(os.path.join(sf01, "check_runs.parquet")).to_pylist()
    by_m = {}
    for r in rows:
        if r["status"] == "completed" and r["started_at"] and r["completed_at"]:
            by_m.setdefault(r["mapping_id"], []).append((r["completed_at"] - r["started_at"]).total_seconds())
    got = {r["mapping_id"]: r for r in jobs.run_duration_stats(spark, sf01).collect()}
    assert set(got) == set(by_m)
    for m, xs in by_m.items():
        xs = sorted(xs)
        g = got[m]
        assert g["completed_runs"] == len(xs) and abs(g["max_seconds"] - xs[-1]) < 1e-6
        assert abs(g["mean_seconds"] - sum(xs) / len(xs)) < 1e-6
        for q, col in ((0.5, "median_seconds"), (0.9, "p90_seconds")):
            assert g[col] in xs
            below = sum(1 for x in xs if x < g[col])
            assert below <= q * len(xs) <= below + xs.count(g[col]) + 1
