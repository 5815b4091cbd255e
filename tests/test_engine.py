"""The check engine on small hand-built tables (including the classic
five-row and three-row fixtures), and the self-comparison property: a table
compared with itself passes every applicable check."""

import datetime as dt

from pyspark.sql import functions as F
from parity.operators.checks import Check, applicable_checks, side_values
from parity.plans.engine import PairCheck, compare_sides
from parity.plans.runs import quick_validate


def _values(df, checks):
    return {(r["check_key"], r["operation"]): (r["value"], r["error"])
            for r in side_values(df, checks).collect()}


def test_single_side_aggregates(spark):
    df = spark.createDataFrame([(" hello", 10), ("world", 20), ("apple", 30), ("banana", 40),
                                ("12345", 50)], "str_col string, int_col int")
    v = _values(df, [Check("s", "str_col", op) for op in
                     ["trim_check", "contains_check", "regex_check", "distinct_count",
                      "unique_check", "duplicate_check", "null_check", "length_sum_check"]]
                + [Check("i", "int_col", op) for op in ["count", "sum", "avg", "min", "max",
                                                         "range_check"]])
    assert v[("s", "trim_check")][0] == "Found"
    assert v[("s", "contains_check")][0] == "4"      # four values lack a space
    assert v[("s", "regex_check")][0] == "5"
    assert v[("s", "distinct_count")][0] == "5"
    assert v[("s", "unique_check")][0] == "5"
    assert v[("s", "duplicate_check")][0] == "0"
    assert v[("s", "null_check")][0] == "0"
    assert v[("s", "length_sum_check")][0] == str(len(" hello") + 5 + 5 + 6 + 5)
    assert v[("i", "count")][0] == "5"
    assert v[("i", "sum")][0] == "150"
    assert float(v[("i", "avg")][0]) == 30.0
    assert (v[("i", "min")][0], v[("i", "max")][0]) == ("10", "50")
    assert v[("i", "range_check")][0] == "5"


def test_invalid_checks_become_error_rows(spark):
    df = spark.createDataFrame([("a", [1])], "s string, arr array<int>")
    v = _values(df, [Check("1", "nope", "count"), Check("2", "s", "frobnicate"),
                     Check("3", "s", "sum"), Check("4", "arr", "max"), Check("5", "arr", "count")])
    for k in "1234":
        value, err = [x for kk, x in v.items() if kk[0] == k][0]
        assert value == "ERROR" and err
    assert v[("5", "count")] == ("1", None)


def test_row_level_pair_fixture(spark):
    src = spark.createDataFrame([("Active ",), ("inactive",), ("pending",)], "col string")
    tgt = spark.createDataFrame([("active",), ("inactive",), ("pending",)], "col string")
    checks = [PairCheck("col", "col", "case_insensitive_check", 1),
              PairCheck("col", "col", "trim_check", 2),
              PairCheck("col", "col", "contains_check", 3, "pen"),
              PairCheck("col", "col", "pattern_match", 4, r"^[a-zA-Z\s]+$"),
              PairCheck("col", "col", "pattern_match", 5, r"^[a-z]+$"),
              PairCheck("col", "col", "sum_length", 6)]
    got = {r["cm_id"]: r for r in compare_sides(src, tgt, checks).collect()}
    assert got[1]["is_match"] is False
    assert (got[2]["source_value"], got[2]["target_value"], got[2]["is_match"]) == \
        ("Found", "Not Found", False)
    assert got[3]["is_match"] is False and got[3]["source_value"] == "2"
    assert got[4]["is_match"] is True
    assert got[5]["is_match"] is False and got[5]["source_value"] == "1"
    assert (got[6]["source_value"], got[6]["target_value"]) == ("22", "21")


def test_self_comparison_passes_everything(spark, sf01, scratch):
    from parity.sources.tables import read_table
    src = read_table(spark, sf01, "ledger_src")
    out = quick_validate(spark, src, src, store=scratch)
    bad = out.where(~F.col("is_match") & ~F.col("operation").isin("pattern_match", "contains_check"))
    assert bad.count() == 0
    assert out.count() == len(applicable_checks(src))


def test_one_perturbed_row_fails_only_its_checks(spark):
    rows = [(i, f"name{i}", float(i)) for i in range(1, 50)]
    src = spark.createDataFrame(rows, "id bigint, name string, x double")
    tgt = spark.createDataFrame([(i, n.upper() if i == 7 else n, x) for i, n, x in rows],
                                "id bigint, name string, x double")
    checks = [PairCheck(c, c, op, i) for i, (c, op) in enumerate([
        ("id", "sum"), ("id", "count"), ("name", "length_sum_check"), ("name", "hash_validation"),
        ("name", "case_insensitive_check"), ("x", "avg"), ("name", "distinct_count")])]
    got = {r["operation"] + ":" + r["source_column"]: r["is_match"]
           for r in compare_sides(src, tgt, checks).collect()}
    assert got.pop("hash_validation:name") is False
    assert all(got.values()), got


def test_approx_distinct_within_five_percent(spark, sf01):
    from parity import jobs
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"]
             for r in jobs.profile_counts(spark, sf01).collect()}
    for r in jobs.approx_distinct_profile(spark, sf01).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e, (r, e)


def test_retired_and_digit_operations(spark):
    from decimal import Decimal
    src = spark.createDataFrame([("Apple", Decimal("112946.26"), 1.5), ("_x", Decimal("0.05"), 0.001),
                                 (None, None, 1e7)], "s string, d decimal(12,2), f double")
    v = _values(src, [Check("a", "s", "starts_with_check"), Check("b", "s", "ends_with_check"),
                      Check("c", "d", "equals"), Check("e", "d", "equals_check"),
                      Check("f", "d", "precision_check"), Check("g", "d", "scale_check"),
                      Check("h", "f", "precision_check"), Check("i", "f", "scale_check"),
                      Check("j", "s", "precision_check")])
    assert v[("a", "starts_with_check")][0] == "2"   # 'A' and '_' lie in 'A'..'z'
    assert v[("b", "ends_with_check")][0] == "2"
    assert v[("c", "equals")][0] == "112946.31"
    assert v[("e", "equals_check")][0] == "0.05"
    assert v[("f", "precision_check")][0] == "8"
    assert v[("g", "scale_check")][0] == "2"
    assert v[("h", "precision_check")][0] == "8"     # 1e7 -> 8 digits, 0.001 -> 3
    assert v[("i", "scale_check")][0] == "3"
    assert v[("j", "precision_check")][0] == "ERROR"


def test_delimited_file_reader(spark, scratch):
    import os
    from parity.sources.files import detect_delimiter, read_delimited
    path = os.path.join(scratch, "in.txt")
    with open(path, "w") as fh:  # made-up file for the test
        fh.write("\n\nid;amount;name\n1;2,5;a\n\n2;3;b\n3;;c\n")
    assert detect_delimiter(spark, path) == ";"
    df = read_delimited(spark, path)
    assert dict(df.dtypes) == {"id": "double", "amount": "double", "name": "string"}
    assert sorted((r["id"], r["amount"]) for r in df.collect()) == [(1.0, 2.5), (2.0, 3.0), (3.0, None)]


def test_catalog_names_and_sql_parameters(spark):
    from parity.sources.tables import qualified_name, run_sql
    assert qualified_name("t", "s", "c") == "`c`.`s`.`t`"
    assert qualified_name("we`ird", "", None) == "`we``ird`"
    r = run_sql(spark, "SELECT CAST(:d AS STRING) AS d", {"d": "2026-01-10T14:30"}).first()
    assert r["d"] == "2026-01-10 14:30"


def test_edge_tables(spark):
    from decimal import Decimal
    schema = "id bigint, d decimal(20,2), x double, s string"
    empty = spark.createDataFrame([], schema)
    ops = ["row_count", "count", "null_check", "sum", "min", "distinct_count", "duplicate_check",
           "length_sum_check", "trim_check", "hash_validation"]
    v = _values(empty, [Check(c, c, op) for c in ("id", "s") for op in ops
                        if not (c == "s" and op == "sum")])
    assert v[("id", "row_count")][0] == "0" and v[("id", "count")][0] == "0"
    assert v[("id", "sum")][0] is None and v[("id", "min")][0] is None
    assert v[("s", "length_sum_check")][0] == "0"
    assert v[("s", "trim_check")][0] == "Not Found"
    import hashlib
    assert v[("s", "hash_validation")][0] == hashlib.md5(b"0").hexdigest()

    big = 2 ** 53 + 1
    rows = [(big, Decimal("0.10"), float("nan"), None), (big, Decimal("0.20"), float("inf"), None),
            (1, None, 1.0, None)]
    df = spark.createDataFrame(rows, schema)
    v = _values(df, [Check("i", "id", "sum"), Check("d", "d", "sum"), Check("x", "x", "max"),
                     Check("x2", "x", "distinct_count"), Check("s", "s", "null_check"),
                     Check("s2", "s", "distinct_count"), Check("s3", "s", "duplicate_check")])
    assert v[("i", "sum")][0] == str(2 * big + 1)          # exact, beyond double precision
    assert v[("d", "sum")][0] == "0.30"
    assert v[("x", "max")][0] == "Infinity"                # NaN ignored, infinity kept
    assert v[("x2", "distinct_count")][0] == "3"           # NaN is one value
    assert (v[("s", "null_check")][0], v[("s2", "distinct_count")][0],
            v[("s3", "duplicate_check")][0]) == ("3", "0", "3")


def test_single_row_unicode_pair(spark):
    src = spark.createDataFrame([("Ünïcödé\tTAB ",)], "s string")
    tgt = spark.createDataFrame([("ünïcödé\ttab ",)], "s string")
    got = {r["operation"]: r["is_match"] for r in compare_sides(src, tgt, [
        PairCheck("s", "s", op, i) for i, op in enumerate(
            ["case_insensitive_check", "hash_validation", "length_sum_check", "trim_check"])]).collect()}
    assert got == {"case_insensitive_check": True, "hash_validation": False,
                   "length_sum_check": True, "trim_check": True}
