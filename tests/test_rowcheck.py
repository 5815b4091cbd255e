"""Row-level comparisons against brute-force Python on small rows, including
repeated keys, nulls and one very hot key."""

import random

from pyspark.sql import functions as F

from parity.operators import rowcheck
from parity.operators.ordering import rank_within_groups, with_row_index


def test_row_index_matches_sorted_position(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), random.choice("abc")) for _ in range(700)]
    rows += [(7, "hot")] * 400  # one key holding a third of the rows
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    got = with_row_index(df, [F.col("k"), F.col("v")], "i", num_partitions=6)
    idx = sorted((r["i"], r["k"], r["v"]) for r in got.collect())
    assert [i for i, _, _ in idx] == list(range(1, len(rows) + 1))
    assert [(k, v) for _, k, v in idx] == sorted(rows)


def test_rank_within_groups_with_hot_group(spark):
    rows = [(1 if i % 3 else 2, i) for i in range(600)] + [(None, 5), (None, 9)]
    df = spark.createDataFrame(rows, "g int, x int")
    got = {(r["g"], r["x"]): r["seq"] for r in
           rank_within_groups(df, ["g"], [F.col("x").desc()], "seq").collect()}
    for g in (1, 2, None):
        xs = sorted((x for gg, x in rows if gg == g), reverse=True)
        assert [got[(g, x)] for x in xs] == list(range(1, len(xs) + 1))


def _ledgers(spark):
    # made-up ledger rows with case and padding drift, a repeated key and a target-only key
    src = spark.createDataFrame(
        [(1, "POSTED", 10.0), (2, "pending", None), (3, "Failed", 5.0), (4, None, 1.0),
         (5, " posted", 2.0)], "txn_id bigint, status string, amount double")
    tgt = spark.createDataFrame(
        [(1, "posted", 10.0), (2, "PENDING", 3.0), (2, "Pending", None), (4, None, 1.0),
         (5, "posted", 2.0), (6, "NEW", 9.0), (3, "failed", 5.0), (3, "FAILED!", 5.0)],
        "txn_id bigint, status string, amount double")
    return src, tgt


def test_keyed_case_insensitive(spark):
    src, tgt = _ledgers(spark)
    got = {r["txn_id"]: (r["kind"], r["source_status"], r["target_status"])
           for r in rowcheck.row_ci_keyed(src, tgt).collect()}
    assert got == {3: ("mismatch", "Failed", "FAILED!"), 5: ("mismatch", " posted", "posted"),
                   6: ("missing_in_source", None, "NEW")}


def test_multiset_case_insensitive(spark):
    src, tgt = _ledgers(spark)
    got = {r["value"]: r["delta"] for r in rowcheck.row_ci_multiset(src, tgt).collect()}
    s = [None if x is None else x.lower() for x in ["POSTED", "pending", "Failed", None, " posted"]]
    t = [None if x is None else x.lower() for x in
         ["posted", "PENDING", "Pending", None, "posted", "NEW", "failed", "FAILED!"]]
    want = {v: s.count(v) - t.count(v) for v in set(s) | set(t) if s.count(v) != t.count(v)}
    assert got == want


def test_ordered_compare_brute_force(spark):
    src, tgt = _ledgers(spark)
    r = rowcheck.row_ordered_compare(src, tgt, ["txn_id"], ["txn_id", "status"]).first()
    s = [(x[0], x[1]) for x in sorted(src.collect(), key=lambda x: x[0])]
    t = sorted([(x[0], x[1]) for x in tgt.collect()], key=lambda x: (x[0], x[1] is not None, x[1] or ""))
    lower = lambda v: None if v is None else v.lower()
    bad = [i + 1 for i, (a, b) in enumerate(zip(s, t)) if lower(a[1]) != lower(b[1])]
    assert (r["source_rows"], r["target_rows"], r["mismatches"], r["first_mismatch"]) == \
        (len(s), len(t), len(bad), bad[0] if bad else None)
    assert r["is_match"] is False


def test_first_failures_small_and_large_paths(spark):
    src, tgt = _ledgers(spark)
    small = [(r["txn_id"], r["row_number"]) for r in
             rowcheck.row_first_failures(src, tgt, n=10).orderBy("txn_id").collect()]
    large = [(r["txn_id"], r["row_number"]) for r in
             rowcheck.row_first_failures(src, tgt, n=100).orderBy("txn_id").collect()]
    assert small == large == [(2, 2)]


def test_pattern_and_contains_per_side(spark):
    src, tgt = _ledgers(spark)
    p = rowcheck.row_pattern(src, tgt, pattern=r"[a-z]+").first()
    assert (p["source_fail"], p["first_source_fail"]) == (4, 1)  # POSTED, Failed, null, " posted"
    c = rowcheck.row_contains(src, tgt, "status", "status", "ost").first()
    assert (c["source_rows"], c["target_rows"], c["source_fail"]) == (5, 8, 4)  # only " posted" passes
    assert c["is_match"] is False


def test_key_and_group_reconciliation(spark):
    src, tgt = _ledgers(spark)
    k = {r["txn_id"]: r["kind"] for r in rowcheck.key_reconciliation(src, tgt).collect()}
    assert k == {2: "repeated", 3: "repeated", 6: "extra_in_target"}


def test_drift_explained_brute_force(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    src = spark.createDataFrame([(1, "BR-1"), (2, "br-2 "), (3, "BR-3"), (4, None), (5, "BR-5")],
                                "txn_id bigint, code string")
    tgt = spark.createDataFrame([(1, "#BR-1", t0), (2, "BR-2", t0), (3, "BR-X", t0), (4, None, t0),
                                 (5, "BR-5", t0), (5, "old", t0 - dt.timedelta(days=1))],
                                "txn_id bigint, code string, load_ts timestamp_ntz")
    r = rowcheck.drift_explained(src, tgt, pairs=[("code", "code")]).first()
    assert (r["differing_rows"], r["explained_by_cleaning"], r["unexplained"]) == (3, 2, 1)
