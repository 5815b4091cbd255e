"""Hot groups of wrong rows and pages of sorted copies, against plain Python."""

import os
from collections import Counter
from itertools import combinations

from parity.jobs import ledgers
from parity.operators.hotspots import ATTRIBUTES, mismatch_hotspots
from parity.operators.rowcheck import DIFF_PAIRS, row_first_failures
from parity.sources import browse


def _plain(source, target, min_rows, factor):
    same = lambda a, b: a == b or (a != a and b != b)
    src = {r["txn_id"]: r for r in source.collect()}
    rows, wrong = Counter(), Counter()
    total = [0, 0]
    for t in target.collect():
        s = src.get(t["txn_id"])
        bad = s is None or any(not same(s[a], t[b]) for a, b in DIFF_PAIRS)
        text = {a: None if t[a] is None else str(t[a]) for a in ATTRIBUTES}
        total[0] += 1
        total[1] += bad
        for g in [((a, text[a]),) for a in ATTRIBUTES] + [((a, text[a]), (b, text[b])) for a, b in combinations(ATTRIBUTES, 2)]:
            rows[g] += 1
            wrong[g] += bad
    hot = {g for g in rows if rows[g] >= min_rows and wrong[g] and wrong[g] * total[0] >= factor * total[1] * rows[g]}
    return {g: (rows[g], wrong[g]) for g in hot if len(g) == 1 or not any((x,) in hot for x in g)}


def _odd_ledgers(spark):
    """Small made-up ledgers: null keys and values, repeated rows, NaN rates."""
    source = spark.range(1, 81).selectExpr(
        "id as txn_id", "id % 7 as account_id", "cast(id as decimal(12,2)) as amount", "if(id % 3 = 0, 'EUR', 'USD') as currency",
        "if(id % 4 = 0, 'OPEN', 'POSTED') as status", "date'2024-01-01' as txn_date", "timestamp_ntz'2024-01-01 10:00:00' as posted_at",
        "if(id % 5 = 0, double('NaN'), 1.5D) as fx_rate", "if(id % 8 = 0, null, concat('B', id % 3)) as branch_code",
        "if(id % 2 = 0, null, 'rent') as memo", "string(id) as ref_code")
    copy = source.selectExpr(
        "if(txn_id % 40 = 0, null, txn_id) as txn_id", "account_id as acct_id", "cast(amount as decimal(14,2)) as amount", "currency as currency_code",
        "status", "txn_date", "posted_at", "fx_rate", "branch_code",
        "if(branch_code is null or (account_id = 2 and status = 'OPEN'), 'changed', memo) as narrative", "ref_code",
        "posted_at as load_ts", "txn_id div 20 as batch_id")
    return source, copy.union(copy.where("txn_id % 10 = 1"))


def test_hotspots_equal_plain_counting(spark, data_root):
    source, target = ledgers(spark, os.path.join(data_root, "sf0.01"))
    for min_rows, factor in ((50, 2), (5, 3)):
        got = {}
        for r in mismatch_hotspots(source, target, min_rows=min_rows, factor=factor).collect():
            group = ((r["attribute"], r["value"]),) + (((r["attribute2"], r["value2"]),) if r["attribute2"] else ())
            got[group] = (r["rows"], r["wrong_rows"])
        assert got == _plain(source, target, min_rows, factor)


def test_hotspots_of_odd_rows(spark):
    source, target = _odd_ledgers(spark)
    got = mismatch_hotspots(source, target, min_rows=3, factor=2)
    # The ledgers are joined once, for all groups; what is left to do reads the counted groups.
    assert "txn_id" not in got._jdf.queryExecution().optimizedPlan().toString()
    found = {((r["attribute"], r["value"]),) + (((r["attribute2"], r["value2"]),) if r["attribute2"] else ()): (r["rows"], r["wrong_rows"])
             for r in got.collect()}
    assert found == _plain(source, target, 3, 2)
    assert (("branch_code", None),) in found and any(len(g) == 2 for g in found)
    assert mismatch_hotspots(source, target.limit(0), min_rows=1).count() == 0


def test_pages_equal_those_of_a_full_sort(spark, scratch):
    df = spark.range(950).selectExpr("(id * 37) % 950 as v", "id")
    path = os.path.join(scratch, "pages")
    browse.write_paged_copy(df, ["v"], path, rows_per_range=100)
    for page in (1, 7, 32):
        got = browse.read_page(spark, path, page, 30, rows_per_range=100)
        assert [r["v"] for r in got.collect()] == list(range(950))[(page - 1) * 30:page * 30]
    assert len({f.rsplit("page_range=", 1)[1].split("/")[0] for f in browse.read_page(spark, path, 7, 30, 100).inputFiles()}) >= 1


def test_row_numbers_of_first_failures(spark):
    source = spark.createDataFrame([(k, k * 2) for k in range(10, 500, 7)], "txn_id bigint, amount bigint")
    target = source.where("txn_id not in (17, 94)").selectExpr("txn_id", "if(txn_id = 31, 0L, amount) as amount")
    got = [(r["txn_id"], r["row_number"], r["target_amount"]) for r in row_first_failures(source, target, n=2).collect()]
    assert got == [(17, 2, None), (31, 4, 0)]
