"""Matching without ids and the reach of failing mappings, against plain
Python on small rows made up for the test."""

import datetime
import os
import random

from parity.operators.id_free_match import match_without_ids
from parity.operators.impact import failure_impact

SOURCE = "txn_id long, account_id long, amount decimal(12,2), txn_date date"
TARGET = "txn_id long, acct_id long, amount decimal(14,2), txn_date date"


def _most_pairs(source, target, days):
    """Largest matching by augmenting paths."""
    fits = lambda a, b: None not in (*a[1:], *b[1:]) and a[1:3] == b[1:3] and abs((a[3] - b[3]).days) <= days
    taken = {}

    def place(i, seen):
        for j, t in enumerate(target):
            if j not in seen and fits(source[i], t):
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    for i in range(len(source)):
        place(i, set())
    return [source[i][1] for i in taken.values()]


def test_as_many_pairs_as_possible(spark, scratch):
    from decimal import Decimal
    rng = random.Random(5)
    day = lambda: rng.choice([None, *[datetime.date(2025, 1, 1) + datetime.timedelta(d) for d in range(12)] * 3])
    make = lambda n: [(rng.randrange(50), rng.choice([1, 2, 2, None]), rng.choice([Decimal("1.00"), Decimal("2.50"), None]), day()) for _ in range(n)]
    source, target = make(90), make(110)
    out = os.path.join(scratch, "match")
    got = {r[0]: tuple(r)[1:] for r in match_without_ids(spark.createDataFrame(source, SOURCE), spark.createDataFrame(target, TARGET), out).collect()}
    paired = _most_pairs(source, target, 2)
    assert got == {a: (sum(r[1] == a for r in source), sum(r[1] == a for r in target), paired.count(a)) for a in (1, 2, None)}
    assert spark.read.parquet(f"{out}/pairs").count() == len(paired)
    assert spark.read.parquet(f"{out}/unmatched").count() == len(source) + len(target) - 2 * len(paired)


def test_tables_fed_from_failing_mappings(spark):
    # a feeds b, b and c feed each other, c feeds d; the mapping to e is not active.
    edges = [(1, "a", "b", True), (2, "b", "c", True), (3, "c", "b", True), (4, "c", "d", True), (5, "d", "e", False), (6, "x", "x", True), (7, "y", "a", True)]
    mappings = spark.createDataFrame([(m, 1, "s", a, 1, "s", b, on) for m, a, b, on in edges],
                                     "mapping_id long, source_conn_id long, source_schema string, source_table string, "
                                     "target_conn_id long, target_schema string, target_table string, is_active boolean")
    at = lambda d: datetime.datetime(2025, 1, d)
    runs = spark.createDataFrame([(10, 1, "completed", 2, at(1)), (11, 1, "running", 0, at(2)), (12, 2, "failed", 0, at(1)), (13, 4, "failed", 1, at(1)),
                                  (14, 4, "completed", 0, at(2)), (15, 5, "failed", 1, at(1)), (16, 6, "failed", 0, at(1)), (17, 7, "completed", 1, at(1))],
                                 "run_id long, mapping_id long, status string, failed_checks int, created_at timestamp_ntz")
    assert sorted(map(tuple, failure_impact(mappings, runs).collect())) == [(1, 10, 3, 2), (2, 12, 3, 1), (6, 16, 1, 0), (7, 17, 4, 3)]
