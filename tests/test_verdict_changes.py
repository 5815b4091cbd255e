"""Runs in which checks broke or recovered, against plain Python."""

import random
from datetime import datetime, timedelta

from parity.operators.history import verdict_changes

_RESULTS = "result_id long, run_id long, cm_id long, operation string, is_match boolean, source_value string, target_value string"


def _plain(results, runs):
    dates = dict(runs)
    latest = {}
    for r in sorted(results):
        latest[r[1:4]] = r
    histories = {}
    for _, run, cm, operation, match, source, target in latest.values():
        if run in dates and cm is not None and operation is not None:
            histories.setdefault((cm, operation), []).append((dates[run] or datetime.min, run, match, source, target))
    changes = set()
    for check, verdicts in histories.items():
        verdicts.sort(key=lambda v: v[:2])
        for (_, previous, was, *_), (_, run, match, source, target) in zip(verdicts, verdicts[1:]):
            if None not in (was, match) and was != match:
                changes.add((*check, run, previous, dates[run], "recovered" if match else "broke", source, target))
    return changes


def test_changes_equal_a_plain_walk_through_each_history(spark):
    # Made-up verdicts with retries, unknown runs, runs at the same time or without one, nulls, and one long history.
    rng = random.Random(4)
    runs = [(i, None if i == 7 else datetime(2024, 1, 1) + timedelta(hours=rng.randrange(40))) for i in range(1, 81)]
    results = [(i, rng.randrange(1, 90), *rng.choice([(1, "sum"), (1, "sum"), (1, "min"), (2, "sum"), (3, None), (None, "sum")]),
                rng.choice([True, False, False, None]), rng.choice(["5", None]), str(i)) for i in range(1, 400)]
    tables = spark.createDataFrame(results, _RESULTS), spark.createDataFrame(runs, "run_id long, created_at timestamp_ntz")
    want = _plain(results, runs)
    for long_history in (100_000, 90, 1):
        got = [tuple(r) for r in verdict_changes(*tables, long_history).collect()]
        assert len(got) == len(want) and set(got) == want
    assert verdict_changes(tables[0].limit(0), tables[1]).count() == 0


def test_usual_histories_are_shuffled_once(spark):
    runs = spark.range(50).selectExpr("id as run_id", "timestamp_ntz'2024-01-01 00:00:00' as created_at")
    results = spark.range(500).selectExpr("id as result_id", "id % 50 as run_id", "id % 7 as cm_id", "if(id % 2 = 0, 'sum', 'min') as operation",
                                          "id % 3 = 0 as is_match", "'1' as source_value", "'2' as target_value")
    plan = verdict_changes(results, runs)._jdf.queryExecution().executedPlan().toString().splitlines()
    top = next(i for i, line in enumerate(plan) if "Window [lag(" in line)
    depth = plan[top].index("Window")
    below = []
    for line in plan[top + 1:]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        below.append(line)
    assert sum(" Exchange " in line for line in below) == 1
