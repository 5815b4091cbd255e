"""Ordered tables compared with missing, added and changed rows, against the
textbook table of common sequences, on rows made up for the test."""

import random

from parity.operators.alignment import aligned_compare, common_sequence

SCHEMA = "txn_id long, value string, amount decimal(12,2), position int"


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_sequence_is_a_longest_one():
    rng = random.Random(3)
    for _ in range(400):
        letters = rng.choice([1, 2, 5, 50])
        a, b = ([rng.randrange(letters) for _ in range(rng.randrange(30))] for _ in range(2))
        for bits in (1 << 29, 20):
            pairs = sorted(common_sequence(a, b, bits))
            assert len(pairs) == longest(a, b)
            assert all(a[i] == b[j] for i, j in pairs)
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    many = [7] * 100
    assert len(common_sequence(many, [7] * 70)) == 70


def compare(spark, scratch, source, target, name, width=50):
    """Rows are (value, amount) in table order."""
    sides = [spark.createDataFrame([(i, v, a, 0) for i, (v, a) in enumerate(rows)], SCHEMA) for rows in (source, target)]
    pairs = [("value", "value"), ("amount", "amount")]
    path = f"{scratch}/{name}"
    got = aligned_compare(*sides, path, ["txn_id"], ["txn_id"], pairs, width).first()
    stored = [sorted((r.position, r.row.value) for r in spark.read.parquet(f"{path}/{side}").collect()) for side in ("source", "target")]
    assert (got.source_rows, got.target_rows, got.unaligned_rows) == (len(source), len(target), sum(map(len, stored)))
    return got.unaligned_rows, stored


def test_a_missing_or_added_row_counts_once(spark, scratch):
    rng = random.Random(5)
    # A third of all rows are equal.
    rows = [(None if rng.random() < 0.33 else f"v{i}", None) for i in range(600)]
    assert compare(spark, scratch, rows, rows, "same")[0] == 0
    assert compare(spark, scratch, rows, rows[:200] + [("new", None)] + rows[200:], "added") == (1, [[], [(201, "new")]])
    assert compare(spark, scratch, [("first", None)] + rows, rows, "missing") == (1, [[(1, "first")], []])
    assert compare(spark, scratch, [("x", None)] * 300, [("x", None)] * 301, "equal")[0] == 1
    assert compare(spark, scratch, rows, [], "empty")[0] == 600
    assert compare(spark, scratch, [], [], "none")[0] == 0


def test_many_changes_equal_the_plain_method(spark, scratch):
    rng = random.Random(8)
    source = [(f"v{rng.randrange(400)}", None) for _ in range(900)]
    target = []
    for row in source:
        kind = rng.random()
        target += [] if kind < 0.03 else [row, row] if kind < 0.05 else [("changed", None)] if kind < 0.1 else [row]
    best = len(source) + len(target) - 2 * longest(source, target)
    assert best <= compare(spark, scratch, source, target, "changes", 100)[0] <= 1.01 * best
