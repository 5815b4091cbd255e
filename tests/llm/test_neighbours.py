import tracemalloc

import numpy as np
import pyarrow as pa

from parity.llm.neighbours import _to_blocks, _to_nearest, nearest


def by_hand(rows, asked, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    return {q: sorted(((-round(cosine(good[q], v), 9), i) for i, v in good.items() if i != q and len(v) == len(good[q])))[:k]
            for q in asked if q in good}


def test_almost_all_true_neighbours_are_found(spark, sf01):
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet")
    queries = vectors.where("vec_id % 10 = 0")
    want = by_hand([(r.vec_id, r.embedding) for r in vectors.collect()], [r.vec_id for r in queries.collect()], 5)
    got = nearest(vectors, queries, rows_per_block=100).collect()
    hits = sum((-round(r.score, 9), r.vec_id) in want[r.query_id] for r in got)
    assert len(got) == 5 * len(want) and hits >= 0.99 * len(got)


def test_ties_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(12)] + [(20, None), (21, []), (22, [0.0, 0.0, 0.0]), (23, [1.0, None, 2.0]),
            (24, [float("nan"), 1.0, 1.0]), (25, [1.0, 1.0]), (26, [-1.0, -2.0, -2.0]), (None, [1.0, 2.0, 2.0]), (3, [1.0, 2.0, 2.0]),
            (30, [1e30, 2e30, 2e30]), (31, [1e-30, 2e-30, 2e-30])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    for size in (4, 4096):
        got = nearest(vectors, vectors.where("vec_id in (0, 3, 20, 22, 25)"), k=3, rows_per_block=size).collect()
        assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (3, 1, 0), (3, 2, 1), (3, 3, 2)]
        assert all(abs(r.score - 1) < 1e-12 for r in got)
    assert len(nearest(vectors, vectors.where("vec_id = 0"), k=50).collect()) == 14
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_memory_of_a_task_stays_small_when_many_vectors_are_close():
    # Made-up vectors in one narrow cone: the bounds of most pairs overlap.
    size, rng = 64, np.random.default_rng(1)
    table = pa.table({"vec_id": np.arange(6000), "embedding": pa.array(list(rng.normal(size=(6000, size)) + 1), pa.list_(pa.float32()))})
    index, asked = (pa.Table.from_batches(_to_blocks(n)(iter(table.slice(0, rows).to_batches()))) for n, rows in ((2000, 6000), (1000, 1000)))
    met = pa.concat_tables([t.append_column("asked", pa.array([a] * len(t))) for t, a in ((index, False), (asked, True))])
    tracemalloc.start()
    found = _to_nearest(5, 4.0)(met)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5000 and peak < 150e6
