import re

import numpy as np
import xxhash

from parity.llm.simhash import drop_near_duplicates, near_duplicates, near_links


def fingerprint_by_hand(text, shingle=3):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(values, max_bits=3):
    """Smallest index reachable from each value, comparing all pairs."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id").limit(400)
    rows = docs.collect()
    values = [fingerprint_by_hand(r.text) for r in rows]
    want = {(r.doc_id, f"{v:016x}", rows[g].doc_id) for r, v, g in zip(rows, values, groups_by_hand(values))}
    got = near_duplicates(docs.withColumnsRenamed({"source": "bits"})).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_odd_rows(spark):
    long_text = "one two three four " * 20_000
    rows = [(3, None), (2, ""), (5, " \t\n"), (7, "a"), (7, "a"), (9, "A"), (None, "b c"), (None, "b c"), (4, long_text), (6, long_text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string")
    got = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(3, 2), (2, 2), (5, 2), (7, 7), (7, 7), (9, 7), (None, None), (None, None), (4, 4), (6, 4)], key=str)
    assert {r.fingerprint for r in got if r.component_id == 2} == {"0" * 16}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 4, 7, None, None]
    assert near_duplicates(docs.limit(0)).count() == 0 == drop_near_duplicates(docs.limit(0)).count()


def test_links_connect_everything_within_three_bits_also_in_runs(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(-(1 << 63), 1 << 63, 40)
    # Chains of small changes around a few centres, and one crowded centre.
    values = set(seeds.tolist())
    for centre, copies in [(int(s), 8) for s in seeds] + [(int(seeds[0]), 300)]:
        for _ in range(copies):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            value = (centre & (1 << 64) - 1) ^ sum(1 << int(b) for b in flips)
            values.add(value - (1 << 64) if value >> 63 else value)
    values = sorted(values)
    want = groups_by_hand([v & (1 << 64) - 1 for v in values])
    nodes = spark.createDataFrame([(v,) for v in values], "bits long")
    for run in (20_000, 50):
        links = [(values.index(r.a), values.index(r.b)) for r in near_links(nodes, run=run).distinct().collect()]
        root = list(range(len(values)))
        for a, b in links:
            lo, hi = sorted((root[a], root[b]))
            root = [lo if r == hi else r for r in root]
        assert root == want
