import re

from parity.llm.decontaminate import drop_leaked, find_leaks


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def leaks_by_hand(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item_id)) if item_id is not None else None
    return len(words), len(hit), sorted(found)


ITEMS = [(10, "The quick-brown fox; jumps over"), (9, "lazy dog"), (2, "fox jumps over the moon"), (None, "é ü"),
         (3, ""), (4, None), (9, "lazy dog"), (10, "the quick brown fox jumps over")]
DOCS = [(1, "A quick brown FOX jumps, over the moon"), (2, "the lazy\ndog"), (3, None), (4, ""), (5, "lazy"), (6, "dog lazy"),
        (7, "lazy dog " * 5000), (8, "x é ü"), (1, "quick brown fox jumps"), (None, "lazy dog"), (11, "lazy"), (12, "dog")]


def test_hits_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(*r, 0) for r in DOCS], "doc_id long, text string, hits int").coalesce(1)
    bench = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, doc_id string")
    short = [(i, t) for i, t in DOCS if len(t or "") < 1000]
    want = sorted(((i, *leaks_by_hand(t, ITEMS, 4)) for i, t in short), key=str)
    for part_bytes in (1 << 20, 20):
        got = find_leaks(docs, bench, 4, part_bytes).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got if r.doc_id != 7), key=str) == want
        assert [(r.n_words, r.n_hit, r.item_ids) for r in got if r.doc_id == 7] == [(10_000, 10_000, ["9"])]
        kept = drop_leaked(docs, bench, 4, part_bytes)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 11, 12]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_leaks(docs.limit(0), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).where("n_hit > 0 or contaminated").count() == 0


def test_tables_equal_a_plain_search(spark, sf01):
    bench = spark.read.parquet(f"{sf01}/benchmark.parquet")
    items = [tuple(r) for r in bench.select("item_id", "text").collect()]
    grams = {tuple(w[i:i + 10]): set() for _, t in items for w in [words_of(t)] for i in range(len(w) - 9)}
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = {r.doc_id: r for r in find_leaks(docs, bench).collect()}
    leaked = 0
    for r in docs.collect():
        w = words_of(r.text)
        hit = {j for i in range(len(w) - 9) if tuple(w[i:i + 10]) in grams for j in range(i, i + 10)}
        assert (got[r.doc_id].n_words, got[r.doc_id].n_hit) == (len(w), len(hit))
        leaked += bool(hit)
    assert leaked > 0
