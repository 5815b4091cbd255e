import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from parity.llm.language_model import score_texts
from parity.llm.queries import id_remainder, language_model_scores

SCHEMA = "doc_id long, text string, held boolean, n_tokens long"
ROWS = [
    (1, "the cat sat on the mat", False, 0), (2, "The cat\tsat on THE cat", False, 0), (3, "the dog sat", True, 0),
    (4, "", False, 0), (5, None, True, 0), (6, "unseen words here the cat sat", True, 0), (None, "the mat", None, 0),
    (1, "the cat sat on the mat", False, 0), (7, " ".join(["the cat on"] * 700 + ["zebra"]), True, 0), (8, "É é É", False, 0),
]


def by_hand(rows, order, prior):
    """The same model with dictionaries and one word at a time."""
    def tokens(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", folded), "</s>"]

    count = Counter()
    for _, text, held, _ in rows:
        if not held:
            t = tokens(text)
            count.update(tuple(t[i:i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    words = {g: c for g, c in count.items() if len(g) == 1 and g != ("<s>",)}
    total = sum(words.values())

    def p(history, word):
        if not history:
            return (words.get((word,), 0) + 1) / (total + len(words) + 1)
        return (count[(*history, word)] + prior * p(history[1:], word)) / (count[history] + prior)

    out = []
    for doc_id, text, held, _ in rows:
        t = tokens(text)
        out.append((doc_id, bool(held), len(t) - 1, sum((w,) in words for w in t[1:]), total,
                    sum(log10(p((), w)) for w in t[1:]),
                    sum(log10(p(tuple(t[max(0, i - order + 1):i]), t[i])) for i in range(1, len(t)))))
    return out


@pytest.mark.parametrize(("order", "chunk"), [(1, 10**6), (2, 10**6), (2, 5), (3, 10**6), (4, 7)])
def test_scores_equal_a_dictionary_model(spark, order, chunk):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = score_texts(docs, F.col("held"), order=order, prior=2.5, chunk_tokens=chunk).collect()
    key = lambda r: (r[0] is None, r[0], r[2])
    for have, want in zip(sorted(got, key=key), sorted(by_hand(ROWS, order, 2.5), key=key), strict=True):
        assert tuple(have)[:5] == want[:5]
        assert tuple(have)[5:] == pytest.approx(want[5:])


def test_empty_table_and_no_training_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert score_texts(docs.limit(0), F.col("held")).count() == 0
    rows = score_texts(docs, F.lit(True)).collect()
    assert len(rows) == len(ROWS)
    assert {(r.train_tokens, r.n_known, r.base_score, r.score) for r in rows} == {(0, 0, 0.0, 0.0)}


def test_context_helps_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    total = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base


def test_documents_are_scored_better_than_by_word_pairs(spark, sf01):
    total = lambda scores: scores.where("held_out").agg({"score": "sum"}).first()[0]
    pairs = score_texts(spark.read.parquet(f"{sf01}/documents.parquet"), id_remainder(7) == 2, order=2)
    assert total(language_model_scores(spark, sf01)) > total(pairs)
