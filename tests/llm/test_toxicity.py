import numpy as np
from pyspark.sql import functions as F

from parity.llm.toxicity import drop_toxic, score_toxicity, train, train_on

# Made-up texts: plain words, and one of two invented insults in every second text.
WORDS = "river stone garden window letter market summer bridge winter paper forest silver table morning".split()


def made_texts(n, insults, seed):
    rng = np.random.default_rng(seed)
    texts, toxic = [], []
    for i in range(n):
        words = rng.choice(WORDS, rng.integers(5, 300)).tolist()
        if i % 2:
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(insults)))
        texts.append(" ".join(words).encode())
        toxic.append(i % 2 == 1)
    return texts, np.array(toxic)


def test_learns_insults_and_recognises_unseen_misspellings():
    model = train(*made_texts(400, ["grumblefarx", "snotwizzle"], 1))
    for insults in (["grumblefarx", "snotwizzle"], ["grumblefarks", "snotwizzlers"]):
        texts, toxic = made_texts(200, insults, 2)
        assert ((model.scores(texts) >= 0.5) == toxic).mean() > 0.95


def test_odd_rows(spark):
    texts, toxic = made_texts(300, ["grumblefarx"], 3)
    model = train(texts, toxic)
    rows = [(1, None), (2, ""), (3, "river " * 50_000), (3, "river"), (None, "you grumblefarx of the garden"), (4, "... !")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert [r.doc_id for r in got if r.score >= 0.5] == [None]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 3, 4]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_without_two_classes_the_share_decides(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in score_toxicity(docs, train_on(docs, labels, F.lit(True))).collect())
    assert all(r.score < 0.5 for r in score_toxicity(docs, train_on(docs, labels.limit(0), F.lit(True))).collect())
