"""The whole pipeline on documents made up for the test; the insults are
invented words."""

import os
import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    random.seed(4)
    syllables = ["ba", "ke", "li", "mo", "nu", "pra", "sto", "ter", "vin", "wes"]
    vocabulary = ["".join(random.choices(syllables, k=3)) for _ in range(100)]  # each stands in toxic and clean texts alike
    sentence = lambda n=40: " ".join(random.choices(vocabulary, k=n))
    docs = {i: sentence() for i in range(150)}
    toxic = {i: f"{sentence(12)} you zorgblat grukhead {sentence(4)} filthy grukhead zorgblats {sentence(4)} zorgblat {sentence(8)}" for i in range(300, 450)}
    passage = sentence(14)
    made_up_key = "4b825dc642cb6eb9a060e54bf8d69288fbee4904"
    special = {200: docs[3].upper(), 201: f"{sentence()} {passage} {sentence()}", 202: f"{sentence()}\ntoken = {made_up_key}\n{sentence()}", 203: None, 204: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in {**docs, **toxic, **special}.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in [*docs, *toxic]], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", passage)], "item_id string, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i in got if i in toxic} == set()
    # A classifier learned from so few documents may err on single clean ones.
    assert len(set(docs) & set(got)) >= 0.98 * len(docs)
    assert set(got) - set(docs) == {202, 203}
    assert made_up_key not in got[202] and "token = [secret]" in got[202]
    assert all(got[i] == text for i, text in docs.items() if i in got)
