import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from parity.llm.sentencepiece import PieceModel, _Encoder, decode_ids, encode_and_decode, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the model file in $TOKENIZER_DIR")


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(PATH)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aeinrst  \n▁.é"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=8))
def test_ids_equal_the_library(model, library, texts):
    ids, size = _Encoder(model).encode([t.encode() for t in texts])
    assert ids.tolist() == sum((library.encode(t) for t in texts), [])
    assert size.tolist() == [len(library.encode(t)) for t in texts]


def test_tables_equal_the_library(spark, sf01, model, library):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "a" * 50_000), (-2, "a" * 50_000), (-3, "\n\n  x ▁ ")], docs.schema)
    docs = docs.union(odd)
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
    want = [(i, library.decode(library.encode(t)), library.encode(t)) for i, t in texts]
    for result in (decode_ids(encode_texts(docs, model), model), encode_and_decode(docs, model)):
        got = [(r.doc_id, r.text, r.ids) for r in result.collect()]
        assert sorted(got, key=lambda r: str(r[:2])) == sorted(want, key=lambda r: str(r[:2]))
    assert decode_ids(encode_texts(docs.limit(0), model), model).count() == 0


def test_decoding_any_ids_equals_the_library(spark, model, library):
    rows = [(0, [230, 159, 3, 13]), (1, [0, 1, 2, 500]), (2, []), (3, None), (4, [31_999, 260, 300, 235, 188])]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), model).collect()
    assert {r.doc_id: r.text for r in got} == {i: library.decode(ids or []) for i, ids in rows}
