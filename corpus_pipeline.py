"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before kept.  Between stages the
documents are stored, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parity.llm.decontaminate import drop_leaked
from parity.llm.queries import id_remainder
from parity.llm.secret_scan import labelled_findings, redact_secrets, train_forest
from parity.llm.sentencepiece import PieceModel, encode_and_decode
from parity.llm.simhash import drop_near_duplicates
from parity.llm.storage import stored
from parity.llm.toxicity import drop_toxic, train_on
from parity.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from four fifths of the labels."""
    return drop_toxic(docs, train_on(docs, read_table(spark, sf_dir, "labels"), id_remainder(5) != 0))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return redact_secrets(docs, train_forest(labelled_findings(spark)))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, SentencePiece ids and the text they decode to."""
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_and_decode(docs, model)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
