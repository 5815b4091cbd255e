"""One job per operator over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.decontaminate import find_leaks
from parity.llm.html_text import extract_text, train_labeller
from parity.llm.language_model import score_texts
from parity.llm.licenses import PLAIN_NOTICES, find_notices
from parity.llm.neighbours import nearest
from parity.llm.personal import find_personal_data
from parity.llm.resample import resample
from parity.llm.secret_scan import labelled_findings, list_findings, train_forest
from parity.llm.sentencepiece import PieceModel, encode_and_decode
from parity.llm.simhash import near_duplicates
from parity.llm.toxicity import score_toxicity, train_on
from parity.llm.warc import archive_round_trip
from parity.sources.tables import read_table


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """A stable split of documents: CRC-32 of the id's text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string")) % divisor


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of three-word sequences learned from
    six sevenths of them; it predicts the others better than word pairs do."""
    return score_texts(read_table(spark, base_dir, "documents"), id_remainder(7) == 2, order=3)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: those found word for word, and all."""
    found = find_notices(read_table(spark, base_dir, "documents"))
    plain = F.filter("matches", lambda m: (m.edits == 0) & m.notice.isin([n.words for n in PLAIN_NOTICES]))
    labels = lambda c: F.concat_ws(",", F.array_sort(F.array_distinct(F.col(c)["label"])))
    closest = F.array_max(F.transform("matches", lambda m: 1 - m.edits / F.length(m.notice)))
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["first_word"]).alias("first_word"),
        F.array_max(F.col("plain")["first_word"]).alias("last_word"),
        labels("plain").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(closest, F.lit(0.0)).alias("score"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents")
    model = train_on(docs, read_table(spark, base_dir, "labels"), id_remainder(5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to every vector whose id is divisible by 50."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def tokenized_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests.
    The model is ``piece_bpe_32k.model`` in $TOKENIZER_DIR unless given."""
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = encode_and_decode(read_table(spark, base_dir, "documents"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from WARC archives."""
    return archive_round_trip(read_table(spark, base_dir, "pages")).drop("payload")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret-like string in the documents, and whether it is a secret."""
    docs = read_table(spark, base_dir, "documents")
    return list_findings(docs, train_forest(labelled_findings(spark)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages"), train_labeller())


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's wording."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each plain kind, a
    digest of those, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ["email", "ip", "card", "phone"]),
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
