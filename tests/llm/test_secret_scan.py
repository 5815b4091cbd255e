import pytest
from pyspark.sql import functions as F

from parity.llm.secret_scan import labelled_findings, list_findings, redact_secrets, train_forest

# Made-up credentials and look-alikes.
KEY = "9f3a7c21d0b84e5f96aa17c3e2d45b6078f1c9de"
ROWS = [
    (1, f'intro\ntoken = "{KEY}" and more', "src1", 60), (2, f"see commit {KEY} for details", "src1", 1), (3, None, None, 1), (4, "", "x", 0),
    (5, "a Donaudampfschifffahrtsgesellschaft here", "src2", 1), (6, f"api_key={KEY[::-1]}\nagain api_key={KEY[::-1]}", None, 1),
    (6, f"api_key={KEY[::-1]}\nagain api_key={KEY[::-1]}", None, 1), (None, f"password: {KEY[:30]}", "src1", 1),
    (7, "word " * 40_000 + f'secret="{KEY}"', "src1", 1),
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(labelled_findings(spark))


def test_accuracy_on_findings_not_trained_on(spark):
    rows = labelled_findings(spark, 4000).withColumn("part", F.crc32("secret") % 4)
    forest = train_forest(rows.where("part != 0").drop("part"))
    held = rows.where("part = 0").select(F.col("label").alias("doc_id"), F.concat("before", "secret").alias("text"), "source")
    got = list_findings(held, forest)
    right, total = got.agg(F.sum((F.col("is_secret") == (F.col("doc_id") == 1)).cast("int")), F.count("*")).first()
    assert total > 500 and right > 0.95 * total


def test_findings_and_redaction(spark, forest):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, n_chars long").withColumn("score", F.lit(1))
    got = list_findings(docs, forest)
    assert "PythonUDF" not in got._jdf.queryExecution().toString()
    secrets = sorted((str(r.doc_id), r.finding) for r in got.where("is_secret").collect())
    assert secrets == [("1", 0), ("6", 0), ("6", 0), ("6", 1), ("6", 1), ("7", 0), ("None", 0)]
    clean = redact_secrets(docs, forest)
    assert clean.columns == docs.columns
    texts = sorted(((str(r.doc_id), r.text, r.n_chars) for r in clean.collect()), key=str)
    want = []
    for doc_id, text, _, n_chars in ROWS:
        new = text if text is None or doc_id == 2 else text.replace(KEY, "[secret]").replace(KEY[::-1], "[secret]").replace(KEY[:30], "[secret]")
        want.append((str(doc_id), new, n_chars if new == text else len(new)))
    assert texts == sorted(want, key=str)
    assert list_findings(docs.limit(0), forest).count() == 0 == redact_secrets(docs.limit(0), forest).count()


def test_neighbouring_candidates_are_all_found(spark, forest):
    # Made-up keys of 22, 20 and 40 characters.
    keys = [KEY[i:i + 22] for i in range(7)]
    pair = ["AKQ7" + KEY[:16].upper(), KEY]
    docs = spark.createDataFrame([(1, " ".join(keys), "src1"), (2, "access_key: " + " ".join(pair), "src1")], "doc_id long, text string, source string")
    got = list_findings(docs, forest).orderBy("doc_id", "finding").collect()
    assert [(r.doc_id, r.masked, r.length) for r in got] == [(1, k[:4] + "...", 22) for k in keys] + [(2, k[:4] + "...", len(k)) for k in pair]
    assert not any(k in r.before for r in got for k in keys + pair)
    assert redact_secrets(docs.where("doc_id = 2"), forest).first().text == "access_key: [secret] [secret]"


def test_short_and_wide_values_of_credentials(spark, forest):
    # Made-up passwords, and words and code in their place.
    secret = ["password = Xk7!pq2Z", 'db_password: "gT5.wq@91$Lm"', "{\"api_key\": \"q8Zr4Lw1Tn\"}", "user=joe;pwd=R4v$nn01x;port=1", "auth_token => 'm3Kd.92!xPq.77Lz@a4.Vb8$'"]
    harmless = ["password: required", "token = os.environ.get(name)", "password = settings.password", "the word Xk7!pq2Z alone"]
    docs = spark.createDataFrame(list(enumerate(secret + harmless)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact_secrets(docs, forest).collect()}
    assert [got[i] for i in range(len(secret))] == ["password = [secret]", 'db_password: "[secret]"', '{"api_key": "[secret]"}', "user=joe;pwd=[secret];port=1", "auth_token => '[secret]'"]
    assert [got[len(secret) + i] for i in range(len(harmless))] == harmless
    again = spark.createDataFrame([(1, "password = Xk7!pq2Z, so Xk7!pq2Z but not Xk7!pq2Zoo " + "token=" + "(a)" * 1_000_000)], "doc_id long, text string")
    assert redact_secrets(again, forest).first().text.startswith("password = [secret], so [secret] but not Xk7!pq2Zoo token=")


def test_a_secret_inside_a_longer_string_stays_and_many_are_replaced(spark, forest):
    # Made-up keys; the digest begins with the first of them.
    key = "4b825dc642cb6eb9a060e54bf8d69288fbee4904"
    digest = "sha256 " + key + "0a1b2c3d4e5f60718293a4b5"
    many = "\n".join(f"token = {hash_}" for hash_ in _made_up_keys(3000))
    docs = spark.createDataFrame([(1, f"token = {key}\n{digest}\nagain {key}."), (2, many), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact_secrets(docs, forest).collect()}
    assert got[1] == f"token = [secret]\n{digest}\nagain [secret]."
    assert set(got[2].split("\n")) == {"token = [secret]"}
    assert got[3] is None and got[4] == ""


def _made_up_keys(n):
    import base64
    import hashlib
    return [base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode().replace("=", "").replace("/", "a").replace("+", "b")[:32] for i in range(n)]
