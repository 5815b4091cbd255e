"""Column functions: checksums, type categories, type normalisation,
verdicts and parameter cleaning, on small rows built here."""

import hashlib

from pyspark.sql import functions as F

from parity.functions import checksum


def test_h31_equals_python_big_integer_modulus(spark):
    words = ["", "a", "hello", " EUR", "Café", "東京", "tab\there", "line\nbreak", "x" * 5000]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["h"] for r in df.select("w", checksum.h31(F.col("w")).alias("h")).collect()}
    for w in words:
        want = int(hashlib.md5(w.encode("utf-8")).hexdigest(), 16) % checksum.MODULUS
        assert got[w] == want


def test_column_checksum_is_order_free_and_counts_repeats(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "v string")
    b = spark.createDataFrame([("y",), ("y",), ("x",)], "v string")
    c = spark.createDataFrame([("y",), ("x",)], "v string")
    cs = lambda df: df.agg(checksum.column_checksum(F.col("v"))).first()[0]
    assert cs(a) == cs(b)
    assert cs(a) != cs(c)
    total = sum(int(hashlib.md5(s.encode()).hexdigest(), 16) % checksum.MODULUS for s in "xyy")
    assert cs(a) == hashlib.md5(str(total).encode()).hexdigest()
    empty = spark.createDataFrame([], "v string")
    assert cs(empty) == hashlib.md5(b"0").hexdigest()


def test_timestamp_text_ignores_session_zone(spark):
    import datetime as dt
    from parity.functions.text import timestamp_text
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 1, 1, 10, 0, 0, 10),)],
                               "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(timestamp_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-10 02:30:00", "2024-01-01 10:00:00.000010"]
