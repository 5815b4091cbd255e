"""Records with quoted line breaks, read in pieces, and landed files against
a ledger (all bodies made up for the test)."""

import csv
import datetime
import io
import os
import random

from pyspark.sql import functions as F

from parity.operators.landed_recon import landed_ledger_recon
from parity.sources import files, records


def _cells(body):
    return [r for r in csv.reader(io.StringIO(body, newline="")) if any(c.strip() for c in r)]


def _body(seed, rows):
    """Random records whose fields hold delimiters, quotes and line breaks."""
    rng, out = random.Random(seed), io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["id", "note", "more"])
    for i in range(rows):
        writer.writerow([i, "".join(rng.choice(['a', ',', '"', "\n", "\n\n", "\r\n", " ", "é"]) for _ in range(rng.randrange(6))) + "x", rng.choice(["", "b"])])
        if rng.random() < 0.1:
            out.write("\n")
    return out.getvalue()


def _read(lines):
    rows = records.whole_records(lines).select("file", "piece", "line", files.split_record(F.col("record"), F.lit(",")).alias("f")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["piece"], r["line"])):
        got.setdefault(r["file"], []).append(r["f"])
    return got


def test_records_equal_those_of_a_plain_reader(spark, monkeypatch):
    monkeypatch.setattr(records, "PIECE_LINES", 3)
    bodies = {i: _body(i, 40) for i in range(12)} | {12: 'a,"open\nb,c\n', 13: "", 14: " \n\n", 15: 'a,"b\n\n\nc"', 16: "a\rb\rc"}
    df = spark.createDataFrame([*bodies.items(), (17, None)], "file_id long, body string")
    want = {i: _cells(b) for i, b in bodies.items() if i != 12 and b.strip()}
    assert _read(records.body_lines(df)) == want


def test_one_file_is_read_by_many_tasks(spark, scratch):
    body = _body(99, 4000)
    path = os.path.join(scratch, "large.csv")
    with open(path, "w", newline="") as f:
        f.write(body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = records.file_lines(spark, path)
        assert lines.select("piece").distinct().count() > 5
        assert list(_read(lines).values()) == [_cells(body)]
        table = files.read_delimited(spark, path, ",")
        assert table.dtypes == [("id", "double"), ("note", "string"), ("more", "string")]
        assert sorted((int(r["id"]), r["note"]) for r in table.collect()) == [(int(r[0]), r[1]) for r in _cells(body)[1:]]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_landed_files_against_the_ledger(spark, scratch):
    day = datetime.date(2025, 1, 2)
    ledger = spark.createDataFrame([(1, "10.50", day, 1.5, "rent,\n\nflat"), (2, None, None, float("nan"), None), (3, "7", day, 2.0, "x")],
                                   "txn_id long, amount string, txn_date date, fx_rate double, memo string").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    bodies = [
        (1, 'TXN_ID ,Amount,txn_date,fx_rate,memo,memo,other\n1,"10,5",2025-01-02,1.50,"rent,\n\nflat",no,z\n2,,,NaN\n3,7.001,2025-01-03,two,X\n3,7,2025-01-02 00:00:00,2e0,x\n9,1,,,\n,1,,,\n'),
        (2, 'txn_id,memo\n1,"open\n'), (3, "id,memo\n1,a\n"), (4, "memo;txn_id\n"), (5, " \n")]
    df = spark.createDataFrame([(i, "/in", f"{i}.csv", b) for i, b in bodies], "file_id long, folder string, file_name string, body string")
    out = os.path.join(scratch, "recon")
    got = {(r["file_id"], r["column_name"]): (r["compared"], r["differing"]) for r in landed_ledger_recon(df, ledger, out).collect()}
    assert got == {(1, "txn_id"): (6, 2), (1, "amount"): (4, 1), (1, "txn_date"): (4, 1), (1, "fx_rate"): (4, 1), (1, "memo"): (4, 1),
                   (4, "txn_id"): (0, 0), (4, "memo"): (0, 0)}
    aside = {r["file_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert aside == {2: "a quote stays open", 3: "no column txn_id", 5: "file has no lines"}
    assert sorted(r["fields"][0] for r in spark.read.parquet(f"{out}/missing").collect()) == ["", "9"]
    table = files.landed_table(spark, {"tables": f"{out}/tables"}, "/in", "1.csv")
    assert table.count() == 6 and dict(table.dtypes)["Amount"] == "double"
    assert files.landed_table(spark, {"tables": f"{out}/tables"}, "/in", "4.csv").columns == ["memo", "txn_id"]
    assert landed_ledger_recon(df.limit(0), ledger, os.path.join(scratch, "empty")).count() == 0
