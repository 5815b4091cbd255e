"""Landed delimited files: delimiter detection, comma decimals, quoting,
blank lines, header-only and empty files (all bodies made up for the test)."""

import os

from parity.sources import files

BODIES = [
    (1, "a.csv", "id,amount,name\n1,2.5,x\n2,3,y\n"),
    (2, "b.txt", "\n\nid;amount;name\n1;2,5;x\n\n2;3,75;y\n"),
    (3, "c.tsv", "id\tamount\tnote\n1\t1,5\tok\n2\tbad\tok\n"),
    (4, "d.psv", "id|v\n1|\"a|b\"\n2|\"c\"\n"),
    (5, "e.csv", "only,header\n"),
    (6, "f.csv", "  \n\n"),
    (7, "g.dat", 'k,txt\n1,"hello, world"\n2,"say ""hi"""\n'),
]


def _df(spark):
    return spark.createDataFrame([(i, "/in/", n, "x", b) for i, n, b in BODIES],
                                 "file_id bigint, folder string, file_name string, extension string, body string")


def test_shapes(spark):
    got = {r["file_id"]: (r["delimiter"], r["n_columns"], r["n_rows"], r["numeric_columns"])
           for r in files.landed_file_shapes(_df(spark)).collect()}
    assert got[1] == (",", 3, 2, ["id", "amount"])
    assert got[2] == (";", 3, 2, ["id", "amount"])
    assert got[3] == ("\t", 3, 2, ["id"])
    assert got[4] == ("|", 2, 2, ["id"])
    assert got[5] == (",", 2, 0, [])
    assert got[6] == (None, 0, 0, [])
    assert got[7] == (",", 2, 2, ["k"])


def test_ingest_writes_named_files_typed_tables_and_quarantine(spark, scratch):
    paths = files.ingest_landed_files(_df(spark), os.path.join(scratch, "landed"))
    two = files.landed_table(spark, paths, "/in/", "b.txt")
    assert dict(two.dtypes) == {"id": "double", "amount": "double", "name": "string"}
    assert [tuple(r) for r in two.orderBy("id").collect()] == [(1.0, 2.5, "x"), (2.0, 3.75, "y")]
    quoted = files.landed_table(spark, paths, "/in/", "g.dat")
    assert [tuple(r) for r in quoted.orderBy("k").collect()] == [(1.0, "hello, world"), (2.0, 'say "hi"')]
    assert files.landed_table(spark, paths, "/in/", "e.csv").columns == ["only", "header"]
    q = [r["file_id"] for r in spark.read.parquet(paths["quarantine"]).collect()]
    assert q == [6]
    with open(os.path.join(paths["raw"], "%2Fin%2F", "a.csv")) as f:
        assert f.read() == BODIES[0][2]


def test_folders_with_similar_names_stay_apart(spark, scratch):
    rows = [(1, "a/b", "x.csv", "x\n1\n"), (2, "a_b", "x.csv", "x\n2\n"), (3, "a_b", "x.csv", "x\n3\n")]
    df = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, body string")
    files.write_named_files(df, scratch)
    read = lambda *p: open(os.path.join(scratch, *p)).read()
    assert read("a%2Fb", "x.csv") == "x\n1\n" and read("a_b", "x.csv") == "x\n3\n"


def test_a_line_of_very_many_quoted_fields(spark):
    n = 100_000
    body = ",".join(f"c{i}" for i in range(n)) + "\n" + ",".join(f'"{i},x"' for i in range(n)) + "\n"
    df = spark.createDataFrame([(1, "/in/", "wide.csv", body)], "file_id bigint, folder string, file_name string, body string")
    row = files.landed_file_shapes(df).first()
    assert (row["n_columns"], row["n_rows"], row["numeric_columns"]) == (n, 1, [])
    assert files.landed_cells(files.parsed_files(df)).where(f"value = '{n - 1},x'").first()["col_idx"] == n - 1


def test_column_checks_of_landed_files(spark):
    bodies = [(1, 'id,amount,note\n1,"2,5","a\n\nb"\n2,2.50,\n3,,"say ""hi"""\n4,1e1,x,beyond\n5\n'), (2, 'a,b\n"open,1\n'), (3, " \n"), (4, "only,header\n")]
    df = spark.createDataFrame([(i, "/in/", "f", b) for i, b in bodies], "file_id bigint, folder string, file_name string, body string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in files.landed_file_checks(df).collect()}
    assert got == {
        (1, 1): ("id", 5, 0, 5, True, 15.0), (1, 2): ("amount", 3, 2, 2, True, 15.0), (1, 3): ("note", 3, 2, 3, False, None),
        (4, 1): ("only", 0, 0, 0, False, None), (4, 2): ("header", 0, 0, 0, False, None)}


def _python_shape(body):
    """Brute-force reading of one landed file with the csv module."""
    import csv
    import io
    lines = [ln for ln in body.splitlines() if ln.strip() != ""]
    if not lines:
        return (None, 0, 0, [])
    judged = lines[:10]
    best, best_score = ",", 0
    for d in [",", ";", "\t", "|"]:
        counts = [ln.count(d) for ln in judged]
        score = 100 + counts[0] if counts[0] > 0 and len(set(counts)) == 1 else sum(c > 0 for c in counts)
        if score > best_score:
            best, best_score = d, score
    rows = list(csv.reader(io.StringIO("\n".join(lines)), delimiter=best, quotechar='"'))
    header, data = rows[0], rows[1:]
    numeric = []
    for i, name in enumerate(header):
        values = [r[i] for r in data if i < len(r) and r[i].strip() != ""]

        def is_number(v):
            try:
                float(v.replace(",", ".").strip())
                return True
            except ValueError:
                return False
        if values and all(is_number(v) for v in values):
            numeric.append(name)
    return (best, len(header), len(data), numeric)


def test_shapes_match_brute_force_on_landed_table(spark, sf01):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(sf01, "landed_files.parquet")).to_pylist()
    want = {r["file_id"]: _python_shape(r["body"]) for r in table}
    df = spark.read.parquet(os.path.join(sf01, "landed_files.parquet"))
    got = {r["file_id"]: (r["delimiter"], r["n_columns"], r["n_rows"], list(r["numeric_columns"]))
           for r in files.landed_file_shapes(df).collect()}
    assert got == want


def test_landed_table_is_typed(spark, scratch):
    paths = files.ingest_landed_files(_df(spark), os.path.join(scratch, "landed2"))
    t = files.landed_table(spark, paths, "/in/", "c.tsv")
    assert dict(t.dtypes) == {"id": "double", "amount": "string", "note": "string"}
    assert [r["amount"] for r in t.orderBy("id").collect()] == ["1,5", "bad"]
