"""File connections: listing a folder's readable files, and ingesting landed
delimited text files (delimiter detection, comma-decimal numbers).

The landed files arrive as rows (folder, file name, whole body text).  All
detection and parsing are column expressions on those rows, so a million
files are a million rows processed in parallel; the per-column numeric test
is a grouped aggregate with map-side combining, so one huge file is no hot
task either.
"""

from __future__ import annotations

import re
import sys
from uuid import uuid4

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.sources.records import file_lines, whole_records

# Functions that run in tasks travel with the job: executors need pyarrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions a file connection lists, by connection type; any other
# type lists .csv files.
EXTENSIONS_BY_TYPE = {
    "csv": [".csv"],
    "parquet": [".parquet", ".parq"],
    "excel": [".xlsx", ".xls"],
    "text": [".txt"],
}
DEFAULT_EXTENSIONS = [".csv"]

# Delimiter candidates in tie-break order, and how many lines judge them.
DELIMITERS = [",", ";", "\t", "|"]
JUDGED_LINES = 10


def _ext_match(name: Column, exts: list[str]) -> Column:
    low = F.lower(name)
    cond = F.lit(False)
    for e in exts:
        cond = cond | low.endswith(e)
    return cond


def folder_file_listing(links: DataFrame, files: DataFrame) -> DataFrame:
    """Each file connection's files in its folder with a type-specific
    extension, ranked by file name (code-point order); rank 1 is the
    connection's default table."""
    from parity.operators.ordering import rank_within_groups
    l = links.where(F.col("file_path").isNotNull()).select("conn_id", "connection_type", "file_path")
    j = l.join(files.select("file_id", "folder", "file_name"), F.col("file_path") == F.col("folder"))
    ok = F.lit(False)
    known = F.lit(False)
    for t, exts in EXTENSIONS_BY_TYPE.items():
        ok = ok | ((F.col("connection_type") == t) & _ext_match(F.col("file_name"), exts))
        known = known | (F.col("connection_type") == t)
    ok = ok | (~known & _ext_match(F.col("file_name"), DEFAULT_EXTENSIONS))
    listed = j.where(ok).select("conn_id", "file_id", "file_name")
    ranked = rank_within_groups(listed, ["conn_id"], [F.col("file_name"), F.col("file_id")], "rank")
    return ranked.select("conn_id", "file_id", "file_name", F.col("rank").cast("int").alias("rank"),
                         (F.col("rank") == 1).alias("is_default"))


FOLDER_FILE_LISTING_SQL = """
WITH l AS (SELECT conn_id, connection_type, file_path FROM data_links WHERE file_path IS NOT NULL),
j AS (SELECT l.conn_id, f.file_id, f.file_name FROM l JOIN landed_files f ON f.folder = l.file_path
      WHERE CASE l.connection_type
        WHEN 'csv' THEN lower(f.file_name) LIKE '%.csv'
        WHEN 'parquet' THEN lower(f.file_name) LIKE '%.parquet' OR lower(f.file_name) LIKE '%.parq'
        WHEN 'excel' THEN lower(f.file_name) LIKE '%.xlsx' OR lower(f.file_name) LIKE '%.xls'
        WHEN 'text' THEN lower(f.file_name) LIKE '%.txt'
        ELSE lower(f.file_name) LIKE '%.csv' END)
SELECT conn_id, file_id, file_name,
  CAST(ROW_NUMBER() OVER (PARTITION BY conn_id ORDER BY file_name, file_id) AS INTEGER) AS rank,
  ROW_NUMBER() OVER (PARTITION BY conn_id ORDER BY file_name, file_id) = 1 AS is_default
FROM j
"""


def _split_fields(line: Column, delim: str) -> Column:
    """Fields of one delimited line: a delimiter inside double quotes is text,
    and a field's enclosing quotes are taken off.  Possessive repetition keeps
    the matcher from recursing on lines of many fields."""
    field = rf'{re.escape(delim)}((?:[^"{delim}]++|"[^"]*+(?:"|\z))*+)'
    parts = F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(field), F.lit(1))
    return F.transform(parts, lambda x: F.when(
        x.rlike(r'(?s)^\s*".*"\s*$'),
        F.regexp_replace(F.regexp_extract(x, r'(?s)^\s*"(.*)"\s*$', 1), '""', '"')).otherwise(x))


def _count_char(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def _counter(ch: str):
    return lambda line: _count_char(line, ch)


def _equals(value: Column):
    return lambda c: c == value


def parsed_files(files: DataFrame) -> DataFrame:
    """Per file: its non-blank lines, detected delimiter and header fields.

    Columns: file_id, file_name, folder, body, lines (array), delimiter, header."""
    lines = F.filter(F.split(F.col("body"), r"\r?\n|\r"), lambda x: x.rlike(r"\S"))
    f = files.select("file_id", "file_name", "folder", "body", lines.alias("lines"))
    judged = F.slice(F.col("lines"), 1, JUDGED_LINES)
    scores = []
    for i, d in enumerate(DELIMITERS):
        counts = F.transform(judged, _counter(d))
        first = F.try_element_at(counts, F.lit(1))
        uniform = (first > 0) & F.forall(counts, _equals(first))
        present = F.size(F.filter(counts, lambda c: c > 0))
        scores.append(F.when(uniform, F.lit(100) + first).otherwise(present).alias(f"s{i}"))
    f = f.select("*", *scores)
    best = F.greatest(*[F.col(f"s{i}") for i in range(len(DELIMITERS))])
    chosen = None
    for i, d in enumerate(DELIMITERS):
        chosen = (F.when(F.col(f"s{i}") == best, F.lit(d)) if chosen is None
                  else chosen.when(F.col(f"s{i}") == best, F.lit(d)))
    delim = F.when(F.size("lines") == 0, F.lit(None).cast("string")) \
        .when(best <= 0, F.lit(",")).otherwise(chosen)
    f = f.withColumn("delimiter", delim).drop(*[f"s{i}" for i in range(len(DELIMITERS))])
    header = F.lit(None).cast("array<string>")
    for d in DELIMITERS:
        header = F.when(F.col("delimiter") == d, _split_fields(F.try_element_at(F.col("lines"), F.lit(1)), d)) \
            .otherwise(header)
    return f.withColumn("header", header)


def split_record(line: Column, delimiter: Column) -> Column:
    """Fields of one record under the file's own delimiter."""
    out = F.lit(None).cast("array<string>")
    for d in DELIMITERS:
        out = F.when(delimiter == d, _split_fields(line, d)).otherwise(out)
    return out


def landed_cells(parsed: DataFrame) -> DataFrame:
    """Every data cell of every file: (file_id, line_no, col_idx, value)."""
    rows = parsed.where(F.size("lines") > 1).select(
        "file_id", "delimiter", F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line_no", "line"))
    return rows.select("file_id", "line_no",
                       F.posexplode(split_record(F.col("line"), F.col("delimiter"))).alias("col_idx", "value"))


def as_number_text(value: Column) -> Column:
    """The trimmed text of a number, with ',' as '.'; null for anything else,
    also for codes such as 12D that a plain cast would accept."""
    text = F.replace(F.trim(value), F.lit(","), F.lit("."))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text)


def _as_number(value: Column) -> Column:
    return as_number_text(value).try_cast("double")


def landed_file_checks(files: DataFrame) -> DataFrame:
    """Column checks of every landed file: filled, empty and distinct values
    and, for numeric columns, the total.

    Returns file_id, position (from 1), column_name, filled, empty,
    distinct_values, is_numeric and total.  Here a field in double quotes may
    also hold line breaks and blank lines.  Missing fields count as empty,
    fields beyond the header are ignored, and files without lines or with an
    unclosed quote give no rows."""
    whole = parsed_files(files).where((F.size("lines") > 0) & (_count_char(F.col("body"), '"') % 2 == 0))
    record = r'(?:[^"\r\n]++|"[^"]*+")++'
    records = F.filter(F.regexp_extract_all("body", F.lit(record), F.lit(0)), lambda x: x.rlike(r"\S"))
    own = whole.select("file_id", "delimiter", records.alias("records")).withColumn("header", split_record(F.get("records", F.lit(0)), F.col("delimiter")))
    cells = own.select("file_id", "delimiter", F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record")).select(
        "file_id", F.posexplode(split_record(F.col("record"), F.col("delimiter"))).alias("at", "value")).where("value != ''")
    # Equal values first: the checks then see each text once.
    values = cells.groupBy("file_id", "at", "value").agg(F.count("*").alias("n")).withColumn("number", _as_number(F.col("value")))
    stats = values.groupBy("file_id", "at").agg(
        F.sum("n").alias("filled"), F.count("*").alias("texts"), F.count_distinct("number").alias("numbers"),
        F.count_if(F.col("number").isNull()).alias("bad"), F.sum(F.col("number") * F.col("n")).alias("sum"))
    columns = own.select("file_id", (F.size("records") - 1).cast("long").alias("rows"), F.posexplode("header").alias("at", "column_name"))
    filled, numeric = F.coalesce("filled", F.lit(0)).cast("long"), F.coalesce(F.col("bad") == 0, F.lit(False))
    return columns.join(stats, ["file_id", "at"], "left").select(
        "file_id", (F.col("at") + 1).alias("position"), "column_name", filled.alias("filled"), (F.col("rows") - filled).alias("empty"),
        F.coalesce(F.when(numeric, F.col("numbers")).otherwise(F.col("texts")), F.lit(0)).cast("long").alias("distinct_values"),
        numeric.alias("is_numeric"), F.when(numeric, F.col("sum")).alias("total"))


def landed_file_shapes(files: DataFrame) -> DataFrame:
    """Shape of every landed file: delimiter, header field count, data line
    count and the header names of numeric columns (every non-empty value
    parses as a number once ',' becomes '.'; at least one non-empty value)."""
    parsed = parsed_files(files)
    cells = landed_cells(parsed)
    nonempty = F.trim(F.col("value")) != ""
    stats = cells.groupBy("file_id", "col_idx").agg(
        F.count_if(nonempty).alias("n_values"),
        F.count_if(nonempty & _as_number(F.col("value")).isNull()).alias("n_bad"))
    numeric = (stats.where((F.col("n_values") > 0) & (F.col("n_bad") == 0))
               .groupBy(F.col("file_id").alias("_f"))
               .agg(F.collect_list("col_idx").alias("num_idx")))
    j = parsed.join(numeric, parsed["file_id"] == numeric["_f"], "left")
    names = F.transform(
        F.array_sort(F.coalesce("num_idx", F.array().cast("array<int>"))),
        lambda i: F.try_element_at(F.col("header"), i + 1))
    has_lines = F.size("lines") > 0
    return j.select(
        "file_id", "delimiter",
        F.when(has_lines, F.size("header")).otherwise(F.lit(0)).cast("int").alias("n_columns"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("n_rows"),
        F.filter(names, lambda x: x.isNotNull()).alias("numeric_columns"))


def _folder_name(text: str) -> str:
    """A folder or file name as one path part; different names stay different."""
    return text.replace("%", "%25").replace("/", "%2F") if text not in ("", ".", "..") else "%" + text.encode().hex()


def _place(out: str, *parts: str) -> tuple[FileSystem, str]:
    target, path = FileSystem.from_uri(out)
    return target, "/".join([path.rstrip("/"), *parts])


def _put(target: FileSystem, path: str, write) -> None:
    """Write a file under another name first, so that a task that is repeated
    or runs twice never leaves half of it."""
    target.create_dir(path.rpartition("/")[0])
    draft = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    with target.open_output_stream(draft) as stream:
        write(stream)
    target.move(draft, path)


def write_named_files(files: DataFrame, out: str) -> None:
    """Write each body, as UTF-8, to a file named ``file_name`` in a directory
    standing for its ``folder`` below ``out``.  Of rows with the same folder and
    name the one with the largest file_id is written, as in a real folder."""
    newest = files.groupBy("folder", "file_name").agg(F.max("file_id").alias("file_id")).select("file_id")
    rows = files.join(newest, "file_id", "left_semi").select("folder", "file_name", "body")

    def write(batches):
        for batch in batches:
            for row in batch.to_pylist():
                target, path = _place(out, _folder_name(row["folder"] or ""), _folder_name(row["file_name"] or ""))
                _put(target, path, lambda stream: stream.write((row["body"] or "").encode()))
            yield pa.record_batch([pa.array([batch.num_rows])], names=["written"])

    rows.mapInArrow(write, "written long").agg(F.sum("written")).collect()


def _column_names(header: list[str]) -> list[str]:
    """Header names, blank ones by position and repeated ones (ignoring case)
    with their position added."""
    names, taken = [], set()
    for i, name in enumerate(header, 1):
        name = name if name.strip() else f"column_{i}"
        while name.lower() in taken:
            name = f"{name}_{i}"
        taken.add(name.lower())
        names.append(name)
    return names


def write_typed_tables(rows: DataFrame, out: str) -> None:
    """Write every landed file as a Parquet table of its own below ``out``, in
    a folder named after folder and file.

    ``rows`` has folder, file_name, header, numeric (positions of numeric
    columns, from 0), line_no and fields, one row a data line; null fields
    stand for a file with a header only.  Numeric columns are doubles, all
    others text; missing fields are null and fields beyond the header left
    out.  Rows arrive in ranges, so that a large file is written by many tasks."""
    def write(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            groups: dict[tuple, list] = {}
            for row in batch.to_pylist():
                groups.setdefault((row["folder"], row["file_name"]), []).append(row)
            for (folder, name), own in groups.items():
                lines = [r["fields"] for r in own if r["fields"] is not None]
                columns = []
                for i in range(len(own[0]["header"])):
                    cells = [f[i] if i < len(f) else None for f in lines]
                    if i in own[0]["numeric"]:
                        columns.append(pa.array([float(c.replace(",", ".")) if c and c.strip() else None for c in cells], pa.float64()))
                    else:
                        columns.append(pa.array(cells, pa.string()))
                table = pa.table(columns, names=_column_names(own[0]["header"]))
                target, path = _place(out, _folder_name(folder or ""), _folder_name(name or ""), f"part-{part:05}-{number:05}.parquet")
                _put(target, path, lambda stream: parquet.write_table(table, stream))
            yield pa.record_batch([pa.array([batch.num_rows])], names=["written"])

    rows.mapInArrow(write, "written long").agg(F.sum("written")).collect()


def ingest_landed_files(files: DataFrame, out_dir: str) -> dict[str, str]:
    """Land every file and write its contents as typed tables.

    * ``raw``: each body in a file of its own name, in a directory standing for
      its folder (what a file connection would read);
    * ``tables``: a Parquet table for each file, numeric columns as doubles; a
      column stays text when any value fails to parse;
    * ``quarantine``: files without any non-blank line, with the reason;
    * ``shapes``: what :func:`landed_file_shapes` returns.

    Returns the paths.  ``out_dir`` must be a new folder: nothing stored is
    ever overwritten."""
    paths = {k: f"{out_dir}/{k}" for k in ("raw", "tables", "quarantine", "shapes")}
    parsed = parsed_files(files)
    landed_file_shapes(files).write.mode("errorifexists").parquet(paths["shapes"])
    write_named_files(files, paths["raw"])
    shapes = files.sparkSession.read.parquet(paths["shapes"]).select("file_id", "numeric_columns")
    lines = parsed.where(F.size("lines") > 0).join(shapes, "file_id")
    numeric = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: F.array_contains("numeric_columns", F.get("header", i)))
    rows = lines.select("file_id", "folder", "file_name", "header", numeric.alias("numeric"), "delimiter",
                        F.posexplode_outer(F.slice("lines", F.lit(2), F.size("lines"))).alias("line_no", "line"))
    fields = rows.select("file_id", "folder", "file_name", "header", "numeric", "line_no", split_record(F.col("line"), F.col("delimiter")).alias("fields"))
    write_typed_tables(fields.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no"), paths["tables"])
    (parsed.where(F.size("lines") == 0)
     .select("file_id", "folder", "file_name", F.lit("file has no lines").alias("reason"))
     .write.mode("errorifexists").parquet(paths["quarantine"]))
    return paths


def landed_table(spark, paths: dict[str, str], folder: str, file_name: str) -> DataFrame:
    """One ingested file as a table with its inferred column types."""
    return spark.read.parquet("/".join([paths["tables"], _folder_name(folder), _folder_name(file_name)]))


def detect_delimiter(spark, path: str) -> str:
    """Delimiter of a delimited text file, judged on its first ten non-blank
    lines by the same rule as the landed files.  Only those lines are read:
    the text scan stops once ten non-blank lines are found."""
    head = (spark.read.text(path).where(F.col("value").rlike(r"\S")).limit(JUDGED_LINES)
            .agg(F.collect_list("value").alias("lines")).first()["lines"])
    best, best_score = ",", 0
    for d in DELIMITERS:
        counts = [line.count(d) for line in head]
        uniform = bool(counts) and counts[0] > 0 and all(c == counts[0] for c in counts)
        score = 100 + counts[0] if uniform else sum(1 for c in counts if c > 0)
        if score > best_score:
            best, best_score = d, score
    return best


def read_delimited(spark, path: str, sep: str | None = None) -> DataFrame:
    """Read a delimited text file (.csv, .txt or any other extension) with a
    header line: the delimiter is detected when not given, blank lines are
    skipped, quoted fields may hold line breaks, a large file is read by many
    tasks, and each column whose every non-empty value parses as a number
    once ',' becomes '.' is turned into a double.  The numeric test is one
    aggregate over all columns (two counts per column)."""
    delim = sep or detect_delimiter(spark, path)
    records = whole_records(file_lines(spark, path))
    top = records.orderBy("file", "piece", "line").limit(1).select("file", "piece", "line", _split_fields(F.col("record"), delim).alias("header")).first()
    if top is None:
        return spark.createDataFrame([], "value string").drop("value")
    first = records.groupBy("file").agg(F.min(F.struct("piece", "line")).alias("top"))
    rows = records.join(F.broadcast(first), "file").where(F.struct("piece", "line") != F.col("top"))  # a row for each file
    rows = rows.select(_split_fields(F.col("record"), delim).alias("fields"))
    df = rows.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(_column_names(top["header"]))])
    stats = df.agg(*[
        F.count_if(F.trim(F.col(f"`{c}`")) != "").alias(f"n{i}") for i, c in enumerate(df.columns)
    ], *[
        F.count_if((F.trim(F.col(f"`{c}`")) != "") & _as_number(F.col(f"`{c}`")).isNull()).alias(f"b{i}")
        for i, c in enumerate(df.columns)
    ]).first()
    out = []
    for i, c in enumerate(df.columns):
        numeric = stats[f"n{i}"] > 0 and stats[f"b{i}"] == 0
        out.append(_as_number(F.col(f"`{c}`")).alias(c) if numeric else F.col(f"`{c}`"))
    return df.select(*out)


def list_folder(spark, folder: str, connection_type: str) -> DataFrame:
    """Files of a folder readable by a file connection of the given type,
    sorted by name, rank 1 being the default table.  Only file metadata is
    read (the content column of the binary-file source is pruned)."""
    exts = EXTENSIONS_BY_TYPE.get(connection_type, DEFAULT_EXTENSIONS)
    files_df = (spark.read.format("binaryFile").load(folder)
                .select("path", "length", "modificationTime")
                .withColumn("file_name", F.element_at(F.split("path", "/"), -1)))
    listed = files_df.where(_ext_match(F.col("file_name"), exts))
    from pyspark.sql import Window
    w = Window.orderBy("file_name")  # one folder's listing: bounded by the folder size
    return listed.select("file_name", "path", "length", "modificationTime",
                         F.row_number().over(w).alias("rank")).withColumn("is_default", F.col("rank") == 1)
