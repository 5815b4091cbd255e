"""Landed files against the source ledger: deliveries that never reached it,
or reached it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.dates import as_timestamp
from parity.sources.files import as_number_text, parsed_files, split_record, write_typed_tables
from parity.sources.records import body_lines, whole_records

# Numbers of any ledger column, exactly.
_EXACT = "decimal(38,12)"


def _reads_as(text: Column, value: Column, dtype: T.DataType) -> Column:
    """Whether a landed text stands for the ledger's value; text that the
    column's type can't hold stands for none."""
    if isinstance(dtype, T.StringType):
        return text == value
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return as_timestamp(F.trim(text)) == value.cast("timestamp_ntz")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        special = F.when(F.lower(F.trim(text)).rlike(r"^([+-]?inf(inity)?|nan)$"), F.trim(text).try_cast("double"))
        return F.coalesce(as_number_text(text).try_cast("double"), special) == value
    return as_number_text(text).try_cast(_EXACT) == value.cast(_EXACT)


def landed_records(files: DataFrame) -> DataFrame:
    """Every record of every landed file: file_id, piece, line and fields.  The
    first record of a file is its header."""
    shapes = parsed_files(files).where("delimiter is not null").select(F.col("file_id").alias("file"), "delimiter")
    records = whole_records(body_lines(files)).join(shapes, "file")
    return records.select(F.col("file").alias("file_id"), "piece", "line", split_record(F.col("record"), F.col("delimiter")).alias("fields"))


def _headers(records: DataFrame) -> DataFrame:
    place = F.struct("piece", "line")
    return records.groupBy("file_id").agg(F.min_by("fields", place).alias("header"), F.min(place).alias("top"))


def landed_ledger_recon(files: DataFrame, ledger: DataFrame, out_dir: str, key: str = "txn_id") -> DataFrame:
    """How the records of every landed file agree with the ledger, for each
    ledger column that the file has: file_id, column_name, compared, differing.

    Header names meet ledger columns whatever their case and surrounding
    spaces; of repeated names the first counts.  For the key, all records are
    compared and those that the ledger lacks differ; for other columns, the
    records that it has.  An empty or missing field equals null and empty text.
    Repeated records count each time.

    Stores below the new folder ``out_dir``: ``tables`` (a typed table for each
    file), ``quarantine`` (files that can't be compared, with the reason) and
    ``missing`` (records that the ledger lacks)."""
    spark = files.sparkSession
    landed_records(files).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    headers = _headers(records)
    names = F.transform("header", lambda n: F.lower(F.trim(n)))
    places = headers.select("file_id", "header", "top", F.struct(*[
        F.nullif(F.array_position(names, F.lit(f.name.lower())), F.lit(0)).cast("int").alias(f.name) for f in ledger.schema]).alias("at"))
    known = places.where(F.col("at")[key].isNotNull())
    _set_aside(files, places, key).write.parquet(f"{out_dir}/quarantine")

    rows = records.join(known, "file_id").where(F.struct("piece", "line") != F.col("top"))
    _write_tables(files, rows, known, f"{out_dir}/tables")

    field = lambda name: F.try_element_at("fields", F.coalesce(F.col("at")[name], F.lit(1)))
    number = as_number_text(field(key)).try_cast(_EXACT)
    found = rows.withColumn("id", F.when(number == F.floor(number), number.try_cast("long"))).join(
        ledger.select(F.col(key).alias("id"), F.struct(*ledger.columns).alias("own")).where("id is not null"), "id", "left")
    found.where("own is null").select("file_id", "header", "fields").write.parquet(f"{out_dir}/missing")

    held = F.col("own").isNotNull()
    counts = [F.count("*").alias("n"), F.count_if(held).alias("held")]
    for f in ledger.schema:
        text, value = field(f.name), F.col("own")[f.name]
        blank = value.isNull() | (value == "") if isinstance(f.dataType, T.StringType) else value.isNull()
        same = F.when(F.coalesce(text, F.lit("")) == "", blank).otherwise(F.coalesce(_reads_as(text, value, f.dataType), F.lit(False)))
        counts.append(F.count_if(~held if f.name == key else held & ~same).alias(f"differing_{f.name}"))
    counted = known.select("file_id", "at").join(found.groupBy("file_id").agg(*counts), "file_id", "left")
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.col("at")[f.name].isNotNull().alias("present"),
                        F.coalesce(F.col("n" if f.name == key else "held"), F.lit(0)).alias("compared"),
                        F.coalesce(F.col(f"differing_{f.name}"), F.lit(0)).alias("differing")) for f in ledger.schema]
    return counted.select("file_id", F.inline(F.array(*columns))).where("present").drop("present")


def _set_aside(files: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """Files that can't be compared, with the reason."""
    seen = places.select("file_id", F.col("at")[key].isNotNull().alias("has_key"))
    reason = F.when(~F.coalesce("body", F.lit("")).rlike(r"\S"), "file has no lines").when(F.col("has_key").isNull(), "a quote stays open").otherwise(f"no column {key}")
    return files.join(seen, "file_id", "left").where("has_key is null or not has_key").select("file_id", "folder", "file_name", reason.alias("reason"))


def _write_tables(files: DataFrame, rows: DataFrame, known: DataFrame, out: str) -> None:
    """A typed table for each file: columns of numbers only are doubles."""
    cells = rows.select("file_id", F.posexplode("fields").alias("i", "value")).where(F.trim("value") != "")
    numeric = (cells.groupBy("file_id", "i").agg(F.count_if(as_number_text(F.col("value")).isNull()).alias("bad")).where("bad = 0")
               .groupBy("file_id").agg(F.collect_list("i").alias("numeric")))
    named = files.select("file_id", "folder", "file_name").join(known.select("file_id", "header"), "file_id").join(numeric, "file_id", "left")
    named = named.withColumn("numeric", F.coalesce("numeric", F.array().cast("array<int>")))
    # Files without records keep one row without fields, so that their table has its columns.
    table = named.join(rows.select("file_id", "piece", "line", "fields"), "file_id", "left")
    write_typed_tables(table.withColumnRenamed("line", "line_no").repartitionByRange("file_id", "piece", "line_no")
                       .sortWithinPartitions("file_id", "piece", "line_no"), out)
