"""Records of delimited text whose quoted fields may hold line breaks.

Whether a line begins inside a quoted field depends on every line before it,
so a plain reader must go through a file from its start.  Here many tasks read
pieces of a file, each counting its quotes; a running sum over the pieces then
tells in which state each of them begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines of one piece of a text that comes from a table.
PIECE_LINES = 10_000
# After a line feed, or after a carriage return that stands alone.
_BREAK = r"(?<=\n)|(?<=\r)(?!\n)"


def body_lines(files: DataFrame, key: str = "file_id", body: str = "body") -> DataFrame:
    """Every line of texts held in a table, with its line break: file (the
    ``key``), piece, line (its place) and text."""
    lines = files.select(F.col(key).alias("file"), F.posexplode(F.split(body, _BREAK)).alias("line", "text"))
    return lines.select("file", F.floor(F.col("line") / PIECE_LINES).alias("piece"), F.col("line").cast("long").alias("line"), "text")


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``, as :func:`body_lines` gives
    them.  Spark cuts large files into pieces, one for each task."""
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"), F.concat("value", F.lit("\n")).alias("text"))
    # A line feed never splits a line again, but carriage returns may.
    return read.select("file", "piece", F.posexplode(F.split("text", _BREAK)).alias("part", "text"), "line").where("part = 0 or text != ''").select(
        "file", "piece", F.struct("line", "part").alias("line"), "text")


def _quotes(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).cast("long")


def whole_records(lines: DataFrame) -> DataFrame:
    """The records of every file: file, piece and line of their start, and
    record, without its line break.

    Records of white space only are left out, line breaks inside double quotes
    belong to the field, and a file whose last quote stays open gives no
    records.  Only records of several lines are put together by a shuffle of
    their own; one record has to fit into a task."""
    in_order = Window.partitionBy("file").orderBy("piece")
    pieces = lines.groupBy("file", "piece").agg(F.sum(_quotes(F.col("text")) % 2).alias("odd"))
    # One row for each piece, so the list of even a huge file is short.
    pieces = pieces.select("file", "piece", (F.sum("odd").over(in_order) - F.col("odd")).alias("carried"),
                           F.sum("odd").over(Window.partitionBy("file")).alias("all")).where("all % 2 = 0").drop("all")
    before = F.sum("odd").over(Window.partitionBy("file", "piece").orderBy("line")) - F.col("odd")
    state = (lines.withColumn("odd", _quotes(F.col("text")) % 2).withColumn("before", before).join(pieces, ["file", "piece"])
             .withColumn("before", F.col("before") + F.col("carried")))
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    single = state.where(alone).select("file", "piece", "line", F.col("text").alias("record"))
    # Lines with an odd number of quotes open and close records in turn, so half their number names the record.
    parts = state.where(~alone).groupBy("file", F.floor(F.col("before") / 2).alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("piece", "line", "text"))).alias("parts"))
    first = F.get("parts", F.lit(0))
    joined = parts.select("file", first["piece"].alias("piece"), first["line"].alias("line"), F.concat_ws("", "parts.text").alias("record"))
    return single.union(joined).withColumn("record", F.regexp_replace("record", r"[\r\n]+\z", "")).where(F.col("record").rlike(r"\S"))
