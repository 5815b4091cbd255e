"""Can the tables of all mappings be read?  Checked before a batch of runs."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Connection types whose tables have a catalog part in their names.
CATALOG_TYPES = ["databricks", "lakehouse"]


def full_table_name(catalog: Column, schema: Column, table: Column, connection_type: Column) -> Column:
    """The quoted one-, two- or three-part name of a table.  File connections
    have the schema 'file', which is no part of the name."""
    parts = [F.when(connection_type.isin(CATALOG_TYPES), catalog), F.when(schema != "file", schema), table]
    quoted = [F.when(p != "", F.concat(F.lit("`"), F.replace(p, F.lit("`"), F.lit("``")), F.lit("`"))) for p in parts]
    return F.concat_ws(".", *quoted)


def named_table(spark: SparkSession, full_name: str, files: DataFrame) -> DataFrame:
    """The session catalog's table of that name, or ``files`` where the
    catalog does not have it."""
    try:
        return spark.table(full_name)
    except PySparkException:  # no such catalog, schema or table
        return files


def mapping_preflight(mappings: DataFrame, links: DataFrame, catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Both sides of every active mapping: full_name, problem (null if the
    table can be read) and, for the given ``tables``, the number of rows."""
    spark = mappings.sparkSession
    fields = lambda side: F.struct(F.lit(side).alias("side"), *[F.col(f"{side}_{c}").alias(c) for c in ("conn_id", "catalog", "schema", "table")])
    sides = mappings.where("is_active").select("mapping_id", F.inline(F.array(fields("source"), fields("target"))))
    known = links.select("conn_id", "connection_type", "is_active", F.lit(True).alias("connected"))
    listed = catalog.select("conn_id", F.col("schema_name").alias("schema"), F.col("table_name").alias("table"),
                            F.lit(True).alias("listed")).distinct()
    problem = (F.when(F.col("connected").isNull(), "missing_connection").when(~F.col("is_active"), "inactive_connection")
               .when(F.col("listed").isNull() & ~F.coalesce(F.col("table").isin(list(tables)), F.lit(False)), "missing_table"))
    name = full_table_name(F.col("catalog"), F.col("schema"), F.col("table"), F.col("connection_type"))
    checked = sides.join(known, "conn_id", "left").join(listed, ["conn_id", "schema", "table"], "left").select(
        "mapping_id", "side", "table", name.alias("full_name"), problem.alias("problem"))
    readable = checked.where(F.col("problem").isNull() & F.col("table").isin(list(tables)))
    counts = [named_table(spark, r.full_name, tables[r.table]).agg(F.count("*").alias("rows"))
              .select(F.lit(r.table).alias("table"), F.lit(r.full_name).alias("full_name"), "rows")
              for r in readable.select("table", "full_name").distinct().collect()]  # a name for each way to write a table's name
    rows = reduce(DataFrame.union, counts, spark.createDataFrame([], "table string, full_name string, rows long"))
    return checked.join(rows, ["table", "full_name"], "left").select(
        "mapping_id", "side", "full_name", "problem", F.when(F.col("problem").isNull(), F.col("rows")).alias("rows"))


def _preflight_sql() -> str:
    part = lambda p: f"CASE WHEN {p} <> '' THEN '`' || replace({p}, '`', '``') || '`' END"
    side = lambda s: (f"SELECT mapping_id, '{s}' AS side, {s}_conn_id AS conn_id, {s}_catalog AS c, {s}_schema AS s, {s}_table AS t "
                      "FROM recon_mappings WHERE is_active")
    return f"""
WITH m AS ({side("source")} UNION ALL {side("target")}),
p AS (SELECT m.*, concat_ws('.', CASE WHEN l.connection_type IN ('databricks', 'lakehouse') THEN {part("m.c")} END,
               CASE WHEN m.s <> 'file' THEN {part("m.s")} END, {part("m.t")}) AS full_name,
        CASE WHEN l.conn_id IS NULL THEN 'missing_connection' WHEN NOT l.is_active THEN 'inactive_connection'
             WHEN m.t NOT IN ('ledger_src', 'ledger_tgt') AND NOT EXISTS (SELECT 1 FROM column_catalog k
               WHERE k.conn_id = m.conn_id AND k.schema_name = m.s AND k.table_name = m.t) THEN 'missing_table' END AS problem
      FROM m LEFT JOIN data_links l ON l.conn_id = m.conn_id)
SELECT mapping_id, side, full_name, problem,
  CASE WHEN problem IS NULL AND t = 'ledger_src' THEN (SELECT COUNT(*) FROM ledger_src)
       WHEN problem IS NULL AND t = 'ledger_tgt' THEN (SELECT COUNT(*) FROM ledger_tgt) END AS rows
FROM p
"""


MAPPING_PREFLIGHT_SQL = _preflight_sql()
