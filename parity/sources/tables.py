"""Reading the tables a reconciliation works on.

Tables live as ``<base_dir>/<name>.parquet``.  The two ledger tables are read
with their declared schemas, so a drifted file fails loudly instead of being
silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the source business table.
LEDGER_SRC_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ref_code", T.StringType()),
])

# Declared schema of the warehouse copy: renamed columns, wider amount,
# load bookkeeping columns.
LEDGER_TGT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("acct_id", T.LongType()),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("currency_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("narrative", T.StringType()),
    T.StructField("ref_code", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

DECLARED_SCHEMAS = {"ledger_src": LEDGER_SRC_SCHEMA, "ledger_tgt": LEDGER_TGT_SCHEMA}

# Column pairs of the ledger reconciliation, source name -> target name.
LEDGER_PAIRS = [
    ("txn_id", "txn_id"),
    ("account_id", "acct_id"),
    ("amount", "amount"),
    ("currency", "currency_code"),
    ("status", "status"),
    ("txn_date", "txn_date"),
    ("posted_at", "posted_at"),
    ("fx_rate", "fx_rate"),
    ("branch_code", "branch_code"),
    ("memo", "narrative"),
    ("ref_code", "ref_code"),
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; ledger tables with their declared schema."""
    reader = spark.read
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def ledgers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "ledger_src"), read_table(spark, base_dir, "ledger_tgt")


def quote_identifier(name: str) -> str:
    """Backtick-quote one name part, doubling backticks inside it."""
    return "`" + name.replace("`", "``") + "`"


def qualified_name(table: str, schema: str | None = None, catalog: str | None = None) -> str:
    """``catalog.schema.table`` with each present part quoted; blank parts are
    left out, so one, two or three parts name the table."""
    parts = [p for p in (catalog, schema, table) if p is not None and p.strip() != ""]
    return ".".join(quote_identifier(p) for p in parts)


def read_catalog_table(spark: SparkSession, table: str, schema: str | None = None,
                       catalog: str | None = None) -> DataFrame:
    """A table or view of the session catalog by a one-, two- or three-part
    name."""
    return spark.table(qualified_name(table, schema, catalog))


def run_sql(spark: SparkSession, sql: str, params: dict[str, object] | None = None) -> DataFrame:
    """A parameterised query (``:name`` markers bound by Spark, never spliced
    into the text).  Date-like string parameters are cleaned first: the ISO
    'T' becomes a space and a trailing midnight is cut."""
    from parity.functions.dates import clean_date_param_py
    args = {k: clean_date_param_py(v) if isinstance(v, str) else v for k, v in (params or {}).items()}
    return spark.sql(sql, args=args)


def introspect_columns(spark: SparkSession, tables: dict[str, DataFrame], conn_id: int = 0,
                       schema_name: str = "default") -> DataFrame:
    """Column metadata of DataFrames in the shape of ``column_catalog``
    (one row per column: name, type text, nullable, ordinal), so the catalog
    operators run on live sources as well as on stored listings."""
    rows = []
    for table, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((conn_id, None, schema_name, table, "TABLE", i, f.name,
                         f.dataType.simpleString(), f.nullable, None, False))
    return spark.createDataFrame(
        rows, "conn_id bigint, catalog_name string, schema_name string, table_name string, "
              "table_kind string, ordinal int, column_name string, data_type string, "
              "is_nullable boolean, column_default string, is_primary_key boolean") \
        .withColumn("col_row_id", F.monotonically_increasing_id())
