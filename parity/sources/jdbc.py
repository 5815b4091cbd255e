"""Relational database connections read through Spark's JDBC source.

A connection row (``data_links``) gives type, host, port, database and user.
From it we build the JDBC URL and driver class and read a table in parallel:
``partitionColumn`` with lower/upper bounds splits the scan into
``numPartitions`` range queries, each run by one task, and ``fetchsize``
bounds the rows per round trip.  Filters and simple aggregates on the
DataFrame are pushed into the database's WHERE and GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default ports and driver classes of the supported database types.
DEFAULT_PORTS = {"postgresql": 5432, "mysql": 3306, "db2": 50000, "oracle": 1521,
                 "lakehouse": 443, "databricks": 443}
DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
    "db2": "com.ibm.db2.jcc.DB2Driver",
    "oracle": "oracle.jdbc.OracleDriver",
    "lakehouse": "io.trino.jdbc.TrinoDriver",
    "databricks": "com.databricks.client.jdbc.Driver",
}
FILE_TYPES = ["csv", "parquet", "text", "excel"]
FETCH_SIZE = 100_000


def jdbc_url(conn_type: Column, host: Column, port: Column, database: Column) -> Column:
    """JDBC URL of a connection (null for file connections)."""
    p = port.cast("string")
    for t, default in DEFAULT_PORTS.items():
        p = F.when((conn_type == t) & port.isNull(), F.lit(str(default))).otherwise(p)
    hp = F.concat(host, F.lit(":"), p)
    db = F.coalesce(database, F.lit(""))
    return (F.when(conn_type == "postgresql", F.concat(F.lit("jdbc:postgresql://"), hp, F.lit("/"), db))
            .when(conn_type == "mysql", F.concat(F.lit("jdbc:mysql://"), hp, F.lit("/"), db))
            .when(conn_type == "db2", F.concat(F.lit("jdbc:db2://"), hp, F.lit("/"), db))
            .when(conn_type == "oracle", F.concat(F.lit("jdbc:oracle:thin:@//"), hp, F.lit("/"), db))
            .when(conn_type == "lakehouse", F.concat(F.lit("jdbc:trino://"), hp, F.lit("/"), db))
            .when(conn_type == "databricks",
                  F.concat(F.lit("jdbc:databricks://"), hp, F.lit("/default"))))


def jdbc_scan_plans(links: DataFrame, num_partitions: int = 64) -> DataFrame:
    """For every active database connection: URL, driver class and the
    parallel-read options a scan of one of its tables uses."""
    d = F.lit(None).cast("string")
    for t, cls in DRIVERS.items():
        d = F.when(F.col("connection_type") == t, F.lit(cls)).otherwise(d)
    return (links.where(~F.col("connection_type").isin(FILE_TYPES))
            .select("conn_id", "name", "connection_type",
                    jdbc_url(F.col("connection_type"), F.col("host"), F.col("port"),
                             F.col("database_name")).alias("url"),
                    F.coalesce(F.col("driver"), d).alias("driver"),
                    F.lit(num_partitions).alias("num_partitions"),
                    F.lit(FETCH_SIZE).alias("fetch_size"),
                    "is_active"))


def read_jdbc(spark: SparkSession, url: str, table: str, driver: str | None = None,
              user: str | None = None, password: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 64,
              fetch_size: int = FETCH_SIZE) -> DataFrame:
    """Read one table in parallel.  When a numeric ``partition_column`` is
    given without bounds, the bounds are fetched first with a pushed-down
    MIN/MAX query (one row)."""
    base = {"url": url, "fetchsize": str(fetch_size), "pushDownAggregate": "true",
            "pushDownPredicate": "true"}
    if driver:
        base["driver"] = driver
    if user:
        base["user"] = user
    if password:
        base["password"] = password
    if partition_column and (lower_bound is None or upper_bound is None):
        bounds = (spark.read.format("jdbc").options(**base)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}").load().first())
        lower_bound, upper_bound = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(**base).option("dbtable", table)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def _scan_plans_sql() -> str:
    ports = " ".join(f"WHEN '{t}' THEN '{p}'" for t, p in DEFAULT_PORTS.items())
    drivers = " ".join(f"WHEN '{t}' THEN '{d}'" for t, d in DRIVERS.items())
    hp = f"host || ':' || COALESCE(CAST(port AS VARCHAR), CASE connection_type {ports} END)"
    db = "COALESCE(database_name, '')"
    files = ", ".join(f"'{t}'" for t in FILE_TYPES)
    return f"""
SELECT conn_id, name, connection_type,
  CASE connection_type
    WHEN 'postgresql' THEN 'jdbc:postgresql://' || {hp} || '/' || {db}
    WHEN 'mysql' THEN 'jdbc:mysql://' || {hp} || '/' || {db}
    WHEN 'db2' THEN 'jdbc:db2://' || {hp} || '/' || {db}
    WHEN 'oracle' THEN 'jdbc:oracle:thin:@//' || {hp} || '/' || {db}
    WHEN 'lakehouse' THEN 'jdbc:trino://' || {hp} || '/' || {db}
    WHEN 'databricks' THEN 'jdbc:databricks://' || {hp} || '/default' END AS url,
  COALESCE(driver, CASE connection_type {drivers} END) AS driver,
  64 AS num_partitions, {FETCH_SIZE} AS fetch_size, is_active
FROM data_links WHERE connection_type NOT IN ({files})
"""


JDBC_SCAN_PLANS_SQL = _scan_plans_sql()
