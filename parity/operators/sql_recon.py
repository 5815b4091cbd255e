"""Comparing the results of two parameterised SQL statements, for checks that
the built-in operations cannot express."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.sources.tables import run_sql

# Rows and total amount per currency within a time span.
TOTALS = """
SELECT {currency} AS currency, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM {table}
WHERE posted_at >= CAST(:date_start AS TIMESTAMP_NTZ) AND posted_at <= CAST(:date_end AS TIMESTAMP_NTZ)
GROUP BY {currency}
"""
SOURCE_TOTALS = TOTALS.format(currency="currency", table="ledger_src")
TARGET_TOTALS = TOTALS.format(currency="currency_code", table="ledger_tgt")
SPAN = {"date_start": "2024-07-01T00:00", "date_end": "2025-06-30T14:30"}


def sql_pair_recon(tables: dict[str, DataFrame], source_sql: str = SOURCE_TOTALS, target_sql: str = TARGET_TOTALS,
                   params: dict[str, object] | None = None, keys: tuple[str, ...] = ("currency",)) -> DataFrame:
    """Run one statement per side and compare the results by ``keys``, null
    matching null: per other column ``x`` source_x and target_x, and is_match,
    true where both sides have the key with equal values.

    Both statements return the same columns and one row per key.  ``tables``
    become temporary views of those names.  ``params`` (default: ``SPAN``) are
    bound to the markers ``:name`` as values and never become SQL text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(tables.values())).sparkSession
    sides = {side: run_sql(spark, sql, SPAN if params is None else params) for side, sql in (("source", source_sql), ("target", target_sql))}
    measures = [c for c in sides["source"].columns if c not in keys]
    found = [df.select(*[F.col(k).alias(f"{side}_key_{k}") for k in keys], F.lit(True).alias(f"{side}_found"),
                       *[F.col(m).alias(f"{side}_{m}") for m in measures]) for side, df in sides.items()]
    pair = lambda c: (F.col(f"source_{c}"), F.col(f"target_{c}"))
    equal = lambda c: pair(c)[0].eqNullSafe(pair(c)[1])
    on = [equal(f"key_{k}") for k in keys]
    is_match = F.col("source_found").isNotNull() & F.col("target_found").isNotNull()
    for m in measures:
        is_match = is_match & equal(m)
    return found[0].join(found[1], on, "full").select(
        *[F.coalesce(*pair(f"key_{k}")).alias(k) for k in keys], *[c for m in measures for c in pair(m)], is_match.alias("is_match"))


SQL_PAIR_RECON_SQL = """
WITH s AS (SELECT currency, COUNT(*) AS rows, SUM(amount) AS total FROM ledger_src
           WHERE posted_at >= TIMESTAMP '2024-07-01 00:00:00' AND posted_at <= TIMESTAMP '2025-06-30 14:30:00' GROUP BY 1),
t AS (SELECT currency_code AS currency, COUNT(*) AS rows, SUM(amount) AS total FROM ledger_tgt
      WHERE posted_at >= TIMESTAMP '2024-07-01 00:00:00' AND posted_at <= TIMESTAMP '2025-06-30 14:30:00' GROUP BY 1)
SELECT COALESCE(s.currency, t.currency) AS currency, s.rows AS source_rows, t.rows AS target_rows, s.total AS source_total,
  t.total AS target_total, s.rows IS NOT NULL AND t.rows IS NOT NULL AND s.rows = t.rows AND s.total IS NOT DISTINCT FROM t.total AS is_match
FROM s FULL JOIN t ON s.currency IS NOT DISTINCT FROM t.currency
"""
