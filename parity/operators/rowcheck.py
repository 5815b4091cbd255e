"""Row-level comparison of a source and a target table.

Spark has no stable row order, so every comparison states how rows are
paired: by key (a join), as multisets (group, count, compare counts) or by
position under a stated sort (a distributed index, see
:mod:`parity.operators.ordering`).  Per-side predicates (pattern, contains)
need no pairing at all: both sides are tagged and unioned into a single
aggregate, so they cost one scan each and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions import checksum
from parity.functions.text import (
    DEFAULT_ROW_PATTERN, DEFAULT_SUBSTRING, anchored_at_start, contains_literal,
    timestamp_seconds_text,
)
from parity.operators.ordering import with_row_index


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- keyed

def row_ci_keyed(source: DataFrame, target: DataFrame, key: str = "txn_id",
                 source_col: str = "status", target_col: str = "status") -> DataFrame:
    """Ids whose value differs ignoring case (spaces still matter), or that
    exist on one side only.  Repeated target rows of an id are reduced to
    their distinct values before the join, so the join stays one-to-few."""
    s = source.select(_q(key).alias("k"), _q(source_col).alias("sv")) \
        .groupBy("k").agg(F.min("sv").alias("sv"), F.count(F.lit(1)).alias("_sn"))
    t = target.select(_q(key).alias("k"), _q(target_col).alias("tv")).distinct()
    differs = ~F.lower(F.col("sv")).eqNullSafe(F.lower(F.col("tv")))
    t = t.withColumn("_tp", F.lit(True))
    j = s.join(t, "k", "full_outer")
    both = F.col("_sn").isNotNull() & F.col("_tp").isNotNull()
    g = j.groupBy("k").agg(
        F.max(F.col("_sn").isNotNull()).alias("in_s"),
        F.max(F.col("_tp").isNotNull()).alias("in_t"),
        F.first("sv", ignorenulls=True).alias("sv"),
        F.min(F.when(both & differs, F.col("tv"))).alias("tdiff"),
        F.count_if(both & differs).alias("ndiff"),
        F.min("tv").alias("tmin"),
    )
    kind = (F.when(~F.col("in_t"), F.lit("missing_in_target"))
            .when(~F.col("in_s"), F.lit("missing_in_source"))
            .when(F.col("ndiff") > 0, F.lit("mismatch")))
    return (g.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(F.col("k").alias(key), "kind",
                    F.col("sv").alias("source_status"),
                    F.when(F.col("kind") == "mismatch", F.col("tdiff"))
                    .when(F.col("kind") == "missing_in_source", F.col("tmin"))
                    .alias("target_status")))


ROW_CI_KEYED_SQL = """
WITH s AS (SELECT txn_id, MIN(status) AS sv FROM ledger_src GROUP BY txn_id),
t AS (SELECT DISTINCT txn_id, status AS tv FROM ledger_tgt),
j AS (SELECT COALESCE(s.txn_id, t.txn_id) AS txn_id, s.txn_id IS NOT NULL AS in_s, t.txn_id IS NOT NULL AS in_t,
        s.sv, t.tv, s.txn_id IS NOT NULL AND t.txn_id IS NOT NULL AND lower(s.sv) IS DISTINCT FROM lower(t.tv) AS d
      FROM s FULL OUTER JOIN t ON s.txn_id = t.txn_id),
g AS (SELECT txn_id, bool_or(in_s) AS in_s, bool_or(in_t) AS in_t, MIN(sv) AS sv,
        MIN(CASE WHEN d THEN tv END) AS tdiff, COUNT(*) FILTER (WHERE d) AS nd, MIN(tv) AS tmin
      FROM j GROUP BY txn_id)
SELECT txn_id,
  CASE WHEN NOT in_t THEN 'missing_in_target' WHEN NOT in_s THEN 'missing_in_source' ELSE 'mismatch' END AS kind,
  sv AS source_status,
  CASE WHEN NOT in_t THEN NULL WHEN NOT in_s THEN tmin ELSE tdiff END AS target_status
FROM g WHERE NOT in_t OR NOT in_s OR nd > 0
"""


# ---------------------------------------------------------------- multiset

def row_ci_multiset(source: DataFrame, target: DataFrame, source_col: str = "status",
                    target_col: str = "status") -> DataFrame:
    """Lower-cased values whose row counts differ between the sides; null is
    a value of its own.  Both sides are tagged and unioned, then grouped once
    by value: one shuffle carrying partially aggregated counts, no join."""
    both = (source.select(F.lower(_q(source_col)).alias("value"), F.lit(True).alias("is_s"))
            .unionByName(target.select(F.lower(_q(target_col)).alias("value"),
                                       F.lit(False).alias("is_s"))))
    g = both.groupBy("value").agg(F.count_if("is_s").alias("source_count"),
                                  F.count_if(~F.col("is_s")).alias("target_count"))
    return (g.withColumn("delta", F.col("source_count") - F.col("target_count"))
            .where(F.col("delta") != 0))


ROW_CI_MULTISET_SQL = """
WITH s AS (SELECT lower(status) AS v, COUNT(*) AS sc FROM ledger_src GROUP BY 1),
t AS (SELECT lower(status) AS v, COUNT(*) AS tc FROM ledger_tgt GROUP BY 1)
SELECT COALESCE(s.v, t.v) AS value, COALESCE(sc, 0) AS source_count, COALESCE(tc, 0) AS target_count,
  COALESCE(sc, 0) - COALESCE(tc, 0) AS delta
FROM s FULL OUTER JOIN t ON s.v IS NOT DISTINCT FROM t.v
WHERE COALESCE(sc, 0) <> COALESCE(tc, 0)
"""


# ---------------------------------------------------------------- per-side predicates

def _side_predicate_summary(source: DataFrame, target: DataFrame, key: str,
                            passes_s: Column, passes_t: Column) -> DataFrame:
    both = (source.select(F.lit(True).alias("is_s"), _q(key).alias("k"),
                          F.coalesce(passes_s, F.lit(False)).alias("ok"))
            .unionByName(target.select(F.lit(False).alias("is_s"), _q(key).alias("k"),
                                       F.coalesce(passes_t, F.lit(False)).alias("ok"))))
    is_s, ok = F.col("is_s"), F.col("ok")
    row = both.agg(
        F.count_if(is_s).alias("source_rows"),
        F.count_if(~is_s).alias("target_rows"),
        F.count_if(is_s & ~ok).alias("source_fail"),
        F.count_if(~is_s & ~ok).alias("target_fail"),
        F.min(F.when(is_s & ~ok, F.col("k"))).alias("first_source_fail"),
        F.min(F.when(~is_s & ~ok, F.col("k"))).alias("first_target_fail"),
    )
    return row.withColumn(
        "is_match", (F.col("source_fail") == 0) & (F.col("target_fail") == 0)
        & (F.col("source_rows") == F.col("target_rows")))


def row_pattern(source: DataFrame, target: DataFrame, source_col: str = "status",
                target_col: str = "status", pattern: str | None = None,
                key: str = "txn_id") -> DataFrame:
    """Every row on both sides must match ``pattern`` from its first
    character; null fails.  Fail counts and first failing key per side."""
    pat = anchored_at_start(pattern if pattern and pattern.strip() else DEFAULT_ROW_PATTERN)
    return _side_predicate_summary(source, target, key, _q(source_col).rlike(pat),
                                   _q(target_col).rlike(pat))


def row_contains(source: DataFrame, target: DataFrame, source_col: str = "memo",
                 target_col: str = "narrative", needle: str = DEFAULT_SUBSTRING,
                 key: str = "txn_id") -> DataFrame:
    """Every row on both sides must contain ``needle`` literally; null fails."""
    return _side_predicate_summary(source, target, key, contains_literal(_q(source_col), needle),
                                   contains_literal(_q(target_col), needle))


ROW_PATTERN_SQL = r"""
WITH b AS (
  SELECT TRUE AS is_s, txn_id AS k, COALESCE(regexp_matches(status, '^(?:^[a-zA-Z	

 ]+$)'), FALSE) AS ok
  FROM ledger_src
  UNION ALL SELECT FALSE, txn_id, COALESCE(regexp_matches(status, '^(?:^[a-zA-Z	

 ]+$)'), FALSE)
  FROM ledger_tgt)
SELECT COUNT(*) FILTER (WHERE is_s) AS source_rows, COUNT(*) FILTER (WHERE NOT is_s) AS target_rows,
  COUNT(*) FILTER (WHERE is_s AND NOT ok) AS source_fail, COUNT(*) FILTER (WHERE NOT is_s AND NOT ok) AS target_fail,
  MIN(CASE WHEN is_s AND NOT ok THEN k END) AS first_source_fail,
  MIN(CASE WHEN NOT is_s AND NOT ok THEN k END) AS first_target_fail,
  COUNT(*) FILTER (WHERE is_s AND NOT ok) = 0 AND COUNT(*) FILTER (WHERE NOT is_s AND NOT ok) = 0
    AND COUNT(*) FILTER (WHERE is_s) = COUNT(*) FILTER (WHERE NOT is_s) AS is_match
FROM b
"""


ROW_CONTAINS_SQL = """
WITH b AS (
  SELECT TRUE AS is_s, txn_id AS k, COALESCE(strpos(memo, ' ') > 0, FALSE) AS ok FROM ledger_src
  UNION ALL SELECT FALSE, txn_id, COALESCE(strpos(narrative, ' ') > 0, FALSE) FROM ledger_tgt)
SELECT COUNT(*) FILTER (WHERE is_s) AS source_rows, COUNT(*) FILTER (WHERE NOT is_s) AS target_rows,
  COUNT(*) FILTER (WHERE is_s AND NOT ok) AS source_fail, COUNT(*) FILTER (WHERE NOT is_s AND NOT ok) AS target_fail,
  MIN(CASE WHEN is_s AND NOT ok THEN k END) AS first_source_fail,
  MIN(CASE WHEN NOT is_s AND NOT ok THEN k END) AS first_target_fail,
  COUNT(*) FILTER (WHERE is_s AND NOT ok) = 0 AND COUNT(*) FILTER (WHERE NOT is_s AND NOT ok) = 0
    AND COUNT(*) FILTER (WHERE is_s) = COUNT(*) FILTER (WHERE NOT is_s) AS is_match
FROM b
"""


# ---------------------------------------------------------------- first failures

def row_first_failures(source: DataFrame, target: DataFrame, n: int = 10, key: str = "txn_id",
                       source_col: str = "amount", target_col: str = "amount") -> DataFrame:
    """The ``n`` smallest source keys whose value differs from some target
    row of the same key (null-safe), or that have no target row; with their
    1-based row number in key order and the smallest differing target value."""
    s = source.select(_q(key).alias("k"), _q(source_col).alias("sv"))
    t = target.select(_q(key).alias("k"), _q(target_col).alias("tv")).distinct() \
        .withColumn("_tp", F.lit(True))
    j = s.join(t, "k", "left")
    differs = F.col("_tp").isNull() | ~F.col("sv").eqNullSafe(F.col("tv"))
    failing = (j.where(differs)
               .groupBy("k").agg(F.first("sv").alias("sv"), F.min("tv").alias("tv")))
    top = failing.orderBy("k").limit(n)
    found = top.collect()
    keys = F.array(*[F.lit(r["k"]) for r in found]).cast(T.ArrayType(s.schema["k"].dataType))
    # Row numbers follow from how many source rows lie between the failing keys: one count, no sort of the source.
    between = dict(s.groupBy(F.size(F.filter(keys, lambda x: x <= F.col("k")))).count().collect()) if found else {}
    rows = [(r["k"], 1 + sum(between.get(b, 0) for b in range(i + 1)), r["sv"], r["tv"]) for i, r in enumerate(found)]
    kinds = [top.schema[c].dataType for c in ("k", "sv", "tv")]
    return source.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField(key, kinds[0]), T.StructField("row_number", T.LongType()),
        T.StructField("source_amount", kinds[1]), T.StructField("target_amount", kinds[2])]))


ROW_FIRST_FAILURES_SQL = """
WITH s AS (SELECT txn_id, amount, ROW_NUMBER() OVER (ORDER BY txn_id) AS rn FROM ledger_src),
t AS (SELECT DISTINCT txn_id, amount FROM ledger_tgt),
j AS (SELECT s.txn_id, s.rn, s.amount AS sv, t.amount AS tv, t.txn_id IS NULL AS missing
      FROM s LEFT JOIN t ON s.txn_id = t.txn_id)
SELECT txn_id, rn AS row_number, MIN(sv) AS source_amount, MIN(tv) AS target_amount
FROM j WHERE missing OR sv IS DISTINCT FROM tv
GROUP BY txn_id, rn ORDER BY txn_id LIMIT 10
"""


# ---------------------------------------------------------------- ordered

def row_ordered_compare(source: DataFrame, target: DataFrame,
                        source_order: list[str] | None = None,
                        target_order: list[str] | None = None,
                        source_col: str = "status", target_col: str = "status") -> DataFrame:
    """Pair row i of the source with row i of the target under the stated
    orders and count positions whose lower-cased values differ."""
    so = source_order or ["txn_id"]
    to = target_order or ["txn_id", "status", "load_ts", "batch_id"]
    s = with_row_index(source.select(*[_q(c) for c in dict.fromkeys(so + [source_col])]),
                       [_q(c) for c in so], "i") \
        .select("i", F.lower(_q(source_col)).alias("sv"))
    t = with_row_index(target.select(*[_q(c) for c in dict.fromkeys(to + [target_col])]),
                       [_q(c) for c in to], "i") \
        .select(F.col("i").alias("j"), F.lower(_q(target_col)).alias("tv"))
    joined = s.join(t, s["i"] == t["j"], "full_outer")
    paired = F.col("i").isNotNull() & F.col("j").isNotNull()
    bad = paired & ~F.col("sv").eqNullSafe(F.col("tv"))
    return joined.agg(
        F.count("i").alias("source_rows"),
        F.count("j").alias("target_rows"),
        F.count_if(bad).alias("mismatches"),
        F.min(F.when(bad, F.col("i"))).alias("first_mismatch"),
    ).withColumn("is_match", (F.col("source_rows") == F.col("target_rows"))
                 & (F.col("mismatches") == 0))


ROW_ORDERED_COMPARE_SQL = """
WITH s AS (SELECT ROW_NUMBER() OVER (ORDER BY txn_id) AS i, lower(status) AS v FROM ledger_src),
t AS (SELECT ROW_NUMBER() OVER (ORDER BY txn_id, status, load_ts, batch_id) AS i, lower(status) AS v FROM ledger_tgt)
SELECT (SELECT COUNT(*) FROM s) AS source_rows, (SELECT COUNT(*) FROM t) AS target_rows,
  COUNT(*) FILTER (WHERE s.v IS DISTINCT FROM t.v) AS mismatches,
  MIN(CASE WHEN s.v IS DISTINCT FROM t.v THEN s.i END) AS first_mismatch,
  (SELECT COUNT(*) FROM s) = (SELECT COUNT(*) FROM t) AND COUNT(*) FILTER (WHERE s.v IS DISTINCT FROM t.v) = 0 AS is_match
FROM s JOIN t ON s.i = t.i
"""


# ---------------------------------------------------------------- pre-check

TEXT_PAIRS = [("currency", "currency_code"), ("status", "status"), ("branch_code", "branch_code"),
              ("memo", "narrative"), ("ref_code", "ref_code")]


def row_precheck(source: DataFrame, target: DataFrame,
                 pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per text pair: equal case-insensitive checksums and equal row counts
    prove the pair equal, so its row-level comparison can be skipped.  One
    long-form aggregate per side for all pairs (the row count is the number
    of entries per pair)."""
    pairs = pairs or TEXT_PAIRS

    def side(df: DataFrame, cols: list[str], name: str) -> DataFrame:
        sums = checksum.checksums_long(df, [(str(i), F.lower(_q(c))) for i, c in enumerate(cols)])
        return sums.select(F.col("key").cast("int").alias("pair"),
                           F.col("checksum").alias(f"{name}_checksum"),
                           F.col("n_rows").alias(f"{name}_rows"))

    s = side(source, [a for a, _ in pairs], "source")
    t = side(target, [b for _, b in pairs], "target")
    meta = source.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, source_column string, target_column string")
    j = F.broadcast(meta).join(s, "pair").join(t, "pair")
    proven = (F.col("source_checksum") == F.col("target_checksum")) & \
        (F.col("source_rows") == F.col("target_rows"))
    return j.select("source_column", "target_column", "source_checksum", "target_checksum",
                    proven.alias("proven"), (~proven).alias("needs_row_check"))


def _precheck_sql() -> str:
    def h(x: str) -> str:
        words = [f"(('0x' || substr(md5({x}), {1 + 8 * i}, 8))::BIGINT % 2147483647)" for i in range(4)]
        return f"((8 * {words[0]} + 4 * {words[1]} + 2 * {words[2]} + {words[3]}) % 2147483647)"
    rows = []
    for a, b in TEXT_PAIRS:
        rows.append(
            f"SELECT '{a}' AS source_column, '{b}' AS target_column, "
            f"(SELECT md5(CAST(COALESCE(SUM({h('lower(' + a + ')')}), 0) AS VARCHAR)) FROM ledger_src) AS source_checksum, "
            f"(SELECT md5(CAST(COALESCE(SUM({h('lower(' + b + ')')}), 0) AS VARCHAR)) FROM ledger_tgt) AS target_checksum")
    return ("WITH p AS (" + " UNION ALL ".join(rows) + ")\n"
            "SELECT *, source_checksum = target_checksum AND (SELECT COUNT(*) FROM ledger_src) = "
            "(SELECT COUNT(*) FROM ledger_tgt) AS proven, NOT (source_checksum = target_checksum AND "
            "(SELECT COUNT(*) FROM ledger_src) = (SELECT COUNT(*) FROM ledger_tgt)) AS needs_row_check FROM p")


ROW_PRECHECK_SQL = _precheck_sql()


# ---------------------------------------------------------------- values

def column_values(source: DataFrame, column: str = "amount", date_column: str = "txn_date",
                  start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """Non-null values of ``column`` with ``start <= date_column <= end`` as a
    multiset: one row per distinct value with its number of rows."""
    d = _q(date_column)
    cond = (d >= F.lit(start).cast(source.schema[date_column].dataType)) & \
        (d <= F.lit(end).cast(source.schema[date_column].dataType))
    return (source.where(cond & _q(column).isNotNull())
            .groupBy(_q(column).alias(column)).agg(F.count(F.lit(1)).alias("occurrences")))


COLUMN_VALUES_SQL = """
SELECT amount, COUNT(*) AS occurrences FROM ledger_src
WHERE txn_date >= DATE '2024-03-01' AND txn_date <= DATE '2024-03-31' AND amount IS NOT NULL
GROUP BY amount
"""


# ---------------------------------------------------------------- keyed diff

DIFF_PAIRS = [("account_id", "acct_id"), ("amount", "amount"), ("currency", "currency_code"),
              ("status", "status"), ("txn_date", "txn_date"), ("posted_at", "posted_at"),
              ("fx_rate", "fx_rate"), ("branch_code", "branch_code"), ("memo", "narrative"),
              ("ref_code", "ref_code")]


def _diff_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_seconds_text(c)
    return c.cast("string")


def keyed_row_diff(source: DataFrame, target: DataFrame, key: str = "txn_id",
                   pairs: list[tuple[str, str]] | None = None,
                   latest_by: str = "load_ts") -> DataFrame:
    """One row per (key, source column) whose values differ exactly between
    the source row and the latest target row of that key (null equals only
    null, NaN equals NaN, decimals by value).  Keys on one side only are left
    out.  The target is reduced to its latest row per key with ``max_by``
    (partially aggregated), and that aggregate's key partitioning is reused by
    the join."""
    pairs = pairs or DIFF_PAIRS
    tcols = [b for _, b in pairs]
    latest = (target.groupBy(_q(key).alias("k"))
              .agg(F.max_by(F.struct(*[_q(b).alias(f"t{i}") for i, b in enumerate(tcols)]),
                            _q(latest_by)).alias("t")))
    s = source.select(_q(key).alias("k"), *[_q(a).alias(f"s{i}") for i, (a, _) in enumerate(pairs)])
    j = s.join(latest, "k")
    entries = []
    for i, (a, b) in enumerate(pairs):
        sv, tv = F.col(f"s{i}"), F.col(f"t.t{i}")
        entries.append(F.struct(
            F.lit(a).alias("source_column"),
            (~sv.eqNullSafe(tv)).alias("differs"),
            _diff_text(sv, source.schema[a].dataType).alias("source_value"),
            _diff_text(tv, target.schema[b].dataType).alias("target_value")))
    return (j.select(F.col("k").alias(key), F.inline(F.array(*entries)))
            .where(F.col("differs")).drop("differs"))


def _diff_sql() -> str:
    def text(c: str, kind: str) -> str:
        if kind == "ts":
            return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
        if kind == "double":
            return (f"CASE WHEN isnan({c}) THEN 'NaN' WHEN isinf({c}) THEN "
                    f"(CASE WHEN {c} > 0 THEN 'Infinity' ELSE '-Infinity' END) ELSE CAST({c} AS VARCHAR) END")
        return f"CAST({c} AS VARCHAR)"
    kinds = {"posted_at": "ts", "fx_rate": "double"}
    parts = []
    for a, b in DIFF_PAIRS:
        k = kinds.get(a, "")
        if k == "double":
            same = (f"COALESCE(s.{a} IS NOT DISTINCT FROM t.{b} OR (isnan(s.{a}) AND isnan(t.{b})), "
                    f"FALSE)")
        else:
            same = f"s.{a} IS NOT DISTINCT FROM t.{b}"
        parts.append(f"SELECT s.txn_id, '{a}' AS source_column, {text('s.' + a, k)} AS source_value, "
                     f"{text('t.' + b, k)} AS target_value FROM ledger_src s JOIN t ON s.txn_id = t.txn_id "
                     f"WHERE NOT ({same})")
    latest = ("t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY txn_id ORDER BY load_ts DESC) "
              "AS rn FROM ledger_tgt) WHERE rn = 1)")
    return "WITH " + latest + "\n" + "\nUNION ALL ".join(parts)


KEYED_ROW_DIFF_SQL = _diff_sql()


# ---------------------------------------------------------------- key-level recon

def key_reconciliation(source: DataFrame, target: DataFrame, key: str = "txn_id") -> DataFrame:
    """Keys missing from the target, extra in the target, or repeated on
    either side (row counts per side not (1, 1)).  One grouped count over
    both sides' keys, tagged by side: one shuffle, no join."""
    both = (source.select(_q(key).alias(key), F.lit(True).alias("is_s"))
            .unionByName(target.select(_q(key).alias(key), F.lit(False).alias("is_s"))))
    g = both.groupBy(key).agg(F.count_if("is_s").alias("source_rows"),
                              F.count_if(~F.col("is_s")).alias("target_rows"))
    kind = (F.when(F.col("target_rows") == 0, F.lit("missing_in_target"))
            .when(F.col("source_rows") == 0, F.lit("extra_in_target"))
            .otherwise(F.lit("repeated")))
    return (g.where(~((F.col("source_rows") == 1) & (F.col("target_rows") == 1)))
            .select(key, "source_rows", "target_rows", kind.alias("kind")))


KEY_RECONCILIATION_SQL = """
WITH s AS (SELECT txn_id, COUNT(*) AS n FROM ledger_src GROUP BY txn_id),
t AS (SELECT txn_id, COUNT(*) AS n FROM ledger_tgt GROUP BY txn_id)
SELECT COALESCE(s.txn_id, t.txn_id) AS txn_id, COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
  CASE WHEN COALESCE(t.n, 0) = 0 THEN 'missing_in_target' WHEN COALESCE(s.n, 0) = 0 THEN 'extra_in_target'
       ELSE 'repeated' END AS kind
FROM s FULL OUTER JOIN t ON s.txn_id = t.txn_id
WHERE NOT (COALESCE(s.n, 0) = 1 AND COALESCE(t.n, 0) = 1)
"""


def _grouped_recon(source: DataFrame, target: DataFrame, s_group: Column, t_group: Column,
                   amount: str = "amount") -> DataFrame:
    """Row counts and amount totals per group on both sides.  The sides are
    tagged and unioned and grouped once: each task pre-aggregates its rows, so
    one hot group is one partial row per task, and there is no join (a null
    group is simply the group whose key is null)."""
    amt = "decimal(38,2)"
    both = (source.select(s_group.alias("g"), F.lit(True).alias("is_s"), _q(amount).cast(amt).alias("a"))
            .unionByName(target.select(t_group.alias("g"), F.lit(False).alias("is_s"),
                                       _q(amount).cast(amt).alias("a"))))
    is_s = F.col("is_s")
    zero = F.lit(0).cast(amt)
    return both.groupBy("g").agg(
        F.count_if(is_s).alias("source_rows"),
        F.count_if(~is_s).alias("target_rows"),
        F.coalesce(F.sum(F.when(is_s, F.col("a"))), zero).cast(amt).alias("source_total"),
        F.coalesce(F.sum(F.when(~is_s, F.col("a"))), zero).cast(amt).alias("target_total"))


def account_balance_recon(source: DataFrame, target: DataFrame, source_key: str = "account_id",
                          target_key: str = "acct_id") -> DataFrame:
    """Accounts whose row counts or amount totals differ between the sides
    (a null account is its own group), including accounts on one side only."""
    g = _grouped_recon(source, target, _q(source_key), _q(target_key))
    return (g.where((F.col("source_rows") != F.col("target_rows"))
                    | (F.col("source_total") != F.col("target_total")))
            .select(F.col("g").alias("account_id"), "source_rows", "target_rows", "source_total",
                    "target_total",
                    (F.col("source_total") - F.col("target_total")).cast("decimal(38,2)")
                    .alias("difference")))


ACCOUNT_BALANCE_RECON_SQL = """
WITH s AS (SELECT account_id AS g, COUNT(*) AS r, COALESCE(SUM(amount), 0) AS tot FROM ledger_src GROUP BY 1),
t AS (SELECT acct_id AS g, COUNT(*) AS r, COALESCE(SUM(amount), 0) AS tot FROM ledger_tgt GROUP BY 1)
SELECT COALESCE(s.g, t.g) AS account_id, COALESCE(s.r, 0) AS source_rows, COALESCE(t.r, 0) AS target_rows,
  CAST(COALESCE(s.tot, 0) AS DECIMAL(38,2)) AS source_total, CAST(COALESCE(t.tot, 0) AS DECIMAL(38,2)) AS target_total,
  CAST(COALESCE(s.tot, 0) - COALESCE(t.tot, 0) AS DECIMAL(38,2)) AS difference
FROM s FULL OUTER JOIN t ON s.g IS NOT DISTINCT FROM t.g
WHERE COALESCE(s.r, 0) <> COALESCE(t.r, 0) OR COALESCE(s.tot, 0) <> COALESCE(t.tot, 0)
"""


def daily_count_recon(source: DataFrame, target: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Row counts and amount totals per transaction date on both sides."""
    g = _grouped_recon(source, target, _q(date_col), _q(date_col))
    return g.select(
        F.col("g").alias(date_col), "source_rows", "target_rows", "source_total", "target_total",
        ((F.col("source_rows") == F.col("target_rows"))
         & (F.col("source_total") == F.col("target_total"))).alias("is_match"))


DAILY_COUNT_RECON_SQL = """
WITH s AS (SELECT txn_date AS g, COUNT(*) AS r, COALESCE(SUM(amount), 0) AS tot FROM ledger_src GROUP BY 1),
t AS (SELECT txn_date AS g, COUNT(*) AS r, COALESCE(SUM(amount), 0) AS tot FROM ledger_tgt GROUP BY 1)
SELECT COALESCE(s.g, t.g) AS txn_date, COALESCE(s.r, 0) AS source_rows, COALESCE(t.r, 0) AS target_rows,
  CAST(COALESCE(s.tot, 0) AS DECIMAL(38,2)) AS source_total, CAST(COALESCE(t.tot, 0) AS DECIMAL(38,2)) AS target_total,
  COALESCE(s.r, 0) = COALESCE(t.r, 0) AND COALESCE(s.tot, 0) = COALESCE(t.tot, 0) AS is_match
FROM s FULL OUTER JOIN t ON s.g IS NOT DISTINCT FROM t.g
"""


# ---------------------------------------------------------------- drift diagnosis

def _clean_text(c: Column) -> Column:
    """The usual load-side cleaning: trim white space, upper-case, drop a
    leading '#'."""
    return F.regexp_replace(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), "^#", "")


def drift_explained(source: DataFrame, target: DataFrame, key: str = "txn_id",
                    pairs: list[tuple[str, str]] | None = None,
                    latest_by: str = "load_ts") -> DataFrame:
    """Per text pair: keyed rows whose values differ, and how many of those
    the usual cleaning (trim, upper-case, leading '#') explains.  Rows are
    matched on the key against the latest target row, as in keyed_row_diff;
    one aggregate over the joined pairs, no per-row output."""
    pairs = pairs or TEXT_PAIRS
    latest = (target.groupBy(_q(key).alias("k"))
              .agg(F.max_by(F.struct(*[_q(b).alias(f"t{i}") for i, (_, b) in enumerate(pairs)]),
                            _q(latest_by)).alias("t")))
    s = source.select(_q(key).alias("k"), *[_q(a).alias(f"s{i}") for i, (a, _) in enumerate(pairs)])
    j = s.join(latest, "k")
    entries = []
    for i, (a, b) in enumerate(pairs):
        sv, tv = F.col(f"s{i}"), F.col(f"t.t{i}")
        differs = ~sv.eqNullSafe(tv)
        still = ~_clean_text(sv).eqNullSafe(_clean_text(tv))
        entries.append(F.struct(F.lit(a).alias("source_column"), F.lit(b).alias("target_column"),
                                differs.alias("differs"), (differs & still).alias("still")))
    long = j.select(F.inline(F.array(*entries)))
    return long.groupBy("source_column", "target_column").agg(
        F.count_if("differs").alias("differing_rows"),
        F.count_if(F.col("differs") & ~F.col("still")).alias("explained_by_cleaning"),
        F.count_if("still").alias("unexplained"))


def _drift_sql() -> str:
    def clean(x: str) -> str:
        return f"regexp_replace(upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), '^#', '')"
    parts = []
    for a, b in TEXT_PAIRS:
        d = f"s.{a} IS DISTINCT FROM t.{b}"
        still = f"{clean('s.' + a)} IS DISTINCT FROM {clean('t.' + b)}"
        parts.append(f"SELECT '{a}' AS source_column, '{b}' AS target_column, "
                     f"COUNT(*) FILTER (WHERE {d}) AS differing_rows, "
                     f"COUNT(*) FILTER (WHERE {d} AND NOT ({still})) AS explained_by_cleaning, "
                     f"COUNT(*) FILTER (WHERE {d} AND {still}) AS unexplained "
                     f"FROM ledger_src s JOIN t ON s.txn_id = t.txn_id")
    latest = ("t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY txn_id ORDER BY load_ts DESC) "
              "AS rn FROM ledger_tgt) WHERE rn = 1)")
    return "WITH " + latest + "\n" + "\nUNION ALL ".join(parts)


DRIFT_EXPLAINED_SQL = _drift_sql()


def amount_drift(source: DataFrame, target: DataFrame, key: str = "txn_id",
                 amount: str = "amount", latest_by: str = "load_ts") -> DataFrame:
    """Keyed amount differences (latest target row) by size band: under one
    unit (rounding or cents drift), under 100, larger, and one side null;
    with the count and the summed absolute difference per band."""
    latest = target.groupBy(_q(key).alias("k")).agg(
        F.max_by(_q(amount), _q(latest_by)).alias("tv"))
    j = source.select(_q(key).alias("k"), _q(amount).alias("sv")).join(latest, "k")
    diff = F.abs(F.col("sv") - F.col("tv"))
    band = (F.when(F.col("sv").isNull() != F.col("tv").isNull(), F.lit("one side null"))
            .when(diff < 1, F.lit("under 1"))
            .when(diff < 100, F.lit("under 100"))
            .otherwise(F.lit("100 or more")))
    return (j.where(~F.col("sv").eqNullSafe(F.col("tv")))
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum(diff), F.lit(0)).cast("decimal(38,2)").alias("abs_difference")))


AMOUNT_DRIFT_SQL = """
WITH t AS (SELECT txn_id, arg_max_null(amount, load_ts) AS tv FROM ledger_tgt GROUP BY txn_id),
j AS (SELECT s.amount AS sv, t.tv FROM ledger_src s JOIN t ON s.txn_id = t.txn_id
      WHERE s.amount IS DISTINCT FROM t.tv)
SELECT CASE WHEN (sv IS NULL) <> (tv IS NULL) THEN 'one side null' WHEN abs(sv - tv) < 1 THEN 'under 1'
            WHEN abs(sv - tv) < 100 THEN 'under 100' ELSE '100 or more' END AS band,
  COUNT(*) AS transactions, CAST(COALESCE(SUM(abs(sv - tv)), 0) AS DECIMAL(38,2)) AS abs_difference
FROM j GROUP BY 1
"""
