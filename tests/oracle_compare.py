"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    s_rows = normalized_rows([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    rel = con.execute(sql)
    d_cols = [d[0] for d in rel.description]
    d_raw = rel.fetchall()
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return False, f"oracle lacks columns {missing}"
    idx = [d_cols.index(c) for c in cols]
    d_rows = normalized_rows([tuple(r[i] for i in idx) for r in d_raw], cols)
    if s_rows == d_rows:
        return True, f"{len(s_rows)} rows equal"
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = sorted(s_set - d_set, key=str)[:5]
    only_d = sorted(d_set - s_set, key=str)[:5]
    return False, (f"spark {len(s_rows)} rows, oracle {len(d_rows)}; only spark: {only_s}; "
                   f"only oracle: {only_d}")
