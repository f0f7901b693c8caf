"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(root, sql):
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _val(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_val(x) for x in v)
    return v


def mismatches(df, root, sql, drop=()):
    cols, rows = duck_rows(root, sql)
    keep = [c for c in df.columns if c not in drop]
    idx = [cols.index(c) for c in keep]
    a = Counter(tuple(_val(r[c]) for c in keep) for r in df.select(*keep).collect())
    b = Counter(tuple(_val(r[i]) for i in idx) for r in rows)
    return a - b, b - a
