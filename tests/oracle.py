"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import decimal
import math
import os

import duckdb

TABLES = [
    "accounts", "companies", "shipments", "balances", "import_bills", "matches", "sector_codes",
    "vendor_sectors", "own_sectors", "carrier_prefixes", "territory_buckets", "lead_buckets",
]


def duckdb_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def assert_same_rows(spark_df, root, sql, rel_tol=1e-9, abs_tol=1e-9):
    """Same column names, same row multiset, numbers equal within tolerance."""
    cols, expected = duckdb_rows(root, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for name, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (name, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (name, g, e)
            else:
                assert a == b, (name, g, e)
