"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("notices", "reading_lines", "object_listing", "events")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> list:
    """Rows that differ between Spark and DuckDB (empty when they agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got.sort(key=key)
    expected.sort(key=key)
    if len(got) != len(expected):
        return [("row counts", len(got), len(expected))]
    bad = []
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not ((math.isnan(x) and math.isnan(y)) or
                        abs(x - y) <= rel * max(1.0, abs(y))):
                    bad.append((a, b))
                    break
            elif x != y:
                bad.append((a, b))
                break
    return bad
