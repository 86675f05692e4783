"""Helpers shared by the tests: data folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

LAKE_TABLES = ("change_feed", "customers", "categories", "inventory", "legacy_feed")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd lake folders."""
    return os.environ["TEST_DATA_DIR"]


def lake(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with the lake tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000) if v.microsecond == 0 else
                (int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize())
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    return ("v", v)


def normalize(rows) -> list[tuple]:
    """Rows as sortable tuples of normalized values (None sorts first)."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, repr(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The DataFrame and the reference SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:5]}; "
            f"only in SQL: {sorted(sb - sa, key=repr)[:5]}")


def plan_text(df) -> str:
    """The physical plan of a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()
