"""Compare a Spark result with DuckDB running reference SQL over the same
Parquet tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("users", "customers", "customer_transactions", "dining_tables", "categories",
          "products", "pos_orders", "order_items", "payments", "item_logs",
          "pos_commands", "menu_import")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return ("dec", decimal.Decimal(str(round(v, 2))).quantize(decimal.Decimal("0.01")))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    return ("str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:3]
        raise AssertionError(f"rows differ, first: {diff}")
