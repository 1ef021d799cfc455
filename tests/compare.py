"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("n", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", v)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def assert_matches_sql(df: DataFrame, con, sql: str) -> int:
    """Assert ``df`` has the columns and rows of ``sql``; return the row count."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (
        df.columns, rel.columns)
    want = normalized(rel.fetchall())
    got = spark_rows(df)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"rows differ: {len(gs - ws)} only in Spark, e.g. {sorted(gs - ws, key=repr)[:3]}; "
            f"{len(ws - gs)} only in SQL, e.g. {sorted(ws - gs, key=repr)[:3]}")
    return len(got)
