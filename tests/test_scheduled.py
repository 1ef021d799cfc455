"""The weekly shelf job against a week-by-week replay in DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shopfloor.plans import scheduled_jobs as sc


def _replay(data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ("products", "receipts", "receipt_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    metres = dict(con.sql("SELECT barcode, shelf_metres FROM products").fetchall())
    out = []
    for t in sc.run_times(sc.WEEKLY_FIRST, sc.WEEKLY_LAST, sc.WEEKLY_AT, 7):
        start = t - dt.timedelta(days=7)
        units = f"""
            WITH l AS (SELECT DISTINCT * FROM receipt_lines),
            s AS (SELECT l.product_id, sum(l.quantity) AS u FROM l JOIN receipts r
                  ON l.receipt_id = r.id
                  WHERE r.ordered_at >= TIMESTAMP '{start}' AND r.ordered_at < TIMESTAMP '{t}'
                  GROUP BY 1)
            SELECT p.barcode, p.current_price, coalesce(s.u, 0) AS u
            FROM products p LEFT JOIN s ON p.barcode = s.product_id"""
        best = con.sql(units + " ORDER BY u DESC, current_price DESC NULLS LAST, barcode "
                               "LIMIT 1").fetchall()[0][0]
        worst = con.sql(units + " ORDER BY u ASC, current_price ASC NULLS LAST, barcode "
                                "LIMIT 1").fetchall()[0][0]
        donor = metres[worst]
        moved = best != worst and donor is not None and donor > Decimal("0.5")
        if moved:
            metres[worst] = donor - Decimal("0.5")
            metres[best] = (metres[best] or Decimal(0)) + Decimal("0.5")
        out.append((t, best, worst, moved, metres[worst]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_weekly_moves_equal_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in sc.weekly_shelf_moves(spark, data_dir).orderBy("run_at").collect()]
    assert got == _replay(data_dir)


def test_weekly_rerun_and_conservation(spark, sf001):
    first = sc.weekly_shelf_moves(spark, sf001).orderBy("run_at").collect()
    again = sc.weekly_shelf_moves(spark, sf001).orderBy("run_at").collect()
    assert first == again
    table = sc.shared_table(spark, "weekly_shelf_moves", sf001)
    last = sc.run_times(sc.WEEKLY_FIRST, sc.WEEKLY_LAST, sc.WEEKLY_AT, 7)[-1]
    after = spark.read.parquet(f"{table}/run={sc._stamp(last)}/products")
    before = spark.read.parquet(f"{sf001}/products.parquet")
    total = F.sum(F.coalesce(F.col("shelf_metres"), F.lit(0)))
    assert after.count() == before.count()
    assert after.agg(total).first()[0] == before.agg(total).first()[0]
