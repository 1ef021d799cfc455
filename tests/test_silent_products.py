"""Alerts for products that stopped selling. Sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq

from compare import assert_matches_sql
from conftest import duck
from shopfloor.operators import silence
from shopfloor.sources.tables import table_path
from shopfloor.streaming import silent_products
from test_streams import _arrivals, _deliver

DAY = dt.timedelta(days=1)
START = dt.datetime(2019, 1, 1)


def _spells(spark, sales):
    return spark.createDataFrame([(p, START + DAY * d, START + DAY * d) for p, d in sales], silent_products.SPELLS)


def _slow(sales, until):
    found = set()
    for product in {p for p, _ in sales}:
        days = sorted({d for p, d in sales if p == product})
        found |= {(product, d, later) for d, later in zip(days, [*days[1:], None])
                  if (later is None or later - d > 28) and d + 28 <= until}
    return found


def _found(df):
    return {(r.product_id, (r.last_sold_at - START) / DAY, r.resumed_at and (r.resumed_at - START) / DAY) for r in df.collect()}


def test_spells_merge_in_any_order(spark):
    rng = random.Random(2)
    sales = [(p, rng.choice([rng.randrange(400), rng.randrange(10) * 28, 0.5])) for p in range(12) for _ in range(p)]
    rng.shuffle(sales)
    spells = silence.merged_spells(_spells(spark, sales[:20]))
    for i in range(20, len(sales), 25):
        spells = silence.merged_spells(spells.unionByName(_spells(spark, sales[max(0, i - 5):i + 25])))  # some again
    assert _found(silence.silences(spells, START + DAY * 350)) == _slow(sales, 350)


def test_late_sales_withdraw_alerts(spark):
    before = silence.merged_spells(_spells(spark, [(1, 0), (2, 0), (3, 0), (3, 90), (9, 100)]))
    late = _spells(spark, [(1, 20), (1, 40), (1, 60), (1, 80), (2, 50), (3, 95)])
    after = silence.merged_spells(before.unionByName(late))
    changes = {(r.change, r.product_id, (r.last_sold_at - START).days, r.resumed_at and (r.resumed_at - START).days)
               for r in silent_products.alert_changes(before, after).collect()}
    assert changes == {("withdrawn", 1, 0, None), ("resumed", 2, 0, 50), ("raised", 2, 50, None)}


def test_stream_with_restart_and_repeated_files(spark, odd_dir, scratch_dir):
    chunks = _arrivals(odd_dir, "receipt_lines", 4)
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    _deliver(chunks[2:], source, 0)
    silent_products.stream_silent_products(spark, source, odd_dir, out)
    raised = spark.read.parquet(f"{out}/changes").groupBy("change").count().collect()
    assert {r["change"]: r["count"] for r in raised}["raised"] > 0  # before the input ends
    _deliver([*chunks[:2], chunks[3]], source, 2)
    silent_products.stream_silent_products(spark, source, odd_dir, out)
    got = silent_products.silent_products(spark, out, "2020-01-01 00:00:00")
    assert assert_matches_sql(got, duck(odd_dir), silent_products.STREAM_SILENT_PRODUCTS_SQL) > 0
    # the changes of all batches add up to the alerts that stand
    changes = spark.read.option("basePath", f"{out}/changes").parquet(f"{out}/changes").collect()
    standing = {}
    for r in sorted(changes, key=lambda r: r.batch):
        key = r.product_id, r.last_sold_at
        assert (r.change == "raised") == (key not in standing)
        standing[key] = r.resumed_at
        if r.change == "withdrawn":
            del standing[key]
    sold = pq.read_table(table_path(odd_dir, "receipts"), columns=["ordered_at"])["ordered_at"]
    latest = max(t for t in sold.to_pylist() if t)
    due = {(r.product_id, r.last_sold_at): r.resumed_at
           for r in silent_products.silent_products(spark, out, latest).collect()}
    assert standing.items() <= due.items() and len(standing) > 0.99 * len(due)
