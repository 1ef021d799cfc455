from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_matches_sql
from conftest import duck
from shopfloor.operators import tax
from shopfloor.plans import tax_reports as jobs

CASES = [
    ("product_vat", jobs.product_vat, jobs.PRODUCT_VAT_SQL),
    ("sales_lines", jobs.sales_lines, jobs.SALES_LINES_SQL),
    ("vat_by_quarter", jobs.vat_by_quarter, jobs.VAT_BY_QUARTER_SQL),
    ("vat_by_quarter_as_written", jobs.vat_by_quarter_as_written,
     jobs.VAT_BY_QUARTER_AS_WRITTEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_tax_jobs_match_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)
    assert n > 0


def _small(spark):
    products = spark.createDataFrame(
        [(1, 7, Decimal("2.00")), (2, 8, Decimal("1.50")), (3, 7, None), (4, 99, Decimal("9.99"))],
        "barcode long, category_id long, current_price decimal(6,2)")
    categories = spark.createDataFrame([(7, 1), (8, 3)], "id long, vat_code long")
    rates = spark.createDataFrame([(1, 4), (3, 21)], "vat_code long, percentage int")
    receipts = spark.createDataFrame(
        [(10, dt.datetime(2019, 2, 1, 9)), (11, dt.datetime(2019, 11, 30, 23, 59)),
         (12, dt.datetime(2019, 12, 1))],
        "id long, ordered_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 1, Decimal("3"), 10), (1, 1, Decimal("3"), 10),  # exact replay counts once
         (2, 2, Decimal("-1"), 10), (3, 1, Decimal("5"), 11), (4, 1, Decimal("1"), 11),
         (1, 1, Decimal("1"), 99), (2, 1, Decimal("0.5"), 12)],
        "product_id long, line long, quantity decimal(12,3), receipt_id long")
    return products, categories, rates, receipts, lines


def test_vat_by_quarter_small(spark):
    products, categories, rates, receipts, lines = _small(spark)
    pv = tax.product_vat(products, categories, rates)
    got = {(r.year, r.quarter): r.vat_total for r in
           tax.vat_by_quarter(receipts, lines, pv).collect()}
    # Q1: 3 x 2.00 x 4% - 1 x 1.50 x 21% = 0.24 - 0.315; Q4: only an unpriced
    # line (product 3) and a line of an untaxed product, plus 0.5 x 1.50 x 21%.
    assert got == {(2019, 1): Decimal("-0.075"), (2019, 4): Decimal("0.1575")}
    via_sales = {(r.year, r.quarter): r.vat_total for r in
                 tax.vat_by_quarter_from_sales(tax.sales_lines(receipts, lines, pv)).collect()}
    assert via_sales == got


def test_vat_by_quarter_as_written_small(spark):
    products, categories, _, receipts, lines = _small(spark)
    got = {(r.year, r.quarter): r.vat_total for r in
           tax.vat_by_quarter_as_written(receipts, lines, products, categories).collect()}
    # Product factor: 2.00 x 1 + 1.50 x 3 = 6.50, over 100 = 0.065 per unit.
    # February -> quarter 1 (round(2/3)); November -> 4; December -> 4.
    assert got == {(2019, 1): Decimal("0.13"), (2019, 4): Decimal("0.4225")}


def test_no_cartesian_product_in_vat_plan(spark, sf001):
    df = jobs.vat_by_quarter_as_written(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
