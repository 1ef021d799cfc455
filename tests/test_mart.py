"""The sales mart equals its SQL."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from compare import assert_matches_sql
from conftest import duck
from shopfloor.operators import mart
from shopfloor.plans import mart_jobs


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_sales_mart(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = mart_jobs.build_sales_mart(spark, folder)
    assert assert_matches_sql(got, duck(folder), mart_jobs.BUILD_SALES_MART_SQL) > 0
    assert dict(got.dtypes)["vat"] == "decimal(38,7)" and dict(got.dtypes)["units"] == "decimal(22,3)"


def test_monthly_sales_of_odd_rows(spark):
    may, n = dt.datetime(2024, 5, 31, 23), Decimal
    valued = spark.createDataFrame([
        (may, 1, 10, "a", n(2), n(4), n(1)), (may, 1, 10, "a", n(2), n(4), n(1)), (may, 1, 11, None, n(-1), n(-3), n(0)),
        (may, 2, 10, "a", n(1), None, None), (None, 1, 12, None, n(5), n(7), n(2)), (None, 1, 13, "b", n(0), n(0), n(0))],
        "ordered_at timestamp_ntz, category_id long, receipt_id long, member_dni string, quantity decimal(12,3),"
        " revenue decimal(25,5), vat decimal(31,7)")
    report = mart.monthly_sales(valued)
    assert {tuple(r) for r in report.collect()} == {
        (2024, 5, 1, 2, n(3), n(5), n(2), n(8)), (2024, 5, 2, 1, n(1), n(0), n(0), n(0)), (None, None, 1, 2, n(5), n(7), n(2), n(0))}
    assert mart.monthly_sales(valued.limit(0)).isEmpty()
    plan = report._jdf.queryExecution().executedPlan().toString()
    by_receipt = re.findall(r"Aggregate\(keys=\[[^\]]*receipt_id[^\]]*\], functions=\[(.*?)\]", plan)
    assert by_receipt and not any(by_receipt)  # no amounts are kept for each receipt
