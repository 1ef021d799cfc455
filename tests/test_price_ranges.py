"""Price statistics of many requests against a scan of each product's history."""

from __future__ import annotations

import datetime as dt
import random

from compare import assert_matches_sql
from conftest import duck
from shopfloor.operators import price_ranges
from shopfloor.plans import store_reports


def test_requests_equal_brute_force(spark):
    rng = random.Random(4)
    begin = dt.datetime(1969, 11, 1)  # ranges lie on both sides of day zero
    time = lambda: begin + dt.timedelta(days=rng.randrange(9000) if rng.random() < 0.3 else rng.randrange(120),
                                        seconds=rng.choice([0, 1, 86399, rng.randrange(86400)]))
    history = [(rng.randrange(4), time(), rng.choice([None, *range(20)])) for _ in range(900)]
    history += history[:100] + [(None, time(), 5)]
    requests = []
    for i in range(400):
        start = time()
        days = rng.choice([0, 1, 2, 30, 5000, -3, 20000])
        requests.append((i, rng.choice([0, 1, 2, 3, 9, None]), start, start + dt.timedelta(days=days, seconds=rng.randrange(3))))
    got = price_ranges.price_stats_of_requests(
        spark.createDataFrame(requests, "request_id long, product_id long, start timestamp_ntz, end timestamp_ntz"),
        spark.createDataFrame(history, "product_id long, valid_until timestamp_ntz, price long")).collect()
    assert len(got) == len(requests)
    rows = set(history)
    for r in got:
        _, product, start, end = requests[r.request_id]
        prices = [p for of, at, p in rows if of == product and of is not None and start <= at <= end and p is not None]
        mean = sum(prices) / len(prices) if prices else None
        assert (r.min_price, r.max_price, r.avg_price, r.prices) == (
            min(prices, default=None), max(prices, default=None), mean, len(prices))


def test_prices_before_changes(spark, sf01):
    got = store_reports.prices_before_changes(spark, sf01)
    assert assert_matches_sql(got, duck(sf01), store_reports.PRICES_BEFORE_CHANGES_SQL) > 0


def test_no_request_meets_a_whole_history(spark):
    """A wide range over a dense history joins few blocks."""
    start = dt.datetime(2000, 1, 1)
    history = spark.range(4000).selectExpr("1L AS product_id", "timestamp_ntz'2000-01-01' + make_dt_interval(id) AS valid_until",
                                           "id AS price")
    request = spark.createDataFrame([(1, 1, start + dt.timedelta(days=1), start + dt.timedelta(days=3990))],
                                    "request_id long, product_id long, start timestamp_ntz, end timestamp_ntz")
    days = request.selectExpr("datediff(start, date'1970-01-01') + 1 AS a", "datediff(end, date'1970-01-01') AS b")
    assert days.select(price_ranges._blocks_between("a", "b").alias("b")).selectExpr("size(b)").first()[0] < 25
    assert price_ranges.price_stats_of_requests(request, history).first().prices == 3990
