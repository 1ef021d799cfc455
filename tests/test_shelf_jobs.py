"""Companions, weekly demand and the product catalogue. Rows are made up where a
test builds them."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_matches_sql, spark_rows
from conftest import duck
from shopfloor.operators import demand
from shopfloor.sources import quoted_text
from shopfloor.sources.tables import Store


def test_forecast_is_no_worse_than_the_mean_and_blind_to_the_future(spark, sf01):
    s = Store(spark, sf01)
    start = dt.datetime(2019, 12, 2)
    got = demand.forecast_weekly_demand(s.products, s.receipt_lines, s.receipts, start)
    assert got.count() == 4 * s.products.count() == got.select("product_id", "week_start").distinct().count()
    assert got.where("forecast is null or forecast < 0 or isnan(forecast) or forecast > 1e9").isEmpty()
    errors = demand.forecast_errors(got, s.receipt_lines, s.receipts).first()
    assert 0 < errors.forecast_error <= 1.1 * errors.mean_error
    past = demand.forecast_weekly_demand(s.products, s.receipt_lines, s.receipts.where(F.col("ordered_at") < F.lit(start)), start)
    assert spark_rows(past) == spark_rows(got)


def test_yearly_mean_matches_sql(spark, odd_dir):
    s = Store(spark, odd_dir)
    got = demand.forecast_weekly_demand(s.products, s.receipt_lines, s.receipts, "2019-12-02 00:00:00")
    assert_matches_sql(got.select("product_id", F.round("yearly_mean", 6).alias("mean")).distinct(), duck(odd_dir), """
        WITH l AS (SELECT DISTINCT product_id, line, quantity, receipt_id FROM receipt_lines),
        s AS (SELECT product_id, sum(quantity) AS units FROM l JOIN receipts r ON r.id = receipt_id
              WHERE ordered_at >= TIMESTAMP '2018-12-03' AND ordered_at < TIMESTAMP '2019-12-02' GROUP BY 1)
        SELECT DISTINCT barcode AS product_id, round(CAST(coalesce(units, 0) AS DOUBLE) / 52, 6) AS mean
        FROM products LEFT JOIN s ON barcode = product_id""")


def test_forecast_follows_sales_that_grow(spark):
    start = dt.datetime(2019, 12, 2)
    rows = [(p, w, (p + 1) * (90 - w)) for p in range(20) for w in range(1, 90)]
    products = spark.createDataFrame([(p, 1) for p in range(21)], "barcode long, category_id long")
    receipts = spark.createDataFrame([(w, start - dt.timedelta(weeks=w)) for w in range(1, 90)], "id long, ordered_at timestamp_ntz")
    lines = spark.createDataFrame([(p, 1, q, w) for p, w, q in rows], "product_id long, line long, quantity int, receipt_id long")
    got = {r.product_id: r for r in demand.forecast_weekly_demand(products, lines, receipts, start).collect()}
    assert all(got[p].forecast > 1.3 * got[p].yearly_mean for p in range(5, 20)) and got[20].yearly_mean == 0
    assert demand.forecast_weekly_demand(products, lines.where("false"), receipts, start).agg(F.max("forecast")).first()[0] == 0


CATALOGUE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                          T.StructField("price", T.DecimalType(6, 2))])


def _catalogue(rng, n):
    rows = []
    for i in range(n):
        name = "".join(rng.choices(['"', ";", "\n", "\r", " ", "é", "ab", ",", "\r\n"], k=rng.randint(0, 12)))
        rows.append((i, name or None, None if i % 7 == 0 else i))
    quoted = lambda s: "" if s is None else '"' + s.replace('"', '""') + '"'
    return rows, [f'{i};{quoted(name)};{"" if p is None else f"{p // 100},{p % 100:02}"}' for i, name, p in rows]


@pytest.mark.parametrize("part_bytes", ["64", "1000", "128m"])
def test_catalogue_is_whole_however_files_are_split(spark, scratch_dir, part_bytes):
    rng = random.Random(7)
    rows, records = _catalogue(rng, 400)
    bad = ['x;"two\nlines";1,0', "5;a", '6;"b";1,234', '7;"c";1.5', '8;"d" ;1,0']
    records += bad
    rng.shuffle(records)
    for i in range(4):  # the last file has no line feed at its end
        with open(f"{scratch_dir}/{i}.txt", "w", newline="") as f:
            f.write("\n".join(records[i * 102:(i + 1) * 102]) + "\n" * (i < 3))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = quoted_text.read_lines(spark, scratch_dir)
        parsed = quoted_text.parse_records(quoted_text.cut_records(lines), CATALOGUE)
        got = sorted((r.id, r.name, None if r.price is None else int(r.price * 100)) for r in parsed.rows.collect())
        rejects = sorted(r.raw for r in parsed.rejects.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert got == rows and rejects == sorted(bad)
    assert len(list(csv.reader(io.StringIO("\n".join(records), newline=""), delimiter=";"))) == len(records)


def test_a_lost_quote_rejects_the_lines_after_it(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "w") as f:
        f.write('1;"a\nb";1,0\n\n2;"lost;2,0\n3;c;3,0\n')
    parsed = quoted_text.parse_records(quoted_text.cut_records(quoted_text.read_lines(spark, scratch_dir)), CATALOGUE)
    assert [r.name for r in parsed.rows.collect()] == ["a\nb"]
    assert {tuple(r) for r in parsed.rejects.collect()} == {('2;"lost;2,0', "open_quote"), ("3;c;3,0", "open_quote")}
