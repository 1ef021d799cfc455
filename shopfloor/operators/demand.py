"""Weekly demand: a forecast for every product, with weights shared by all."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import parse_ts, ts_lit
from shopfloor.operators.tax import LINE_KEY

HORIZON = 4  # weeks ahead
#: Past dates at which the forecast is tried out, ``HORIZON`` weeks apart.
TRIALS = 8
#: How strongly the weights are drawn to the plain yearly mean, against all trials together.
PULL = 0.05
SIGNALS = ("year", "quarter", "month", "category")


def weekly_units(lines: DataFrame, receipts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Units per product and week (``week``, its Monday) of receipts from ``start``
    up to ``end``. Repeated lines count once; lines without a receipt don't count."""
    sold = receipts.where((F.col("ordered_at") >= ts_lit(start)) & (F.col("ordered_at") < ts_lit(end))).select(
        F.col("id").alias("receipt_id"), F.date_trunc("week", "ordered_at").cast("date").alias("week"))
    return (lines.select(*LINE_KEY).join(sold, "receipt_id").dropDuplicates(LINE_KEY)
            .groupBy("product_id", "week").agg(F.sum("quantity").cast("double").alias("units")))


def _signals(products: DataFrame, weekly: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each product and one of ``dates``: its mean weekly units in the 52, 13 and
    4 weeks before, the mean of its category, and the sum of the weeks ahead."""
    def total(first: int, end: int, date: dt.date) -> Column:
        within = (F.col("week") >= F.lit(date + dt.timedelta(weeks=first))) & (
            F.col("week") < F.lit(date + dt.timedelta(weeks=end)))
        return F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0.0))

    at = F.array(*(F.struct(F.lit(d).alias("date"), (total(-52, 0, d) / 52).alias("year"), (total(-13, 0, d) / 13).alias("quarter"),
                            (total(-4, 0, d) / 4).alias("month"), total(0, HORIZON, d).alias("ahead")) for d in dates))
    listed = products.select(F.col("barcode").alias("product_id"), "category_id").dropDuplicates(["product_id"])
    rows = (listed.join(weekly, "product_id", "left").groupBy("product_id", "category_id").agg(at.alias("at"))
            .select("product_id", "category_id", F.explode("at").alias("s")).select("product_id", "category_id", "s.*"))
    means = rows.groupBy(F.col("category_id").alias("_category"), F.col("date").alias("_date")).agg(
        F.avg("year").alias("category"))
    same = F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("date") == F.col("_date"))
    return rows.join(means, same).select("product_id", "date", *SIGNALS, "ahead")


def fit_weights(trials: DataFrame) -> list[float]:
    """Weights of the signals with the least squared error over all ``trials``. They
    come from one row of sums, however many products there are."""
    pairs = [(a, b) for i, a in enumerate(SIGNALS) for b in SIGNALS[i:]]
    sums = trials.agg(*(F.sum(F.col(a) * F.col(b) * HORIZON).alias(f"{a}_{b}") for a, b in pairs),
                      *(F.sum(F.col(a) * F.col("ahead")).alias(a) for a in SIGNALS)).first().asDict()
    square = np.array([[sums[f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}"] or 0.0 for b in SIGNALS] for a in SIGNALS])
    pull = PULL * square[0, 0] + 1e-9
    target = np.array([sums[a] or 0.0 for a in SIGNALS]) + pull * np.eye(len(SIGNALS))[0]
    return np.linalg.solve(square + pull * np.eye(len(SIGNALS)), target).tolist()


def forecast_weekly_demand(products: DataFrame, lines: DataFrame, receipts: DataFrame,
                           start: str | dt.datetime) -> DataFrame:
    """``product_id``, ``week_start``, ``forecast`` and ``yearly_mean`` (mean weekly
    units of the 52 weeks before) for every product and the four weeks from
    ``start``, a Monday, on.

    The forecast weighs a product's sales of the last year, quarter and month and the
    mean of its category. Products share the weights, which are fitted on earlier dates
    for which the outcome is known. Only receipts before ``start`` are read. A product
    that was never sold gets what its category makes likely, and no forecast is below zero.
    """
    start = parse_ts(start)
    first = start - dt.timedelta(weeks=52 + HORIZON * TRIALS)
    weekly = weekly_units(lines, receipts, first, start)
    dates = [(start - dt.timedelta(weeks=HORIZON * i)).date() for i in range(TRIALS + 1)]
    weights = fit_weights(_signals(products, weekly, dates[1:]))
    value = sum((F.lit(w) * F.col(s) for w, s in zip(weights, SIGNALS)), F.lit(0.0))
    weeks = F.array(*(F.lit(dates[0] + dt.timedelta(weeks=i)) for i in range(HORIZON)))
    return _signals(products, weekly, dates[:1]).select(
        "product_id", F.explode(weeks).alias("week_start"), F.greatest(value, F.lit(0.0)).alias("forecast"),
        F.col("year").alias("yearly_mean"))


def forecast_errors(forecast: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Squared error of ``forecast`` and of the yearly mean over all its rows: one row
    with ``forecast_error`` and ``mean_error``."""
    weeks = forecast.agg(F.min("week_start"), F.max("week_start")).first()
    start = dt.datetime.combine(weeks[0], dt.time())
    actual = weekly_units(lines, receipts, start, dt.datetime.combine(weeks[1], dt.time()) + dt.timedelta(weeks=1))
    both = forecast.join(actual.withColumnRenamed("week", "week_start"), ["product_id", "week_start"], "left").fillna(0.0, "units")
    return both.agg(F.sum((F.col("forecast") - F.col("units")) ** 2).alias("forecast_error"),
                    F.sum((F.col("yearly_mean") - F.col("units")) ** 2).alias("mean_error"))
