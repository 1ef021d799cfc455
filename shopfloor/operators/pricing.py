"""Price analytics over the price history, and bulk repricing.

A history row holds the price a product had *until* ``valid_until``; the
current price lives on the product and is not in the history.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import parse_ts, ts_lit
from shopfloor.functions.dims import attach_one_row
from shopfloor.functions.lineage import checkpointed


def _check_range(start, end) -> None:
    if parse_ts(start) > parse_ts(end):
        raise ValueError(f"date range starts after it ends: {start} > {end}")


def _in_range(history: DataFrame, start, end) -> DataFrame:
    return history.filter(F.col("valid_until").between(ts_lit(start), ts_lit(end)))


def _stats(df: DataFrame) -> list:
    """min, max and unweighted mean price; the mean divides the exact
    decimal sum once, so it does not depend on summation order."""
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price"),
    ]


def price_stats(history: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Min, max and mean historical price per product between two inclusive
    dates. Every product with any history gets a row; products without rows
    in the range get NULLs. Exact repeated rows count once.

    One aggregation pass: rows outside the range feed only the row's
    existence, so no outer join back to the product list is needed.
    """
    _check_range(start, end)
    rows = history.select("product_id", "valid_until", "price").dropDuplicates()
    price_in = F.when(F.col("valid_until").between(ts_lit(start), ts_lit(end)), F.col("price"))
    return rows.groupBy("product_id").agg(
        F.min(price_in).alias("min_price"),
        F.max(price_in).alias("max_price"),
        F.try_divide(F.sum(price_in).cast("double"), F.count(price_in)).alias("avg_price"),
    )


def price_stats_as_written(history: DataFrame, start: str | dt.datetime,
                           end: str | dt.datetime) -> DataFrame:
    """The original function's result: one row per product with history, each
    carrying the statistics of *all* products' rows in the range (its filter
    compared the column with itself)."""
    _check_range(start, end)
    rows = history.select("product_id", "valid_until", "price").dropDuplicates()
    overall = _in_range(rows, start, end).agg(*_stats(rows))
    return attach_one_row(rows.select("product_id").distinct(), overall)


def price_spread(history: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Highest minus lowest price per product within the inclusive range.

    Min and max ignore repeated rows, so no de-duplication shuffle is needed.
    """
    return (_in_range(history, start, end)
            .groupBy("product_id")
            .agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))
            .select("product_id", (F.col("max_price") - F.col("min_price")).alias("spread"),
                    "min_price"))


def top_price_fluctuation(history: DataFrame, start: str | dt.datetime,
                          end: str | dt.datetime) -> DataFrame:
    """The product whose price moved most in percent, (max - min) / min,
    within the range; a zero minimum ranks below all others and ties go to
    the lowest product id. One row, or none for an empty range.

    The top row is found with ``orderBy().limit(1)``, which keeps one
    candidate per partition instead of sorting all products.
    """
    _check_range(start, end)
    per_product = (_in_range(history, start, end)
                   .groupBy("product_id")
                   .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    fluct = F.try_divide(F.col("max_price") - F.col("min_price"), F.col("min_price"))
    return (per_product
            .orderBy((F.col("min_price") == 0).asc(), fluct.desc_nulls_last(),
                     F.col("product_id").asc())
            .limit(1)
            .select("product_id", "min_price", "max_price"))


def top_price_fluctuation_as_written(history: DataFrame, start: str | dt.datetime,
                                     end: str | dt.datetime) -> DataFrame:
    """The original function's pick: largest absolute spread in the range,
    ties to the lowest id, then min and max over *all* that product's rows."""
    _check_range(start, end)
    top = (price_spread(history, start, end)
           .orderBy(F.col("spread").desc(), F.col("product_id").asc())
           .limit(1)
           .select("product_id"))
    bounds = (history.join(F.broadcast(top), "product_id", "left_semi")
              .groupBy("product_id")
              .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return bounds


def reprice_products(products: DataFrame, history: DataFrame, category_id: int,
                     factor: float | str, as_of: str | dt.datetime):
    """Bulk price change for one category, logging each old price.

    Every product of the category with a price gets ``price x factor``
    rounded half up to cents. The old price is logged in the history, valid
    until ``as_of`` minus one day, even when unchanged. A product whose
    history key already exists keeps its price and is left out.

    Returns ``(changes, new_products, new_history_rows)``.
    """
    until = ts_lit(parse_ts(as_of) - dt.timedelta(days=1))
    factor_col = F.lit(str(factor)).cast("decimal(12,6)")
    taken = (history.filter(F.col("valid_until") == until)
             .select(F.col("product_id").alias("barcode")).distinct())
    changes = (products
               .filter((F.col("category_id") == category_id) & F.col("current_price").isNotNull())
               .join(taken, "barcode", "left_anti")
               .select("barcode", F.col("current_price").alias("old_price"),
                       (F.col("current_price") * factor_col).cast("decimal(6,2)")
                       .alias("new_price"),
                       until.alias("history_valid_until")))
    new_products = (products.join(changes.select("barcode", "new_price"), "barcode", "left")
                    .withColumn("current_price",
                                F.coalesce(F.col("new_price"), F.col("current_price")))
                    .select(*products.columns))
    logged = changes.select(F.col("barcode").alias("product_id"),
                            F.col("history_valid_until").alias("valid_until"),
                            F.col("old_price").cast("decimal(12,2)").alias("price"))
    return changes, new_products, logged


class Capture(NamedTuple):
    statuses: DataFrame  # request_id, product_id, status, logged_until, logged_price
    products: DataFrame  # products with the final prices
    logged: DataFrame    # new price-history rows


def capture_price_history(products: DataFrame, history: DataFrame, reqs: DataFrame,
                          materialize=None) -> Capture:
    """Apply price changes per product in ``(requested_at, request_id)``
    order and log each superseded price, valid until one day before the
    change.

    ``reqs`` are distinct 'set_price' calls. A call for an unknown product is
    'unknown_product'. The old price is the price the previous applied call
    set (the current price for the first); when it is not NULL it is logged,
    and a call whose history key is already in the history, or was logged
    by an earlier call, is 'rejected' and changes nothing.

    The old price is the previous applied call's new price: a lag over the
    applied calls, done in two levels (per product and day, then a carry
    across days) so a hot product spreads over many tasks. Whether a call is
    applied depends on the calls before it only through key collisions,
    which need two calls in the same instant; the applied set is found as a
    fixed point that settles the earliest open collision each pass.
    """
    from pyspark.sql import Window

    materialize = materialize or checkpointed
    known = products.select(F.col("barcode").alias("product_id"), "current_price",
                            F.lit(True).alias("_known"))
    calls = reqs.select("request_id", "requested_at", "product_id", "amount").join(
        known, "product_id", "left")
    taken = (history.select("product_id", F.col("valid_until").alias("until"))
             .distinct().withColumn("_taken", F.lit(True)))
    live = (calls.filter(F.col("_known"))
            .withColumn("until", F.col("requested_at") - F.expr("INTERVAL 1 DAY"))
            .join(taken, ["product_id", "until"], "left")
            .withColumn("_taken", F.coalesce(F.col("_taken"), F.lit(False)))
            .withColumn("pos", F.struct("requested_at", "request_id"))
            .withColumn("day", F.date_trunc("day", "requested_at"))
            .withColumn("_applied", F.lit(True)))
    live = materialize(live)
    cols = live.columns
    in_day = Window.partitionBy("product_id", "day").orderBy("pos") \
        .rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("product_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    same_instant = Window.partitionBy("product_id", "requested_at").orderBy("request_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    price_set = F.struct(F.col("amount").alias("p"))
    while True:
        last_in_day = F.last(F.when(F.col("_applied"), price_set), ignorenulls=True).over(in_day)
        # a day without an applied call still carries the price of the days before
        day_last = (live.groupBy("product_id", "day")
                    .agg(F.max_by(price_set, F.when(F.col("_applied"), F.col("pos"))).alias("_set")))
        carry = day_last.select("product_id", "day",
                                F.last("_set", ignorenulls=True).over(by_day).alias("_carry"))
        prev = F.coalesce(F.col("_prev_in_day"), F.col("_carry"))
        scored = (live.withColumn("_prev_in_day", last_in_day)
                  .join(carry, ["product_id", "day"], "left")
                  .withColumn("old", F.when(prev.isNotNull(), prev.getField("p"))
                              .otherwise(F.col("current_price").cast("decimal(12,2)")))
                  .withColumn("_logs", F.col("old").isNotNull()))
        earlier_logged = F.max(F.when(F.col("_applied") & F.col("_logs"), F.lit(True))) \
            .over(same_instant)
        scored = materialize(
            scored.withColumn("_next", ~(F.col("_logs") & (
                F.col("_taken") | F.coalesce(earlier_logged, F.lit(False)))))
            .drop("_prev_in_day", "_carry"))
        if scored.filter(F.col("_next") != F.col("_applied")).isEmpty():
            break
        live = materialize(scored.withColumn("_applied", F.col("_next")).select(*cols))
    logs = F.col("_applied") & F.col("_logs")
    done = scored.select(
        "request_id", "product_id",
        F.when(F.col("_applied"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        F.when(logs, F.col("until")).alias("logged_until"),
        F.when(logs, F.col("old")).alias("logged_price"))
    unknown = calls.filter(F.col("_known").isNull()).select(
        "request_id", "product_id", F.lit("unknown_product").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("logged_until"),
        F.lit(None).cast("decimal(12,2)").alias("logged_price"))
    final = (scored.filter("_applied").groupBy("product_id")
             .agg(F.max_by(price_set, F.col("pos")).alias("_final")))
    new_products = (products.join(final.withColumnRenamed("product_id", "barcode"), "barcode",
                                  "left")
                    .withColumn("current_price",
                                F.when(F.col("_final").isNotNull(),
                                       F.col("_final.p").cast(products.schema["current_price"]
                                                              .dataType))
                                .otherwise(F.col("current_price")))
                    .select(*products.columns))
    logged = scored.filter(logs).select("product_id", F.col("until").alias("valid_until"),
                                        F.col("old").alias("price"))
    return Capture(done.unionByName(unknown), new_products, logged)
