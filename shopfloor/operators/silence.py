"""Products that stopped selling: spells of steady sales and the silences between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.columns import ts_lit

#: Days without a sale after which a product counts as silent.
SILENT_DAYS = 28


def _after(time: str | Column, days: int) -> Column:
    return (F.col(time) if isinstance(time, str) else time) + F.make_dt_interval(F.lit(days))


def daily_sales(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """The first and last sale of each product and day as a short spell: ``product_id``,
    ``sold_from``, ``sold_to``. However much a product sells, it has one row a day."""
    sold = (lines.where("quantity > 0").select("product_id", "receipt_id")
            .join(receipts.select(F.col("id").alias("receipt_id"), "ordered_at"), "receipt_id")
            .join(products.select(F.col("barcode").alias("product_id")), "product_id", "left_semi"))
    return sold.where("ordered_at is not null").groupBy("product_id", F.to_date("ordered_at").alias("day")).agg(
        F.min("ordered_at").alias("sold_from"), F.max("ordered_at").alias("sold_to")).drop("day")


def merged_spells(spells: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Join spells of a product that lie ``silent_days`` or less apart. The order in
    which sales became known and repeated ones make no difference."""
    order = Window.partitionBy("product_id").orderBy("sold_from", "sold_to")
    reached = F.max("sold_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("sold_from") > _after(reached, silent_days)).cast("int"), F.lit(1))
    return (spells.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(order))
            .groupBy("product_id", "_spell").agg(F.min("sold_from").alias("sold_from"), F.max("sold_to").alias("sold_to"))
            .drop("_spell"))


def silences(spells: DataFrame, until: str | dt.datetime | Column, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Each silence whose alert is due by ``until``: ``product_id``, ``last_sold_at``,
    ``alert_at`` and ``resumed_at``, null while the product has not sold again."""
    order = Window.partitionBy("product_id").orderBy("sold_from")
    return spells.select("product_id", F.col("sold_to").alias("last_sold_at"), _after("sold_to", silent_days).alias("alert_at"),
                         F.lead("sold_from").over(order).alias("resumed_at")).where(
        F.col("alert_at") <= (until if isinstance(until, Column) else ts_lit(until)))
