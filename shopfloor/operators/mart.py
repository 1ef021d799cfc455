"""Sold lines valued at the price of their day, and the monthly sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.tax import LINE_KEY


def valued_lines(lines: DataFrame, receipts: DataFrame, products: DataFrame, categories: DataFrame,
                 vat_rates: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct line of a known receipt and a product with a known VAT
    rate, with its ``price``, ``revenue`` and ``vat``.

    A line takes the price that the history says was valid until the earliest
    time at or after the sale, else the current one. A product's history travels
    with the product as a sorted array, so lines join once, on the product, and
    a product with many lines can be split over tasks.
    """
    prices = history.groupBy("product_id").agg(
        F.array_sort(F.collect_set(F.struct("valid_until", F.col("price").alias("p")))).alias("_prices"))
    priced = (products.select(F.col("barcode").alias("product_id"), "category_id", "current_price")
              .join(categories.select(F.col("id").alias("category_id"), "vat_code"), "category_id")
              .join(vat_rates.select("vat_code", "percentage"), "vat_code")
              .join(prices, "product_id", "left").drop("vat_code"))
    sold = receipts.select(F.col("id").alias("receipt_id"), "ordered_at", "member_dni")
    later = F.filter("_prices", lambda x: x["valid_until"] >= F.col("ordered_at"))
    price = F.coalesce(F.get(later, F.lit(0))["p"], F.col("current_price").cast("decimal(12,2)"))
    revenue = F.col("quantity") * F.col("price")
    return (lines.select(*LINE_KEY).join(sold, "receipt_id").dropDuplicates(LINE_KEY)
            .join(priced, "product_id")
            .withColumn("price", price).drop("_prices", "current_price")
            .withColumn("revenue", revenue.cast("decimal(25,5)"))
            .withColumn("vat", (F.col("revenue") * F.col("percentage").cast("decimal(3,0)")
                                * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(31,7)")))


def monthly_sales(valued: DataFrame) -> DataFrame:
    """Sales per calendar month and category of :func:`valued_lines`; a line
    without a price adds nothing to the amounts."""
    month = ["year", "month", "category_id"]
    dated = valued.withColumns({"year": F.year("ordered_at"), "month": F.month("ordered_at")})
    amounts = dated.select(*month, "quantity", "revenue", "vat",
                           F.when(F.col("member_dni").isNotNull(), F.col("revenue")).alias("member_revenue"))
    # most receipts have one line in a category, so telling them apart moves nearly every line: without its amounts
    receipts = dated.select(*month, "receipt_id").distinct().select(*month, F.lit(1).alias("receipts"))
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return amounts.unionByName(receipts, allowMissingColumns=True).groupBy(*month).agg(
        F.count("receipts").alias("receipts"), total("quantity", "decimal(22,3)").alias("units"),
        total("revenue", "decimal(38,5)").alias("revenue"), total("vat", "decimal(38,7)").alias("vat"),
        total("member_revenue", "decimal(38,5)").alias("member_revenue"))
