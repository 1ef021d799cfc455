"""VAT reporting: the product tax view, sold lines and the quarterly VAT total.

Lines are valued at the product's *current* price: receipt lines hold no
price of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dims import attach_one_row

LINE_KEY = ["product_id", "line", "quantity", "receipt_id"]

# The report's decimal type: exact sums of quantity x price x rate / 100.
VAT_TOTAL = "decimal(38,7)"


def product_vat(products: DataFrame, categories: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """VAT percentage and current price of every product whose category and
    VAT code are known: ``barcode, vat_rate, current_price``.

    Categories and rates are small fixed tables, broadcast after a row-count
    check, so the product side is never shuffled.
    """
    cats = categories.select(F.col("id").alias("category_id"), "vat_code")
    rates = vat_rates.select("vat_code", F.col("percentage").alias("vat_rate"))
    return (
        products.select("barcode", "category_id", "current_price")
        .join(cats, "category_id")
        .join(rates, "vat_code")
        .select("barcode", F.col("vat_rate").cast("int"), "current_price")
    )


def lines_with_receipts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct receipt lines of known receipts, with the receipt's ``ordered_at``.

    The join shuffles both sides on the receipt id; exact repeated lines are
    then dropped on that same partitioning, so de-duplication costs no
    second shuffle.
    """
    rec = receipts.select(F.col("id").alias("receipt_id"), "ordered_at")
    return lines.select(*LINE_KEY).join(rec, "receipt_id").dropDuplicates(LINE_KEY)


def sales_lines(receipts: DataFrame, lines: DataFrame, vat: DataFrame) -> DataFrame:
    """Every distinct sold line of a known receipt and a taxed product, with
    its calendar year and quarter, VAT rate and the product's current price."""
    pv = vat.select(F.col("barcode").alias("product_id"), "vat_rate", "current_price")
    return (
        lines_with_receipts(lines, receipts)
        .join(pv, "product_id")
        .select(
            "receipt_id", "product_id", "line", "quantity",
            F.year("ordered_at").alias("year"),
            F.quarter("ordered_at").alias("quarter"),
            "vat_rate", "current_price",
        )
    )


def _line_factor(price, rate):
    """Price x rate / 100 as an exact decimal(13,4); multiplying by 0.01
    keeps the arithmetic in decimals instead of a division."""
    return price * rate.cast("decimal(3,0)") * F.lit(0.01).cast("decimal(2,2)")


def vat_by_quarter(receipts: DataFrame, lines: DataFrame, vat: DataFrame) -> DataFrame:
    """Total VAT of sold goods per calendar year and quarter, unrounded.

    Quantities are summed per product and quarter before the product join,
    so the join sees at most one row per product and quarter however skewed
    the lines are; the sum is exact because price and rate are constant per
    product. Lines with a NULL price add nothing; a quarter whose lines are
    all unpriced reports NULL.
    """
    units = (
        lines_with_receipts(lines, receipts)
        .groupBy(
            "product_id",
            F.year("ordered_at").alias("year"),
            F.quarter("ordered_at").alias("quarter"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    pv = vat.select(
        F.col("barcode").alias("product_id"),
        _line_factor(F.col("current_price"), F.col("vat_rate")).alias("factor"),
    )
    return (
        units.join(pv, "product_id")
        .groupBy("year", "quarter")
        .agg(F.sum(F.col("units").cast("decimal(21,3)") * F.col("factor")).alias("vat_total"))
        .select("year", "quarter", F.col("vat_total").cast(VAT_TOTAL))
    )


def vat_by_quarter_from_sales(sales: DataFrame) -> DataFrame:
    """The quarterly VAT total computed straight from ``sales_lines`` rows."""
    return (
        sales.groupBy("year", "quarter")
        .agg(F.sum(F.col("quantity").cast("decimal(21,3)")
                   * _line_factor(F.col("current_price"), F.col("vat_rate"))).alias("vat_total"))
        .select("year", "quarter", F.col("vat_total").cast(VAT_TOTAL))
    )


def vat_by_quarter_as_written(receipts: DataFrame, lines: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """The quarterly report with the original view's three faults kept.

    * Lines are paired with *every* product of a known category instead of
      their own product. The pairing is never materialised: the total
      factors into (sum of the period's quantities) x (sum over products of
      price x code / 100), so the product side collapses to one row.
    * The VAT code (1, 2, 3) is used as the percentage.
    * The quarter is ``round(month / 3)``, mapping months 1..12 to
      0,1,1,1,2,2,2,3,3,3,4,4, i.e. ``(month + 1) div 3``.
    """
    cats = categories.select(F.col("id").alias("category_id"), "vat_code")
    product_side = (
        products.select("category_id", "current_price")
        .join(cats, "category_id")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.sum(_line_factor(F.col("current_price"), F.col("vat_code"))).alias("price_code"),
        )
        .filter(F.col("n_products") > 0)
        .select(F.col("price_code").cast("decimal(16,4)").alias("price_code"))
    )
    periods = (
        lines_with_receipts(lines, receipts)
        .groupBy(
            F.year("ordered_at").alias("year"),
            F.expr("(month(ordered_at) + 1) div 3").cast("int").alias("quarter"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    return attach_one_row(periods, product_side).select(
        "year", "quarter",
        (F.col("units").cast("decimal(21,3)") * F.col("price_code"))
        .cast(VAT_TOTAL).alias("vat_total"),
    )
