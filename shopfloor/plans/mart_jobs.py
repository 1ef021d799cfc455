"""The monthly sales mart over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import mart
from shopfloor.plans.outputs import run_folder, write, write_outputs
from shopfloor.sources.tables import Store


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every sold line at the price of its day and publish sales, VAT and
    the members' share per month and category. The valued lines are written
    beside the report."""
    s = Store(spark, data_dir)
    folder = run_folder(spark, "sales_mart", data_dir)
    lines = write(mart.valued_lines(s.receipt_lines, s.receipts, s.products, s.categories, s.vat_rates,
                                    s.price_history), f"{folder}/lines")
    return write_outputs(spark, folder, {"monthly": mart.monthly_sales(spark.read.parquet(lines))}, "monthly")


BUILD_SALES_MART_SQL = """
WITH h AS (SELECT DISTINCT product_id, valid_until, price FROM price_history),
l AS (SELECT l.*, r.ordered_at, r.member_dni, p.category_id, p.current_price, v.percentage
      FROM (SELECT DISTINCT product_id, line, quantity, receipt_id FROM receipt_lines) l
      JOIN receipts r ON l.receipt_id = r.id JOIN products p ON l.product_id = p.barcode
      JOIN categories c ON p.category_id = c.id JOIN vat_rates v ON c.vat_code = v.vat_code),
p AS (SELECT l.*, coalesce(h.price, l.current_price) AS price
      FROM l ASOF LEFT JOIN h ON l.product_id = h.product_id AND h.valid_until >= l.ordered_at)
SELECT year(ordered_at) AS year, month(ordered_at) AS month, category_id,
       count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units,
       coalesce(sum(quantity * price), 0) AS revenue,
       coalesce(sum(quantity * price * percentage * 0.01), 0) AS vat,
       coalesce(sum(quantity * price) FILTER (WHERE member_dni IS NOT NULL), 0) AS member_revenue
FROM p GROUP BY ALL
"""
