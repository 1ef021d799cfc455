"""VAT report jobs over a folder of store tables.

Each job takes ``(spark, data_dir)`` and returns the report as a lazy
DataFrame. The SQL constants state the same reports in plain SQL over the
tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import tax
from shopfloor.sources.tables import Store


def product_vat(spark: SparkSession, data_dir: str) -> DataFrame:
    """VAT percentage and current price per product with a known category."""
    s = Store(spark, data_dir)
    return tax.product_vat(s.products, s.categories, s.vat_rates)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold line with its year, quarter, VAT rate and current price."""
    s = Store(spark, data_dir)
    return tax.sales_lines(s.receipts, s.receipt_lines,
                           tax.product_vat(s.products, s.categories, s.vat_rates))


def vat_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total VAT per calendar year and quarter at current prices."""
    s = Store(spark, data_dir)
    return tax.vat_by_quarter(s.receipts, s.receipt_lines,
                              tax.product_vat(s.products, s.categories, s.vat_rates))


def vat_by_quarter_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly report with the original view's join, rate and quarter faults."""
    s = Store(spark, data_dir)
    return tax.vat_by_quarter_as_written(s.receipts, s.receipt_lines, s.products, s.categories)


PRODUCT_VAT_SQL = """
SELECT p.barcode, CAST(v.percentage AS INTEGER) AS vat_rate, p.current_price
FROM products p
JOIN categories c ON p.category_id = c.id
JOIN vat_rates v ON c.vat_code = v.vat_code
"""

SALES_LINES_SQL = """
WITH l AS (SELECT DISTINCT product_id, line, quantity, receipt_id FROM receipt_lines),
pv AS (""" + PRODUCT_VAT_SQL + """)
SELECT l.receipt_id, l.product_id, l.line, l.quantity,
       CAST(year(r.ordered_at) AS INTEGER) AS year,
       CAST(quarter(r.ordered_at) AS INTEGER) AS quarter,
       pv.vat_rate, pv.current_price
FROM l JOIN receipts r ON l.receipt_id = r.id
JOIN pv ON l.product_id = pv.barcode
"""

VAT_BY_QUARTER_SQL = """
WITH s AS (""" + SALES_LINES_SQL + """)
SELECT year, quarter,
       CAST(SUM(quantity * current_price * vat_rate * 0.01) AS DECIMAL(38,7)) AS vat_total
FROM s GROUP BY year, quarter
"""

VAT_BY_QUARTER_AS_WRITTEN_SQL = """
WITH l AS (SELECT DISTINCT product_id, line, quantity, receipt_id FROM receipt_lines),
lr AS (
  SELECT CAST(year(r.ordered_at) AS INTEGER) AS year,
         CAST(round(month(r.ordered_at) / 3.0) AS INTEGER) AS quarter,
         l.quantity
  FROM l JOIN receipts r ON l.receipt_id = r.id),
pc AS (
  SELECT p.current_price, c.vat_code FROM products p JOIN categories c ON p.category_id = c.id)
SELECT lr.year, lr.quarter,
       CAST(SUM(lr.quantity * pc.current_price * pc.vat_code * 0.01) AS DECIMAL(38,7)) AS vat_total
FROM lr CROSS JOIN pc
GROUP BY lr.year, lr.quarter
"""
