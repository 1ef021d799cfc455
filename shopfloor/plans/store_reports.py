"""Read-only store reports: cold chain, price analytics, shelf sales,
sketches, and the staff reports. Each job takes ``(spark, data_dir)``.

Parameters default to the store's standard report settings and can be
overridden by keyword. The SQL constants state the same reports in plain
SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import coldchain, price_ranges, pricing, shelf, sketches, staff
from shopfloor.plans.outputs import run_folder, shared_table, write
from shopfloor.sources.tables import Store

AUDIT_AS_OF = "2019-12-31 07:00:00"
SPREAD_FROM, SPREAD_TO = "2019-01-01 00:00:00", "2019-12-31 23:59:59"
STATS_FROM, STATS_TO = "2017-01-01 00:00:00", "2018-12-31 23:59:59"
SALES_SINCE = "2019-10-01 00:00:00"
REPORT_YEAR = 2019


# --- cold chain ------------------------------------------------------------

def cold_chain_audit(spark: SparkSession, data_dir: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """Flag frozen or chilled products outside their aisle and append the
    run's findings to the shared findings table; returns this run's findings."""
    s = Store(spark, data_dir)
    findings = coldchain.cold_chain_audit(s.products, s.aisles, as_of)
    table = shared_table(spark, "cold_chain_findings", data_dir)
    run = as_of.replace("-", "").replace(":", "").replace(" ", "T")
    path = f"{table}/run={run}"
    write(findings, path)
    return spark.read.parquet(path)


def cold_chain_frozen(spark: SparkSession, data_dir: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """The earlier audit: frozen products outside the frozen aisle only."""
    s = Store(spark, data_dir)
    return coldchain.cold_chain_frozen(s.products, s.aisles, as_of)


COLD_CHAIN_AUDIT_SQL = f"""
SELECT checked_at, barcode, aisle_id, expected_zone FROM (
  SELECT TIMESTAMP '{AUDIT_AS_OF}' AS checked_at, p.barcode, p.aisle_id,
         CASE WHEN p.temperature < 0 AND upper(a.description) <> 'CONGELADOS' THEN 'Congelados'
              WHEN p.temperature BETWEEN 0 AND 6 AND upper(a.description) <> 'REFRIGERADOS'
                THEN 'Refrigerados' END AS expected_zone
  FROM products p JOIN aisles a ON p.aisle_id = a.id
) WHERE expected_zone IS NOT NULL
"""

COLD_CHAIN_FROZEN_SQL = f"""
SELECT TIMESTAMP '{AUDIT_AS_OF}' AS checked_at, p.barcode, p.aisle_id
FROM products p JOIN aisles a ON p.aisle_id = a.id
WHERE p.temperature < 0 AND upper(a.description) <> 'CONGELADOS'
"""


# --- price analytics -------------------------------------------------------

def price_stats(spark: SparkSession, data_dir: str, start: str = STATS_FROM,
                end: str = STATS_TO) -> DataFrame:
    return pricing.price_stats(Store(spark, data_dir).price_history, start, end)


def prices_before_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested price change, the range and mean of the product's prices in
    the year before it, to tell slips from real changes."""
    s = Store(spark, data_dir)
    calls = s.requests.where("action = 'set_price'").dropDuplicates(["request_id"]).select(
        "request_id", "product_id", (F.col("requested_at") - F.expr("INTERVAL 365 DAYS")).alias("start"),
        F.col("requested_at").alias("end"))
    return price_ranges.price_stats_of_requests(calls, s.price_history)


PRICES_BEFORE_CHANGES_SQL = """
WITH c AS (SELECT request_id, any_value(product_id) AS product_id, any_value(requested_at) AS asked_at
           FROM requests WHERE action = 'set_price' GROUP BY request_id),
h AS (SELECT DISTINCT product_id, valid_until, price FROM price_history)
SELECT request_id, c.product_id, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price, count(price) AS prices
FROM c LEFT JOIN h ON c.product_id = h.product_id AND valid_until BETWEEN asked_at - INTERVAL 365 DAY AND asked_at
GROUP BY ALL
"""


def price_stats_as_written(spark: SparkSession, data_dir: str, start: str = STATS_FROM,
                           end: str = STATS_TO) -> DataFrame:
    return pricing.price_stats_as_written(Store(spark, data_dir).price_history, start, end)


def price_spread(spark: SparkSession, data_dir: str, start: str = SPREAD_FROM,
                 end: str = SPREAD_TO) -> DataFrame:
    return pricing.price_spread(Store(spark, data_dir).price_history, start, end)


def top_price_fluctuation(spark: SparkSession, data_dir: str, start: str = SPREAD_FROM,
                          end: str = SPREAD_TO) -> DataFrame:
    return pricing.top_price_fluctuation(Store(spark, data_dir).price_history, start, end)


def top_price_fluctuation_as_written(spark: SparkSession, data_dir: str,
                                     start: str = SPREAD_FROM, end: str = SPREAD_TO) -> DataFrame:
    return pricing.top_price_fluctuation_as_written(
        Store(spark, data_dir).price_history, start, end)


def _range(start: str, end: str) -> str:
    return f"valid_until BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"


PRICE_STATS_SQL = f"""
WITH h AS (SELECT DISTINCT product_id, valid_until, price FROM price_history)
SELECT product_id,
       min(price) FILTER (WHERE {_range(STATS_FROM, STATS_TO)}) AS min_price,
       max(price) FILTER (WHERE {_range(STATS_FROM, STATS_TO)}) AS max_price,
       CAST(avg(price) FILTER (WHERE {_range(STATS_FROM, STATS_TO)}) AS DOUBLE) AS avg_price
FROM h GROUP BY product_id
"""

PRICE_STATS_AS_WRITTEN_SQL = f"""
WITH h AS (SELECT DISTINCT product_id, valid_until, price FROM price_history),
s AS (SELECT min(price) AS mn, max(price) AS mx, CAST(avg(price) AS DOUBLE) AS av
      FROM h WHERE {_range(STATS_FROM, STATS_TO)})
SELECT p.product_id, s.mn AS min_price, s.mx AS max_price, s.av AS avg_price
FROM (SELECT DISTINCT product_id FROM h) p CROSS JOIN s
"""

PRICE_SPREAD_SQL = f"""
SELECT product_id, max(price) - min(price) AS spread, min(price) AS min_price
FROM price_history WHERE {_range(SPREAD_FROM, SPREAD_TO)} GROUP BY product_id
"""

TOP_PRICE_FLUCTUATION_SQL = f"""
WITH p AS (SELECT product_id, min(price) AS min_price, max(price) AS max_price
           FROM price_history WHERE {_range(SPREAD_FROM, SPREAD_TO)} GROUP BY product_id)
SELECT product_id, min_price, max_price FROM p
ORDER BY (min_price = 0),
         CASE WHEN min_price <> 0 THEN (max_price - min_price) / min_price END DESC NULLS LAST,
         product_id
LIMIT 1
"""

TOP_PRICE_FLUCTUATION_AS_WRITTEN_SQL = f"""
WITH p AS (SELECT product_id, max(price) - min(price) AS spread
           FROM price_history WHERE {_range(SPREAD_FROM, SPREAD_TO)} GROUP BY product_id),
t AS (SELECT product_id FROM p ORDER BY spread DESC, product_id LIMIT 1)
SELECT h.product_id, min(h.price) AS min_price, max(h.price) AS max_price
FROM price_history h JOIN t ON h.product_id = t.product_id GROUP BY h.product_id
"""


# --- shelf sales -----------------------------------------------------------

def units_sold_since(spark: SparkSession, data_dir: str, since: str = SALES_SINCE) -> DataFrame:
    s = Store(spark, data_dir)
    return shelf.units_sold_since(s.products, s.receipt_lines, s.receipts, since)


def units_sold_since_as_written(spark: SparkSession, data_dir: str,
                                since: str = SALES_SINCE) -> DataFrame:
    s = Store(spark, data_dir)
    return shelf.units_sold_since_as_written(s.products, s.receipt_lines, s.receipts, since)


def best_worst_seller(spark: SparkSession, data_dir: str, since: str = SALES_SINCE) -> DataFrame:
    return shelf.best_worst_seller(units_sold_since(spark, data_dir, since))


def best_worst_seller_as_written(spark: SparkSession, data_dir: str,
                                 since: str = SALES_SINCE) -> DataFrame:
    return shelf.best_worst_seller_as_written(units_sold_since_as_written(spark, data_dir, since))


def _reallocate(spark: SparkSession, data_dir: str, since: str, as_written: bool) -> DataFrame:
    s = Store(spark, data_dir)
    picks = (best_worst_seller_as_written if as_written else best_worst_seller)(
        spark, data_dir, since)
    moves = shelf.shelf_moves(s.products, picks, as_written=as_written)
    job = "reallocate_shelf_as_written" if as_written else "reallocate_shelf"
    folder = run_folder(spark, job, data_dir)
    write(moves, f"{folder}/moves")
    written = spark.read.parquet(f"{folder}/moves")
    write(shelf.apply_shelf_moves(s.products, written), f"{folder}/products")
    return written


def reallocate_shelf(spark: SparkSession, data_dir: str, since: str = SALES_SINCE) -> DataFrame:
    """Move half a metre from the worst to the best seller when the donor can
    spare it; writes the new product table and returns the changed rows."""
    return _reallocate(spark, data_dir, since, as_written=False)


def reallocate_shelf_as_written(spark: SparkSession, data_dir: str,
                                since: str = SALES_SINCE) -> DataFrame:
    return _reallocate(spark, data_dir, since, as_written=True)


def _units_sql(since: str, outer: bool) -> str:
    join = "LEFT JOIN" if outer else "JOIN"
    units = "coalesce(s.units, 0)" if outer else "s.units"
    return f"""
WITH l AS (SELECT DISTINCT product_id, line, quantity, receipt_id FROM receipt_lines),
s AS (SELECT l.product_id, sum(l.quantity) AS units
      FROM l JOIN receipts r ON l.receipt_id = r.id
      WHERE r.ordered_at >= TIMESTAMP '{since}' GROUP BY l.product_id)
SELECT p.barcode, p.current_price, CAST({units} AS DECIMAL(22,3)) AS units
FROM products p {join} s ON p.barcode = s.product_id
"""


UNITS_SOLD_SINCE_SQL = _units_sql(SALES_SINCE, outer=True)
UNITS_SOLD_SINCE_AS_WRITTEN_SQL = _units_sql(SALES_SINCE, outer=False)


def _best_worst_sql(units_sql: str, worst_price_order: str) -> str:
    return f"""
WITH u AS ({units_sql}),
b AS (SELECT 'best' AS role, barcode, current_price, units FROM u
      ORDER BY units DESC, current_price DESC NULLS LAST, barcode LIMIT 1),
w AS (SELECT 'worst' AS role, barcode, current_price, units FROM u
      ORDER BY units ASC, current_price {worst_price_order} NULLS LAST, barcode LIMIT 1)
SELECT * FROM b UNION ALL SELECT * FROM w
"""


BEST_WORST_SELLER_SQL = _best_worst_sql(UNITS_SOLD_SINCE_SQL, "ASC")
BEST_WORST_SELLER_AS_WRITTEN_SQL = _best_worst_sql(UNITS_SOLD_SINCE_AS_WRITTEN_SQL, "DESC")

REALLOCATE_SHELF_SQL = f"""
WITH bw AS ({BEST_WORST_SELLER_SQL}),
m AS (SELECT (SELECT barcode FROM bw WHERE role = 'best') AS best,
             (SELECT barcode FROM bw WHERE role = 'worst') AS worst),
mv AS (SELECT m.*, p.shelf_metres AS wm FROM m JOIN products p ON p.barcode = m.worst
       WHERE m.best <> m.worst AND p.shelf_metres > 0.5)
SELECT p.barcode, p.shelf_metres AS metres_before,
       CAST(CASE WHEN p.barcode = mv.worst THEN p.shelf_metres - 0.5
                 ELSE coalesce(p.shelf_metres, 0) + 0.5 END AS DECIMAL(12,3)) AS metres_after
FROM products p JOIN mv ON p.barcode = mv.best OR p.barcode = mv.worst
"""

REALLOCATE_SHELF_AS_WRITTEN_SQL = f"""
WITH bw AS ({BEST_WORST_SELLER_AS_WRITTEN_SQL}),
m AS (SELECT (SELECT barcode FROM bw WHERE role = 'best') AS best,
             (SELECT barcode FROM bw WHERE role = 'worst') AS worst),
mv AS (SELECT m.* FROM m JOIN products p ON p.barcode = m.worst WHERE p.shelf_metres > 0.5),
ch AS (SELECT p.barcode, p.shelf_metres AS metres_before,
              p.shelf_metres + CASE WHEN p.barcode = mv.worst THEN -0.5 ELSE 0 END
                             + CASE WHEN p.barcode = mv.best THEN 0.5 ELSE 0 END AS metres_after
       FROM products p JOIN mv ON p.barcode = mv.best OR p.barcode = mv.worst)
SELECT barcode, metres_before, CAST(metres_after AS DECIMAL(12,3)) AS metres_after
FROM ch WHERE metres_after IS DISTINCT FROM metres_before
"""


# --- sketches --------------------------------------------------------------

def approx_members_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_members_by_quarter(Store(spark, data_dir).receipts)


def approx_line_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return sketches.approx_line_quantity_quantiles(s.receipt_lines, s.products)


# --- staff reports ---------------------------------------------------------

def employee_of_year(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    return staff.employee_of_year(Store(spark, data_dir).receipts, year)


EMPLOYEE_OF_YEAR_SQL = f"""
SELECT employee_id, count(*) AS receipts FROM receipts
WHERE year(ordered_at) = {REPORT_YEAR}
GROUP BY employee_id ORDER BY receipts DESC, employee_id LIMIT 1
"""
