"""Ingest, layout and SQL exposure jobs over a folder of store tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import checkout, tax
from shopfloor.plans.outputs import run_folder, write
from shopfloor.sources.ingest import (
    FILLED, distinct_flagged, read_declared, split_flagged, write_clustered,
)
from shopfloor.sources.tables import SCHEMAS, STORE_TABLES, Store

#: Fields of the exported product catalogue, in order.
CATALOGUE = ["barcode", "description", "stock", "shelf_stock", "current_price"]
VIEW_NAMES = ("v_vat_product", "v_sales", "v_vat_quarter", "v_max_discount")


def ingest_store_tables(spark: SparkSession, data_dir: str,
                        tables: list[str] | None = None) -> DataFrame:
    """Read every store table under its declared schema, keep repeated rows
    once, quarantine rows missing a mandatory value and write one clean
    table and one quarantine table per input.

    The de-duplicating aggregate runs once per table: its distinct rows,
    with copy counts and the quarantine flag, are staged and then split.

    Every run writes under its own fresh folder, so a rerun on the same
    input writes the same tables again without touching earlier runs or
    appending to them. Returns one summary row per table, read back from
    what was written.
    """
    root = run_folder(spark, "ingest_store_tables", data_dir)
    summaries = []
    for name in tables or STORE_TABLES:
        staged = f"{root}/staged/{name}"
        write(distinct_flagged(read_declared(spark, data_dir, name), FILLED[name]), staged)
        result = split_flagged(spark.read.parquet(staged), name)
        write(result.clean, f"{root}/clean/{name}")
        write(result.quarantine, f"{root}/quarantine/{name}")
        summaries.append(result.summary)
    write(reduce(DataFrame.unionByName, summaries).coalesce(1), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def write_clustered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products in folders per category, sorted by barcode within
    each, and return the table read back from that layout."""
    s = Store(spark, data_dir)
    path = run_folder(spark, "products_by_category", data_dir)
    write_clustered(s.products, path, ["category_id"], ["barcode"])
    schema = SCHEMAS["products"]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the report views to SQL by fixed lower-case names and return
    ``SELECT * FROM v_vat_quarter``.

    The views are lazy: each SQL query over them is planned afresh, so
    filters written by SQL users reach the Parquet scans.
    """
    s = Store(spark, data_dir)
    pv = tax.product_vat(s.products, s.categories, s.vat_rates)
    views = {
        "v_vat_product": pv,
        "v_sales": tax.sales_lines(s.receipts, s.receipt_lines, pv),
        "v_vat_quarter": tax.vat_by_quarter(s.receipts, s.receipt_lines, pv),
        "v_max_discount": checkout.max_discount(s.members),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql("SELECT * FROM v_vat_quarter")


def load_locale_text(spark: SparkSession, data_dir: str, text_path: str) -> DataFrame:
    """Parse price history exported as Spanish-locale text at ``text_path``;
    writes the typed rows and the rejected raw lines, returns the rows."""
    from shopfloor.plans.outputs import write_outputs
    from shopfloor.sources.ingest import read_locale_text

    parsed = read_locale_text(spark, text_path, "price_history")
    return write_outputs(spark, run_folder(spark, "load_locale_text", data_dir),
                         {"rows": parsed.rows, "rejects": parsed.rejects}, "rows")


def load_product_catalogue(spark: SparkSession, data_dir: str, text_path: str) -> DataFrame:
    """Load the product catalogue from the Spanish-locale text files at ``text_path``,
    whose quoted descriptions may hold line breaks; writes the typed rows and the
    rejected records, returns the rows."""
    from pyspark.sql import types as T

    from shopfloor.plans.outputs import write_outputs
    from shopfloor.sources.quoted_text import cut_records, parse_records, read_lines

    schema = T.StructType([SCHEMAS["products"][c] for c in CATALOGUE])
    parsed = parse_records(cut_records(read_lines(spark, text_path)), schema)
    return write_outputs(spark, run_folder(spark, "product_catalogue", data_dir),
                         {"rows": parsed.rows, "rejects": parsed.rejects}, "rows")


def append_receipts(spark: SparkSession, data_dir: str, target: DataFrame,
                    batch: DataFrame) -> DataFrame:
    """Append a receipt batch to a receipt table, refusing ids already there
    or repeated in the batch (batch order: ordered_at, then id); writes the
    grown table and the refused rows, returns one status per batch row."""
    from shopfloor.plans.outputs import write_outputs
    from shopfloor.sources.ingest import append_rows

    result = append_rows(target, batch, "id", ["ordered_at", "id"])
    return write_outputs(spark, run_folder(spark, "append_receipts", data_dir), {
        "statuses": result.statuses, "receipts": result.table, "refused": result.refused,
    }, "statuses")


def evolve_receipts_schema(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Receipts stored in several layouts (older files lack ``total``) read
    as one table under the current receipt schema."""
    from shopfloor.sources.ingest import read_evolving

    return read_evolving(spark, paths, SCHEMAS["receipts"])


def assign_surrogate_keys(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Fresh employee ids for rows that arrive without one, continuing after
    the largest id in use, in order of hiring time, document and name."""
    from pyspark.sql import functions as F

    from shopfloor.sources.ingest import assign_surrogate_keys as assign

    ordered = [F.col("hired_at"), F.col("dni"), F.col("name")]
    return assign(existing, new, "id", ordered).select("dni", "hired_at", "id")


def findings_on_day(findings: DataFrame, day: str) -> DataFrame:
    """The cold-chain findings recorded on one calendar day."""
    from shopfloor.operators import coldchain

    return coldchain.findings_on_day(findings, day)


def _ingest_sql(name: str) -> str:
    from pyspark.sql import types as T

    schema = SCHEMAS[name]
    tests = []
    for c in FILLED[name]:
        if isinstance(schema[c].dataType, T.StringType):
            tests.append(f"{c} IS NULL OR {c} = ''")
        else:
            tests.append(f"{c} IS NULL")
    bad = " OR ".join(tests)
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
       (SELECT count(*) FROM {name}) - count(*) AS duplicates_dropped,
       count(*) FILTER (WHERE {bad}) AS quarantined,
       count(*) FILTER (WHERE NOT ({bad})) AS rows_out
FROM (SELECT DISTINCT * FROM {name})"""


INGEST_STORE_TABLES_SQL = " UNION ALL ".join(_ingest_sql(n) for n in STORE_TABLES)

WRITE_CLUSTERED_PRODUCTS_SQL = "SELECT * FROM products"
