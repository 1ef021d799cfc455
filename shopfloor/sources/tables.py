"""Declared schemas of the twelve store tables and scans that enforce them.

Every table is one Parquet dataset ``<dir>/<name>.parquet``. Timestamps are
local store time without a zone (``timestamp_ntz``); money is
``decimal(12,2)`` (product price ``decimal(6,2)``); measures are
``decimal(12,3)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.session import cut_shuffles_finely

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(6, 2)
MEASURE = T.DecimalType(12, 3)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "vat_rates": _struct(("vat_code", L), ("percentage", I), ("description", S)),
    "categories": _struct(("id", L), ("name", S), ("vat_code", L)),
    "aisles": _struct(("id", L), ("description", S)),
    "job_titles": _struct(("id", L), ("name", S)),
    "products": _struct(
        ("barcode", L), ("description", S), ("stock", MEASURE), ("shelf_stock", MEASURE),
        ("temperature", MEASURE), ("net_weight", MEASURE), ("category_id", L),
        ("shelf_metres", MEASURE), ("current_price", PRICE), ("aisle_id", L)),
    "receipts": _struct(
        ("id", L), ("ordered_at", TS), ("employee_id", L), ("points", I),
        ("member_dni", S), ("total", MONEY)),
    "receipt_lines": _struct(
        ("product_id", L), ("line", L), ("quantity", MEASURE), ("receipt_id", L)),
    "price_history": _struct(("product_id", L), ("valid_until", TS), ("price", MONEY)),
    "employees": _struct(
        ("id", L), ("dni", S), ("name", S), ("surname1", S), ("surname2", S),
        ("address", S), ("postcode", I), ("phone", S), ("email", S),
        ("job_title_id", L), ("hired_at", TS), ("username", S)),
    "payslips": _struct(
        ("issued_at", TS), ("net_pay", MONEY), ("employee_id", L), ("gross_pay", MONEY),
        ("username", S)),
    "members": _struct(
        ("dni", S), ("member_no", L), ("card_no", L), ("points", L), ("phone", S),
        ("email", S)),
    "requests": _struct(
        ("request_id", L), ("requested_at", TS), ("action", S), ("dni", S),
        ("member_no", L), ("receipt_id", L), ("product_id", L), ("aisle_id", L),
        ("text_value", S), ("postcode", I), ("amount", MONEY), ("net_amount", MONEY)),
}

# Columns each table requires to be filled (the store's NOT NULL rules).
MANDATORY: dict[str, list[str]] = {
    "products": ["barcode", "stock", "shelf_stock", "category_id"],
    "categories": ["id", "name", "vat_code"],
    "vat_rates": ["vat_code", "percentage"],
    "aisles": ["id"],
    "job_titles": ["id", "name"],
    "receipts": ["id", "ordered_at", "employee_id"],
    "receipt_lines": ["product_id", "line", "quantity", "receipt_id"],
    "price_history": ["product_id", "valid_until", "price"],
    "employees": ["id", "dni", "name", "surname1", "address", "postcode", "phone",
                  "email", "job_title_id", "hired_at"],
    "payslips": ["issued_at", "net_pay", "employee_id", "gross_pay"],
    "members": ["dni", "member_no", "card_no", "points", "email"],
    "requests": ["request_id", "requested_at", "action"],
}

STORE_TABLES = list(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail unless the file's column names and types equal ``expected``.

    Only the Parquet footer is read, so this costs no scan.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType) for f in expected.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if want != have:
        raise SchemaMismatch(f"{path}: expected {want}, found {have}")


def scan_table(spark: SparkSession, data_dir: str, name: str,
               validate: bool = False) -> DataFrame:
    """Read one store table under its declared schema.

    Column pruning and filters are pushed into the Parquet scan by Spark.
    With ``validate`` the file's own schema is compared first.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Store:
    """Lazy accessor for the store tables of one folder: ``store.products``. Lets the
    session cut shuffles finely, as the tables may be large."""

    def __init__(self, spark: SparkSession, data_dir: str):
        cut_shuffles_finely(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.data_dir, name)
