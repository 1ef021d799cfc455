"""Bringing data in and laying it out: typed ingest with de-duplication and
quarantine, Spanish-locale text, keyed appends, schema evolution, fresh
surrogate keys and clustered layouts.

Every function is DataFrame-in, DataFrame-out or writes under a path it is
given; nothing is collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.lineage import Materialize, checkpointed
from shopfloor.sources.tables import SCHEMAS, check_schema, table_path

# Columns each table must have filled before it is admitted by the ingest.
FILLED: dict[str, list[str]] = {
    "vat_rates": ["vat_code", "percentage", "description"],
    "categories": ["id", "name", "vat_code"],
    "aisles": ["id"],
    "job_titles": ["id", "name"],
    "products": ["barcode", "stock", "shelf_stock", "category_id"],
    "receipts": ["id", "ordered_at", "employee_id"],
    "receipt_lines": ["product_id", "line", "quantity", "receipt_id"],
    "price_history": ["product_id", "valid_until", "price"],
    "employees": ["id", "dni", "name", "surname1", "address", "postcode", "phone", "email",
                  "job_title_id", "hired_at"],
    "payslips": ["issued_at", "net_pay", "employee_id", "gross_pay"],
    "members": ["dni", "member_no", "card_no", "points", "email"],
    "requests": ["request_id", "requested_at", "action"],
}


def missing(df: DataFrame, col: str) -> F.Column:
    """A mandatory value is missing when NULL or, for text, empty (blanks
    count as a value)."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


class Ingested(NamedTuple):
    summary: DataFrame     # one row: table_name, rows_in, duplicates_dropped, quarantined, rows_out
    clean: DataFrame       # distinct rows with every mandatory column filled
    quarantine: DataFrame  # distinct rows missing a mandatory value, with table_name


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one store table under its declared schema, failing when the
    file's own columns or types differ."""
    path = table_path(data_dir, name)
    check_schema(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def distinct_flagged(raw: DataFrame, filled: list[str]) -> DataFrame:
    """Distinct rows of ``raw`` with their number of copies (``_copies``) and
    whether they miss a mandatory value (``_bad``).

    One hash aggregate over all columns (NULLs equal) with map-side partial
    aggregation, so each distinct row crosses the shuffle at most once per
    map task.
    """
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    bad = F.lit(False)
    for c in filled:
        bad = bad | missing(raw, c)
    return counted.withColumn("_bad", bad)


def split_flagged(flagged: DataFrame, name: str) -> Ingested:
    """Summary, clean rows and quarantined rows of a :func:`distinct_flagged`
    table (ideally one already written, so the aggregate runs once)."""
    cols = [c for c in flagged.columns if c not in ("_copies", "_bad")]
    summary = flagged.agg(
        F.sum("_copies").alias("rows_in"),
        F.sum(F.col("_copies") - 1).alias("duplicates_dropped"),
        F.count(F.when(F.col("_bad"), 1)).alias("quarantined"),
        F.count(F.when(~F.col("_bad"), 1)).alias("rows_out"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("rows_in", "duplicates_dropped", "quarantined", "rows_out")])
    clean = flagged.filter(~F.col("_bad")).select(*cols)
    quarantine = flagged.filter(F.col("_bad")).select(F.lit(name).alias("table_name"), *cols)
    return Ingested(summary, clean, quarantine)


def ingest_table(spark: SparkSession, data_dir: str, name: str,
                 filled: list[str] | None = None) -> Ingested:
    """Read one table under its declared schema, keep exact repeated rows
    once and split off rows that miss a mandatory value."""
    raw = read_declared(spark, data_dir, name)
    return split_flagged(distinct_flagged(raw, filled if filled is not None else FILLED[name]),
                         name)


# --- Spanish-locale delimited text -----------------------------------------

def _two_digit_year(yy: F.Column) -> F.Column:
    """Two-digit years 00-49 are 20xx and 50-99 are 19xx."""
    return F.when(yy < 50, yy + 2000).otherwise(yy + 1900)


def _locale_timestamp(text: F.Column) -> F.Column:
    """'DD/MM/RR HH24:MI:SS' -> timestamp_ntz, NULL when it is not a real time."""
    m = r"^(\d{2})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    part = [F.regexp_extract(text, m, i) for i in range(1, 7)]
    ok = text.rlike(m)
    day, month, yy, hh, mi, ss = [p.try_cast("int") for p in part]
    stamp = F.try_make_timestamp_ntz(
        years=_two_digit_year(yy), months=month, days=day, hours=hh, mins=mi,
        secs=ss.cast("decimal(16,6)"))
    return F.when(ok, stamp)


class ParsedText(NamedTuple):
    rows: DataFrame     # typed rows under the target schema
    rejects: DataFrame  # raw, reason


def _typed_field(text: F.Column, dtype: T.DataType) -> F.Column:
    """One text field typed the Spanish-locale way: an empty field is NULL,
    decimals use a decimal comma, times are 'DD/MM/RR HH24:MI:SS' (or a bare
    'DD/MM/RR'), whole numbers are plain digits. NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        full = _locale_timestamp(text)
        bare = _locale_timestamp(F.concat(text, F.lit(" 00:00:00")))
        return F.coalesce(full, bare).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.regexp_replace(text, ",", ".").try_cast(dtype)
    return text.try_cast(dtype)


def parse_locale_text(lines: DataFrame, schema: T.StructType, sep: str = ";") -> ParsedText:
    """Type delimited Spanish-locale text under ``schema``: one line per row,
    fields in schema order. A line with another number of fields, or with a
    non-empty field that does not parse, is rejected with its raw text.

    ``lines`` has one string column ``value`` (as ``spark.read.text`` gives);
    every step is a column expression, so parsing runs in the JVM.
    """
    n = len(schema.fields)
    parts = F.split(F.col("value"), sep, -1)
    fields = lines.select(F.col("value").alias("raw"), parts.alias("_f"))
    raw_fields = [F.col("_f")[i] for i in range(n)]
    typed = [F.when(r == "", F.lit(None).cast(f.dataType))
             .otherwise(_typed_field(r, f.dataType)).alias(f.name)
             for r, f in zip(raw_fields, schema.fields)]
    bad = F.lit(False)
    for r, f in zip(raw_fields, schema.fields):
        bad = bad | ((r != "") & _typed_field(r, f.dataType).isNull())
    staged = fields.select("raw", F.size("_f").alias("_n"), *typed, bad.alias("_bad"))
    reason = (F.when(F.col("_n") != n, F.lit("field_count"))
              .when(F.col("_bad"), F.lit("unparsable")))
    tagged = staged.withColumn("reason", reason)
    rows = tagged.filter(F.col("reason").isNull()).select(*schema.fieldNames())
    rejects = tagged.filter(F.col("reason").isNotNull()).select("raw", "reason")
    return ParsedText(rows, rejects)


def read_locale_text(spark: SparkSession, path: str, table: str, sep: str = ";") -> ParsedText:
    """Read locale text files of a store table line by line (splittable, no
    schema inference) and type them under the table's declared schema."""
    return parse_locale_text(spark.read.text(path), SCHEMAS[table], sep)


# --- keyed append ------------------------------------------------------------

class Appended(NamedTuple):
    statuses: DataFrame  # key..., status
    table: DataFrame     # target plus the appended rows
    refused: DataFrame   # refused batch rows with reason


def append_rows(target: DataFrame, batch: DataFrame, key: str,
                order: list[str]) -> Appended:
    """Append ``batch`` to ``target`` refusing rows whose key is already in
    the target or occurs earlier in the batch (by ``order``, then the key).

    The in-batch rank is a window per key value, so only rows that share a
    key meet in one task; the existing keys come from a semi join.
    """
    in_target = target.select(key).distinct().withColumn("_exists", F.lit(True))
    w = Window.partitionBy(key).orderBy(*order)
    ranked = (batch.withColumn("_rank", F.row_number().over(w))
              .join(in_target, key, "left"))
    status = F.when(F.col("_exists") | (F.col("_rank") > 1), F.lit("duplicate")) \
        .otherwise(F.lit("appended"))
    tagged = ranked.withColumn("status", status)
    appended = tagged.filter(F.col("status") == "appended").select(*target.columns)
    refused = tagged.filter(F.col("status") != "appended").select(
        *batch.columns, F.when(F.col("_exists"), F.lit("key_exists"))
        .otherwise(F.lit("repeated_in_batch")).alias("reason"))
    return Appended(tagged.select(key, "status"), target.unionByName(appended), refused)


# --- schema evolution ---------------------------------------------------------

def read_evolving(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet folders written in older and newer layouts as one table
    under the newest ``schema``: a column an old file lacks reads as NULL.

    Each folder is read under its own footer schema and aligned by name, so no
    file is rewritten and a type clash fails instead of being coerced.
    """
    parts = []
    for p in paths:
        df = spark.read.parquet(p)
        extra = set(df.columns) - set(schema.fieldNames())
        if extra:
            raise ValueError(f"{p}: columns not in the table schema: {sorted(extra)}")
        parts.append(df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- surrogate keys ---------------------------------------------------------

def assign_surrogate_keys(existing: DataFrame, new: DataFrame, col: str,
                          order: list[F.Column | str],
                          materialize: Materialize = checkpointed) -> DataFrame:
    """Give ``new`` rows consecutive ids after the largest id in ``existing``,
    in ``order``.

    The global ordering uses ``zipWithIndex`` semantics without an
    unpartitioned window: rows are range-sorted, each partition is counted,
    and a partition's offset is the sum of the counts before it (one small
    aggregate), so no single task ever holds all new rows. The sorted rows are
    written once with their partition number: sorting again, for other columns,
    could cut the partitions elsewhere.
    """
    base = existing.agg(F.coalesce(F.max(col), F.lit(0)).alias("_base"))
    parts = materialize(new.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    sorted_new = parts.withColumn(
        "_in_part", F.row_number().over(
            Window.partitionBy("_part").orderBy(*order)))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    return (sorted_new.join(F.broadcast(offsets), "_part")
            .withColumn(col, base.scalar() + F.col("_off") + F.col("_in_part"))
            .drop("_part", "_in_part", "_off"))


# --- clustered layout ---------------------------------------------------------

def write_clustered(df: DataFrame, path: str, partition_by: list[str],
                    sort_by: list[str], mode: str = "overwrite") -> str:
    """Write ``df`` as folders per ``partition_by`` value with rows sorted by
    ``sort_by`` inside each file, so lookups prune folders and row groups.

    Rows are shuffled by the partition columns and the sort key together, so
    a large category spreads over several tasks (and files) instead of one.
    """
    (df.repartitionByRange(*partition_by, *sort_by)
     .sortWithinPartitions(*partition_by, *sort_by)
     .write.mode(mode).partitionBy(*partition_by).parquet(path))
    return path
