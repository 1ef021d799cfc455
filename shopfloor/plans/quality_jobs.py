"""Data-quality jobs: each rule family over the store tables, and one
report run over all of them that also writes the violating rows to
quarantine. The SQL constants are generated from the same rule tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.columns import EMAIL_PATTERN
from shopfloor.operators import quality
from shopfloor.plans.outputs import materializer, run_folder, write_outputs
from shopfloor.sources.tables import MANDATORY, SCHEMAS, Store

QUALITY_TABLES = ["products", "categories", "vat_rates", "aisles", "receipts", "receipt_lines",
                  "price_history", "employees", "job_titles", "payslips", "members"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = Store(spark, data_dir)
    return {t: s.table(t) for t in QUALITY_TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per mandatory column; writes the violating rows to quarantine."""
    tables = _tables(spark, data_dir)
    counts = quality.check_not_null(tables)
    quarantine = reduce(DataFrame.unionByName,
                        [quality.not_null_quarantine(t, df) for t, df in tables.items()])
    return write_outputs(spark, run_folder(spark, "check_not_null", data_dir),
                         {"counts": counts, "quarantine": quarantine}, "counts")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(_tables(spark, data_dir))


def check_net_le_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_net_le_gross(Store(spark, data_dir).payslips)


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return quality.check_email(s.employees, s.members)


def check_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_points(Store(spark, data_dir).members)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_type_bounds(_tables(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rule families in one run; writes the report and the violating
    rows (table, rule, reason, row) to quarantine.

    Broken keys are found first and kept. Each table is then read once more for its
    flawed rows, and only these are counted and listed rule by rule."""
    tables, folder = _tables(spark, data_dir), run_folder(spark, "quality_report", data_dir)
    keep = materializer(spark, f"{folder}/work")
    shared = {key: keep(values) for key, values in quality.shared_keys(tables).items()}
    lost = {key: keep(values) for key, values in quality.lost_references(tables).items()}
    flawed = {t: keep(quality.flawed_rows(t, df, shared, lost)) for t, df in tables.items()}
    return write_outputs(spark, folder, {"report": quality.quality_report(flawed, shared, lost),
                                         "quarantine": quality.quarantine(flawed, shared, lost)}, "report")


def _is_text(table: str, col: str) -> bool:
    return SCHEMAS[table][col].dataType.typeName() == "string"


def _missing_sql(table: str, col: str) -> str:
    return f"({col} IS NULL OR {col} = '')" if _is_text(table, col) else f"{col} IS NULL"


CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing_sql(t, c)}) AS violations FROM {t}"
    for t in QUALITY_TABLES for c in MANDATORY[t]) + "\n) WHERE violations > 0"

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"count(*) FILTER (WHERE n > 1) AS duplicated_keys, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows FROM "
    f"(SELECT count(*) AS n FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in k)
    + f" GROUP BY {', '.join(k)})"
    for t, keys in quality.UNIQUE_KEYS.items() for k in keys)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, count(*) AS orphan_rows, "
    f"count(DISTINCT {cc}) AS orphan_values FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in quality.FOREIGN_KEYS)

CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} < 0) AS violations FROM {t}"
    for t, c in quality.NON_NEGATIVE)

CHECK_NET_LE_GROSS_SQL = """
SELECT employee_id, issued_at, net_pay, gross_pay FROM payslips WHERE net_pay > gross_pay
"""

CHECK_EMAIL_SQL = f"""
SELECT 'employees' AS table_name, CAST(id AS VARCHAR) AS row_ref, email FROM employees
WHERE NOT regexp_matches(email, '{EMAIL_PATTERN}')
UNION ALL
SELECT 'members' AS table_name, dni AS row_ref, email FROM members
WHERE NOT regexp_matches(email, '{EMAIL_PATTERN}')
"""

CHECK_POINTS_SQL = "SELECT dni, points FROM members WHERE points < 0"


def _beyond_sql(col: str, kind: str, n: int) -> str:
    if kind == "chars":
        return f"length({col}) > {n}"
    if kind == "bytes":
        return f"strlen({col}) > {n}"
    return f"({col} >= {10 ** n} OR {col} <= -{10 ** n})"


CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_beyond_sql(c, k, n)}) AS violations FROM {t}"
    for t, c, k, n in quality.TYPE_BOUNDS)

QUALITY_REPORT_SQL = f"""
WITH nn AS ({CHECK_NOT_NULL_SQL}),
uq AS ({CHECK_UNIQUE_SQL}),
fk AS ({CHECK_FOREIGN_KEYS_SQL}),
ng AS ({CHECK_NON_NEGATIVE_SQL}),
em AS ({CHECK_EMAIL_SQL}),
tb AS ({CHECK_TYPE_BOUNDS_SQL}),
allr AS (
  SELECT table_name, 'not_null' AS rule, sum(violations) AS v FROM nn GROUP BY table_name
  UNION ALL SELECT table_name, 'unique', sum(excess_rows) FROM uq GROUP BY table_name
  UNION ALL SELECT split_part(child, '.', 1), 'foreign_key', sum(orphan_rows) FROM fk
            GROUP BY split_part(child, '.', 1)
  UNION ALL SELECT table_name, 'non_negative', sum(violations) FROM ng GROUP BY table_name
  UNION ALL SELECT 'payslips', 'net_le_gross', count(*) FROM ({CHECK_NET_LE_GROSS_SQL})
  UNION ALL SELECT table_name, 'email', count(*) FROM em GROUP BY table_name
  UNION ALL SELECT 'members', 'points', count(*) FROM ({CHECK_POINTS_SQL})
  UNION ALL SELECT table_name, 'type_bounds', sum(violations) FROM tb GROUP BY table_name)
SELECT table_name, rule, CAST(v AS BIGINT) AS violations FROM allr WHERE v > 0
"""
