"""Data-quality rules of the store tables as table-wide checks.

Each check is one pass per table (all of a table's rules are evaluated in a
single aggregate) and reports counts or violating rows. As in SQL, a rule
that evaluates to NULL passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.columns import email_ok
from shopfloor.sources.tables import MANDATORY

# Primary and unique keys per table, as column lists.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "products": [["barcode"]],
    "categories": [["id"], ["name"]],
    "vat_rates": [["vat_code"]],
    "aisles": [["id"]],
    "job_titles": [["id"]],
    "receipts": [["id"]],
    "receipt_lines": [["product_id", "line", "receipt_id"]],
    "price_history": [["product_id", "valid_until"]],
    "employees": [["id"], ["dni"], ["username"]],
    "payslips": [["employee_id", "issued_at"]],
    "members": [["dni"], ["member_no"], ["card_no"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("receipt_lines", "product_id", "products", "barcode"),
    ("receipt_lines", "receipt_id", "receipts", "id"),
    ("price_history", "product_id", "products", "barcode"),
    ("products", "category_id", "categories", "id"),
    ("products", "aisle_id", "aisles", "id"),
    ("categories", "vat_code", "vat_rates", "vat_code"),
    ("receipts", "employee_id", "employees", "id"),
    ("receipts", "member_dni", "members", "dni"),
    ("employees", "job_title_id", "job_titles", "id"),
    ("payslips", "employee_id", "employees", "id"),
]

# Columns that must be zero or more.
NON_NEGATIVE: list[tuple[str, str]] = [
    ("products", "stock"), ("products", "net_weight"), ("products", "shelf_stock"),
    ("products", "current_price"), ("receipts", "total"), ("receipts", "points"),
]

# Declared column limits: (table, column, kind, limit). Kinds: 'chars' and
# 'bytes' (UTF-8) for text; 'digits' for whole numbers of at most n digits.
TYPE_BOUNDS: list[tuple[str, str, str, int]] = [
    ("employees", "dni", "chars", 9), ("employees", "name", "chars", 20),
    ("employees", "surname1", "chars", 30), ("employees", "surname2", "chars", 30),
    ("employees", "address", "chars", 100), ("employees", "phone", "chars", 15),
    ("employees", "email", "chars", 50), ("employees", "username", "bytes", 30),
    ("employees", "postcode", "digits", 5),
    ("members", "dni", "chars", 9), ("members", "phone", "chars", 15),
    ("members", "email", "chars", 50),
    ("receipts", "member_dni", "chars", 9), ("receipts", "points", "digits", 6),
    ("products", "description", "chars", 500),
    ("categories", "name", "bytes", 50),
    ("aisles", "description", "bytes", 20),
]

COUNT_SCHEMA = "table_name string, column_name string, violations bigint"


def _missing(df: DataFrame, col: str):
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def _counts_to_rows(counts: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Turn a one-row aggregate with a column per rule into rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("violations"))
        for c in cols]))
    return counts.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name",
        F.coalesce(F.col("r.violations"), F.lit(0)).cast("long").alias("violations"))


def not_null_counts(table: str, df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose mandatory column is NULL or an empty string, per column."""
    cols = cols or MANDATORY[table]
    counts = df.agg(*[F.count(F.when(_missing(df, c), 1)).alias(c) for c in cols])
    return _counts_to_rows(counts, table, cols)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, violations`` for every mandatory column
    with at least one violation; repeated rows all count."""
    parts = [not_null_counts(t, df) for t, df in tables.items() if t in MANDATORY]
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)


def not_null_quarantine(table: str, df: DataFrame) -> DataFrame:
    """Violating rows of one table as ``table_name, rule, reason, row``."""
    cols = MANDATORY[table]
    reasons = F.concat_ws(",", *[F.when(_missing(df, c), F.lit(c)) for c in cols])
    bad = reduce(lambda a, b: a | b, [_missing(df, c) for c in cols])
    return df.filter(bad).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
        F.concat(F.lit("missing "), reasons).alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("row"))


def shared_keys(tables: dict[str, DataFrame]) -> dict[tuple[str, ...], DataFrame]:
    """By table and key columns: the key values on two or more rows, with their number
    of rows ``_n``. Rows with a NULL key column are ignored."""
    return {(table, *key): tables[table].dropna(subset=key).groupBy(*key).agg(
                F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            for table, keys in UNIQUE_KEYS.items() if table in tables for key in keys}


def _key_counts(keys: list[DataFrame], labels: list[dict[str, str]], values: str, rows: str, count: Column) -> DataFrame:
    """A row for each of ``keys``, under its ``labels``: its number of ``values``, and
    ``rows`` as the sum of ``count``. All are summed in one aggregate."""
    every = reduce(DataFrame.unionAll, [k.select(F.lit(i).alias("_key"), count.alias("_c")) for i, k in enumerate(keys)])
    mine = lambda i, value: F.when(F.col("_key") == i, value)
    sums = every.agg(*[F.struct(
        F.count(mine(i, F.lit(1))).alias(values), F.coalesce(F.sum(mine(i, F.col("_c"))), F.lit(0)).alias(rows)).alias(f"_{i}")
        for i in range(len(keys))])
    return sums.select(F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in label.items()], f"_{i}.{values}", f"_{i}.{rows}")
        for i, label in enumerate(labels)])).alias("r")).select("r.*")


def check_unique(tables: dict[str, DataFrame], shared: dict[tuple[str, ...], DataFrame] | None = None) -> DataFrame:
    """Per table and key: key values on two or more rows, and rows counted
    minus distinct key values. Rows with a NULL key column are ignored.
    ``shared`` are the :func:`shared_keys`, if they are known."""
    shared = shared or shared_keys(tables)
    return _key_counts(list(shared.values()), [{"table_name": t, "key_columns": ",".join(key)} for t, *key in shared],
                       "duplicated_keys", "excess_rows", F.col("_n") - 1)


def _orphans(tables: dict[str, DataFrame], child: str, ccol: str, parent: str,
             pcol: str) -> DataFrame:
    """Child values ``_v`` without a parent and their number of rows ``_n``.
    Rows are counted per value first, so a hot value joins as one row."""
    values = (tables[child].groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_v").isNotNull()))
    return values.join(tables[parent].select(F.col(pcol).alias("_v")), "_v", "left_anti")


def lost_references(tables: dict[str, DataFrame]) -> dict[tuple[str, str, str], DataFrame]:
    """By child table, its column and parent table: see :func:`_orphans`."""
    return {(child, ccol, parent): _orphans(tables, child, ccol, parent, pcol)
            for child, ccol, parent, pcol in FOREIGN_KEYS if child in tables and parent in tables}


def check_foreign_keys(tables: dict[str, DataFrame], lost: dict[tuple[str, str, str], DataFrame] | None = None) -> DataFrame:
    """For each foreign key: child rows (repeats included) and distinct values that
    have no parent; a NULL child value passes. ``lost`` are the
    :func:`lost_references`, if they are known."""
    lost = lost or lost_references(tables)
    return _key_counts(list(lost.values()), [{"child": f"{child}.{ccol}"} for child, ccol, _ in lost],
                       "orphan_values", "orphan_rows", F.col("_n")).select("child", "orphan_rows", "orphan_values")


def check_non_negative(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a value below zero, per column that must be zero or more."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NON_NEGATIVE):
        if table not in tables:
            continue
        cols = [c for t, c in NON_NEGATIVE if t == table]
        counts = tables[table].agg(*[F.count(F.when(F.col(c) < 0, 1)).alias(c) for c in cols])
        parts.append(_counts_to_rows(counts, table, cols))
    return reduce(DataFrame.unionByName, parts)


def check_net_le_gross(payslips: DataFrame) -> DataFrame:
    """Payslips whose net pay exceeds gross pay (equal or NULL passes)."""
    return payslips.filter(F.col("net_pay") > F.col("gross_pay")).select(
        "employee_id", "issued_at", "net_pay", "gross_pay")


def check_email(employees: DataFrame, members: DataFrame) -> DataFrame:
    """Employee and member emails failing the email rule:
    ``table_name, row_ref, email``."""
    emp = employees.filter(~email_ok("email")).select(
        F.lit("employees").alias("table_name"), F.col("id").cast("string").alias("row_ref"),
        "email")
    mem = members.filter(~email_ok("email")).select(
        F.lit("members").alias("table_name"), F.col("dni").alias("row_ref"), "email")
    return emp.unionByName(mem)


def check_points(members: DataFrame) -> DataFrame:
    """Members whose points balance is negative (balances are whole numbers
    by type)."""
    return members.filter(F.col("points") < 0).select("dni", "points")


def _beyond(col: str, kind: str, limit: int):
    c = F.col(col)
    if kind == "chars":
        return F.length(c) > limit
    if kind == "bytes":
        return F.octet_length(c) > limit
    bound = 10 ** limit
    return (c >= bound) | (c <= -bound)


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer or larger than the declared column limits, per column."""
    parts = []
    for table in dict.fromkeys(t for t, *_ in TYPE_BOUNDS):
        if table not in tables:
            continue
        rules = [(c, k, n) for t, c, k, n in TYPE_BOUNDS if t == table]
        counts = tables[table].agg(
            *[F.count(F.when(_beyond(c, k, n), 1)).alias(c) for c, k, n in rules])
        parts.append(_counts_to_rows(counts, table, [c for c, _, _ in rules]))
    return reduce(DataFrame.unionByName, parts)


def _row_rules(table: str) -> dict[str, dict[str, Column]]:
    """Rules that a single row can break, besides mandatory columns: by rule, the
    condition of each reason."""
    rules = {
        "non_negative": {f"{c} below zero": F.col(c) < 0 for t, c in NON_NEGATIVE if t == table},
        "type_bounds": {f"{c} over {n} {k}": _beyond(c, k, n) for t, c, k, n in TYPE_BOUNDS if t == table},
        "net_le_gross": {"net pay above gross pay": F.col("net_pay") > F.col("gross_pay")} if table == "payslips" else {},
        "email": {"email fails the email rule": ~email_ok("email")} if table in ("employees", "members") else {},
        "points": {"negative points": F.col("points") < 0} if table == "members" else {},
    }
    return {rule: breaches for rule, breaches in rules.items() if breaches}


def flawed_rows(table: str, df: DataFrame, shared: dict[tuple[str, ...], DataFrame],
                lost: dict[tuple[str, str, str], DataFrame]) -> DataFrame:
    """Every row of a table that breaks any rule, found in one pass. ``shared`` and
    ``lost`` are the :func:`shared_keys` and :func:`lost_references` of all tables."""
    bad = [_missing(df, c) for c in MANDATORY.get(table, [])]
    bad += [breach for breaches in _row_rules(table).values() for breach in breaches.values()]
    keys = [(k, list(key)) for (t, *key), k in shared.items() if t == table]
    keys += [(k.withColumnRenamed("_v", ccol), [ccol]) for (t, ccol, _), k in lost.items() if t == table]
    rows = df
    for i, (values, key) in enumerate(keys):
        rows = rows.join(values.select(*key, F.lit(True).alias(f"_broken_{i}")), key, "left")
        bad.append(F.col(f"_broken_{i}"))
    return rows.filter(reduce(lambda a, b: a | b, bad)).select(*df.columns)


def quarantine(tables: dict[str, DataFrame], shared: dict[tuple[str, ...], DataFrame] | None = None,
               lost: dict[tuple[str, str, str], DataFrame] | None = None) -> DataFrame:
    """Every row that breaks a rule, once for each rule and reason:
    ``table_name, rule, reason, row``. ``shared`` and ``lost`` as in :func:`quality_report`."""
    def listed(df: DataFrame, table: str, rule: str, reason) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         reason.alias("reason"),
                         F.to_json(F.struct(*tables[table].columns)).alias("row"))

    def broken(table: str, rule: str, breaches: dict[str, Column]) -> DataFrame:
        reasons = F.concat_ws(", ", *[F.when(bad, F.lit(why)) for why, bad in breaches.items()])
        return listed(tables[table].withColumn("_why", reasons).filter("_why <> ''"), table, rule,
                      F.col("_why"))

    parts = [not_null_quarantine(t, df) for t, df in tables.items() if t in MANDATORY]
    for (table, *key), values in (shared or shared_keys(tables)).items():
        parts.append(listed(tables[table].join(values, key, "left_semi"), table, "unique",
                            F.lit(f"{','.join(key)} held by more than one row")))
    for (child, ccol, parent), values in (lost or lost_references(tables)).items():
        parts.append(listed(tables[child].join(values.withColumnRenamed("_v", ccol), ccol, "left_semi"), child,
                            "foreign_key", F.lit(f"{ccol} is not in {parent}")))
    parts += [broken(t, rule, breaches) for t in tables for rule, breaches in _row_rules(t).items()]
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: dict[str, DataFrame], shared: dict[tuple[str, ...], DataFrame] | None = None,
                   lost: dict[tuple[str, str, str], DataFrame] | None = None) -> DataFrame:
    """All rule families over all tables: ``table_name, rule, violations``,
    one row per table and family with a nonzero count.

    Where ``shared`` and ``lost``, the :func:`shared_keys` and :func:`lost_references`
    of whole tables, are given, their :func:`flawed_rows` are enough as ``tables``."""
    def counts(df: DataFrame, rule: str, table: str | Column, value: str | int) -> DataFrame:
        return df.select((F.lit(table) if isinstance(table, str) else table).alias("table_name"), F.lit(rule).alias("rule"),
                         (F.col(value) if isinstance(value, str) else F.lit(value)).cast("long").alias("violations"))

    own = F.col("table_name")
    parts = [
        counts(check_not_null(tables), "not_null", own, "violations"),
        counts(check_unique(tables, shared), "unique", own, "excess_rows"),
        counts(check_foreign_keys(tables, lost), "foreign_key", F.split("child", r"\.")[0], "orphan_rows"),
        counts(check_non_negative(tables), "non_negative", own, "violations"),
        counts(check_net_le_gross(tables["payslips"]), "net_le_gross", "payslips", 1),
        counts(check_email(tables["employees"], tables["members"]), "email", own, 1),
        counts(check_points(tables["members"]), "points", "members", 1),
        counts(check_type_bounds(tables), "type_bounds", own, "violations"),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "rule")
            .agg(F.sum("violations").alias("violations")).filter(F.col("violations") > 0))
