"""Governance: change audit between snapshots, column encryption at rest
and the entitlement report. These transform data; they are not a security
boundary against someone who can read the files."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import ts_lit

# Privileges granted to each account role, as (role, object, privileges).
ROLE_GRANTS: list[tuple[str, str, list[str]]] = [
    ("R_CAJERO", "findings_today", ["SELECT"]),
    ("R_SUPERVISOR", "cold_chain_audit", ["EXECUTE"]),
    ("R_SUPERVISOR", "vat_by_quarter", ["SELECT"]),
    ("R_DIRECTOR", "vat_by_quarter", ["SELECT"]),
    ("R_DIRECTOR", "payslips", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_CAJERO", "receipts", ["SELECT", "INSERT"]),
    ("R_CAJERO", "receipt_lines", ["SELECT", "INSERT"]),
    ("R_CAJERO", "invoices", ["SELECT", "INSERT"]),
    ("R_SUPERVISOR", "findings", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "fixtures", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "aisles", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "suppliers", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "supplies", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "restock_assignments", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "supervises", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
    ("R_SUPERVISOR", "deliveries", ["SELECT", "INSERT", "UPDATE", "DELETE"]),
]


def audit_changes(before: DataFrame, after: DataFrame, key: str, actor: str,
                  as_of: str | dt.datetime) -> DataFrame:
    """One row per key that differs between two snapshots: ``key, action,
    actor, changed_at``. 'insert' is only after, 'delete' only before,
    'update' in both with some column different (NULL equals NULL, text
    compares exactly); unchanged rows are absent.

    One full outer join on the key; the column comparison is a single
    null-safe expression, so nothing leaves the JVM.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    joined = b.join(a, key, "full_outer")
    same = reduce(lambda x, y: x & y,
                  [F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")) for c in cols])
    action = (F.when(F.col("_in_b").isNull(), F.lit("insert"))
              .when(F.col("_in_a").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return (joined.select(key, action.alias("action"))
            .filter(F.col("action").isNotNull())
            .select(key, "action", F.lit(actor).alias("actor"),
                    ts_lit(as_of).alias("changed_at")))


def encrypt_columns(df: DataFrame, cols: list[str], key: bytes) -> DataFrame:
    """Replace ``cols`` by AES-GCM ciphertexts of their text form. GCM uses a
    random nonce per value, so equal values give different ciphertexts, and
    its tag makes decryption with another key fail. NULLs stay NULL."""
    k = F.lit(key)
    out = df
    for c in cols:
        out = out.withColumn(c, F.aes_encrypt(F.col(c).cast("string").cast("binary"), k,
                                              F.lit("GCM")))
    return out


def decrypt_columns(df: DataFrame, types: dict[str, str], key: bytes) -> DataFrame:
    """Inverse of :func:`encrypt_columns`, casting each column back to its type."""
    k = F.lit(key)
    out = df
    for c, typ in types.items():
        out = out.withColumn(c, F.aes_decrypt(F.col(c), k, F.lit("GCM")).cast("string").cast(typ))
    return out


def grants_table(spark) -> DataFrame:
    """The role grants, one row per role, object and privilege."""
    rows = [(role, obj, priv) for role, obj, privs in ROLE_GRANTS for priv in privs]
    return spark.createDataFrame(rows, "role string, object string, privilege string")


def effective_permissions(accts: DataFrame, grants: DataFrame) -> DataFrame:
    """Every object and privilege each account holds through its role:
    ``employee_id, username, role, object, privilege``. Roles do not
    inherit; accounts without a role hold nothing. The grant list is a fixed,
    small table and is broadcast."""
    return (accts.filter(F.col("role").isNotNull())
            .join(F.broadcast(grants), "role")
            .select("employee_id", "username", "role", "object", "privilege"))
