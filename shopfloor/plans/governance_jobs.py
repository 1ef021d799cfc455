"""Governance jobs: encrypted pay columns and the entitlement report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import governance, staff
from shopfloor.plans.outputs import run_folder, write
from shopfloor.sources.tables import Store

PAY_COLUMNS = {"net_pay": "decimal(12,2)", "gross_pay": "decimal(12,2)"}


def encrypt_pay_columns(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write the payslip table with net and gross pay encrypted under a
    32-byte key and return the rows decrypted from what was written.

    The key stays in memory with the caller (a fresh random key when none is
    given); it is never written with the data.
    """
    key = key if key is not None else os.urandom(32)
    if len(key) != 32:
        raise ValueError("the key must be 32 bytes")
    payslips = Store(spark, data_dir).payslips
    folder = run_folder(spark, "encrypt_pay_columns", data_dir)
    write(governance.encrypt_columns(payslips, list(PAY_COLUMNS), key), f"{folder}/payslips")
    stored = spark.read.parquet(f"{folder}/payslips")
    return governance.decrypt_columns(stored, PAY_COLUMNS, key).select(
        "employee_id", "issued_at", "net_pay", "gross_pay")


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, every object and privilege its role grants."""
    s = Store(spark, data_dir)
    return governance.effective_permissions(staff.accounts(s.employees, s.job_titles),
                                            governance.grants_table(spark))


ENCRYPT_PAY_COLUMNS_SQL = "SELECT employee_id, issued_at, net_pay, gross_pay FROM payslips"
