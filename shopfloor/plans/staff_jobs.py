"""Staff and payroll jobs over a folder of store tables.

Jobs that change tables write the new snapshots under a fresh run folder and
return their report read back from it. The SQL constants state the reports
in plain SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import staff
from shopfloor.operators.checkout import requests_of
from shopfloor.plans.outputs import materializer, run_folder, write_outputs
from shopfloor.sources.tables import Store

BONUS_YEAR = 2019
VIEWER = "emp00_00000"
PAYSLIP_VIEWER = "EMP00_00000"


def _bonus(spark: SparkSession, data_dir: str, year: int, as_written: bool) -> DataFrame:
    s = Store(spark, data_dir)
    winner = staff.employee_of_year(s.receipts, year)
    result = staff.apply_winner_bonus(s.payslips, winner, year, as_written=as_written)
    job = "apply_winner_bonus_as_written" if as_written else "apply_winner_bonus"
    return write_outputs(spark, run_folder(spark, job, data_dir),
                         {"changes": result.changes, "payslips": result.payslips}, "changes")


def apply_winner_bonus(spark: SparkSession, data_dir: str, year: int = BONUS_YEAR) -> DataFrame:
    """Raise the gross pay of the employee of the year's payslips of that year."""
    return _bonus(spark, data_dir, year, as_written=False)


def apply_winner_bonus_as_written(spark: SparkSession, data_dir: str,
                                  year: int = BONUS_YEAR) -> DataFrame:
    """The bonus as the original update applies it, matching payslips by date."""
    return _bonus(spark, data_dir, year, as_written=True)


def set_all_locks(spark: SparkSession, data_dir: str, locked: bool = True) -> DataFrame:
    s = Store(spark, data_dir)
    return staff.set_all_locks(s.employees, s.job_titles, locked)


def set_all_locks_as_written(spark: SparkSession, data_dir: str, locked: bool = True) -> DataFrame:
    s = Store(spark, data_dir)
    return staff.set_all_locks(s.employees, s.job_titles, locked, as_written=True)


def set_account_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return staff.set_account_lock(
        s.employees, requests_of(s.requests, "lock_account", "unlock_account"))


def visible_employees(spark: SparkSession, data_dir: str, user: str = VIEWER,
                      is_admin: bool = False) -> DataFrame:
    return staff.visible_rows(Store(spark, data_dir).employees, user, is_admin)


def visible_payslips(spark: SparkSession, data_dir: str, user: str = PAYSLIP_VIEWER,
                     is_admin: bool = False) -> DataFrame:
    s = Store(spark, data_dir)
    return staff.visible_payslips(s.payslips, s.employees, user, is_admin)


def patch_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply field-update requests; writes the new employee table and the
    refused requests, and returns the new employee table."""
    s = Store(spark, data_dir)
    result = staff.patch_employees(
        s.employees, requests_of(s.requests, *staff.PATCH_FIELDS))
    return write_outputs(spark, run_folder(spark, "patch_employees", data_dir),
                         {"employees": result.employees, "refused": result.refused},
                         "employees")


def pay_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record payslips from payroll requests; writes the paid rows, to
    append to the payslips, and returns every request's status."""
    s = Store(spark, data_dir)
    result = staff.pay_payroll(s.payslips, s.employees, requests_of(s.requests, "pay_payroll"))
    return write_outputs(spark, run_folder(spark, "pay_payroll", data_dir),
                         {"statuses": result.statuses, "payslips_added": result.added},
                         "statuses")


def restock_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restocking pairs after all add and remove requests, from none."""
    s = Store(spark, data_dir)
    result = staff.restock_assignments(
        s.employees, s.aisles, requests_of(s.requests, "restock_aisle", "stop_restock_aisle"))
    return write_outputs(spark, run_folder(spark, "restock_assignments", data_dir),
                         {"assignments": result.pairs, "unmatched": result.unmatched},
                         "assignments")


_WINNER_SQL = f"""
SELECT employee_id FROM receipts WHERE year(ordered_at) = {BONUS_YEAR}
GROUP BY employee_id ORDER BY count(*) DESC, employee_id LIMIT 1
"""

APPLY_WINNER_BONUS_SQL = f"""
WITH w AS ({_WINNER_SQL})
SELECT p.employee_id, p.issued_at, p.gross_pay AS gross_before,
       CAST(round(p.gross_pay * 1.1, 2) AS DECIMAL(12,2)) AS gross_after
FROM payslips p JOIN w ON p.employee_id = w.employee_id
WHERE year(p.issued_at) = {BONUS_YEAR}
"""

APPLY_WINNER_BONUS_AS_WRITTEN_SQL = f"""
WITH w AS ({_WINNER_SQL}),
ws AS (SELECT p.issued_at, CAST(round(p.gross_pay * 1.1, 2) AS DECIMAL(12,2)) AS g
       FROM payslips p JOIN w ON p.employee_id = w.employee_id
       WHERE year(p.issued_at) = {BONUS_YEAR})
SELECT p.employee_id, p.issued_at, p.gross_pay AS gross_before, ws.g AS gross_after
FROM payslips p JOIN ws ON p.issued_at = ws.issued_at
"""

SET_ALL_LOCKS_SQL = """
SELECT e.id AS employee_id, CASE WHEN upper(j.name) = 'DIRECTOR' THEN false ELSE true END AS locked
FROM employees e LEFT JOIN job_titles j ON e.job_title_id = j.id
WHERE e.username IS NOT NULL
"""

SET_ALL_LOCKS_AS_WRITTEN_SQL = """
SELECT e.id AS employee_id, CASE WHEN upper(j.name) = 'DIRECTIVO' THEN false ELSE true END AS locked
FROM employees e JOIN job_titles j ON e.job_title_id = j.id
WHERE e.username IS NOT NULL
"""

_MATCHED_SQL = """
k AS (SELECT upper(dni) AS k, count(*) AS n, min(id) AS id FROM employees GROUP BY upper(dni)),
m AS (SELECT r.*, k.id AS employee_id FROM r JOIN k ON upper(r.dni) = k.k WHERE k.n = 1)
"""

SET_ACCOUNT_LOCK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM requests WHERE action IN ('lock_account', 'unlock_account')),
{_MATCHED_SQL},
last AS (SELECT employee_id, action FROM (
           SELECT m.*, row_number() OVER (PARTITION BY employee_id
                                          ORDER BY requested_at DESC, request_id DESC) AS rn
           FROM m) WHERE rn = 1)
SELECT e.id AS employee_id, e.username, coalesce(last.action = 'lock_account', false) AS locked
FROM employees e LEFT JOIN last ON e.id = last.employee_id
WHERE e.username IS NOT NULL
"""

VISIBLE_EMPLOYEES_SQL = f"""
SELECT * FROM employees WHERE upper(username) = upper('{VIEWER}')
"""

VISIBLE_PAYSLIPS_SQL = f"""
SELECT p.employee_id, p.issued_at, p.net_pay, p.gross_pay, e.username
FROM payslips p JOIN employees e ON p.employee_id = e.id
WHERE upper(e.username) = upper('{PAYSLIP_VIEWER}')
"""

RESTOCK_ASSIGNMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM requests
           WHERE action IN ('restock_aisle', 'stop_restock_aisle')),
{_MATCHED_SQL},
eff AS (SELECT * FROM m
        WHERE action = 'stop_restock_aisle' OR aisle_id IN (SELECT id FROM aisles)),
last AS (SELECT employee_id, aisle_id, action FROM (
           SELECT eff.*, row_number() OVER (PARTITION BY employee_id, aisle_id
                                            ORDER BY requested_at DESC, request_id DESC) AS rn
           FROM eff) WHERE rn = 1)
SELECT employee_id, aisle_id FROM last WHERE action = 'restock_aisle'
"""

PAY_PAYROLL_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE action = 'pay_payroll'),
k AS (SELECT upper(dni) AS k, count(*) AS n, min(id) AS id FROM employees GROUP BY upper(dni)),
m AS (SELECT r.*, k.n, CASE WHEN k.n = 1 THEN k.id END AS employee_id
      FROM r LEFT JOIN k ON upper(r.dni) = k.k),
b AS (SELECT m.*, CASE WHEN n IS NULL THEN 'unknown_employee'
                       WHEN n > 1 THEN 'ambiguous'
                       WHEN net_amount > amount THEN 'net_above_gross' END AS base
      FROM m),
o AS (SELECT b.*, row_number() OVER (PARTITION BY employee_id, requested_at, base IS NULL
                                     ORDER BY request_id) AS rn,
             EXISTS (SELECT 1 FROM payslips p WHERE p.employee_id = b.employee_id
                     AND p.issued_at = b.requested_at) AS ex
      FROM b)
SELECT request_id, employee_id,
       CASE WHEN base IS NOT NULL THEN base WHEN ex OR rn > 1 THEN 'duplicate' ELSE 'paid' END
         AS status,
       requested_at AS issued_at, amount AS gross_pay, net_amount AS net_pay
FROM o
"""


def assign_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store requested usernames and derive each account's role and profile;
    writes employees, accounts and the refused requests, and returns the
    account table."""
    s = Store(spark, data_dir)
    folder = run_folder(spark, "assign_accounts", data_dir)
    result = staff.assign_accounts(s.employees, s.job_titles,
                                   requests_of(s.requests, "assign_account"),
                                   materialize=materializer(spark, f"{folder}/rounds"))
    return write_outputs(spark, folder, {
        "employees": result.employees,
        "accounts": result.accounts,
        "refused": result.statuses.filter("status <> 'assigned'"),
    }, "accounts")


def create_employees(spark: SparkSession, data_dir: str, batch: DataFrame,
                     order: str = "seq") -> DataFrame:
    """Insert a batch of new employees (without ids, ordered by ``order``);
    writes the grown employee table, the new accounts and the refused rows,
    and returns one status row per batch row."""
    s = Store(spark, data_dir)
    result = staff.create_employees(s.employees, s.job_titles, batch, order)
    return write_outputs(spark, run_folder(spark, "create_employees", data_dir), {
        "statuses": result.statuses, "employees": result.employees,
        "accounts": result.accounts, "refused": result.refused,
    }, "statuses")


def delete_employees(spark: SparkSession, data_dir: str, requested: DataFrame) -> DataFrame:
    """Delete the requested employee ids unless payslips or receipts refer
    to them; writes employees and accounts, returns one status per id."""
    s = Store(spark, data_dir)
    result = staff.delete_employees(
        s.employees, staff.accounts(s.employees, s.job_titles),
        [s.payslips.select("employee_id"), s.receipts.select("employee_id")], requested)
    return write_outputs(spark, run_folder(spark, "delete_employees", data_dir), {
        "statuses": result.statuses, "employees": result.employees,
        "accounts": result.accounts,
    }, "statuses")


def replace_employees(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Upsert full employee rows by id; writes and returns the merged table."""
    s = Store(spark, data_dir)
    return write_outputs(spark, run_folder(spark, "replace_employees", data_dir),
                         {"employees": staff.replace_employees(s.employees, rows)},
                         "employees")


def audit_employee_changes(spark: SparkSession, data_dir: str, before: DataFrame,
                           after: DataFrame, actor: str, as_of: str) -> DataFrame:
    """Append one audit row per employee id inserted, updated or deleted
    between two snapshots to the audit table; returns this run's rows."""
    from shopfloor.operators import governance
    from shopfloor.plans.outputs import shared_table, write

    rows = governance.audit_changes(before, after, "id", actor, as_of)
    folder = run_folder(spark, "audit_employee_changes", data_dir)
    write(rows, f"{folder}/rows")
    written = spark.read.parquet(f"{folder}/rows")
    write(written, shared_table(spark, "employee_audit", data_dir), mode="append")
    return written
