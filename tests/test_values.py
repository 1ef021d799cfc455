"""Values of the audit, entitlement, sketch and ledger reports. Small tables are
made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np

from shopfloor.operators import governance, sketches
from shopfloor.sources.tables import Store


def test_audit_names_each_difference_once(spark):
    kind = "id long, name string, phone string"
    before = spark.createDataFrame([(1, "Ana", None), (2, "Eva", "1"), (3, "Luz", "2"), (4, "Mar", None)], kind)
    after = spark.createDataFrame([(1, "Ana", None), (2, "eva", "1"), (4, "Mar", "3"), (5, "Sol", None)], kind)
    rows = governance.audit_changes(before, after, "id", "ana", "2019-12-31 08:00:00").collect()
    assert {(r.id, r.action) for r in rows} == {(2, "update"), (3, "delete"), (4, "update"), (5, "insert")}
    assert {(r.actor, r.changed_at) for r in rows} == {("ana", dt.datetime(2019, 12, 31, 8))}


def test_permissions_follow_the_role_alone(spark):
    accounts = spark.createDataFrame(
        [(1, "a", "R_CAJERO"), (2, "b", "R_DIRECTOR"), (3, "c", None), (4, "d", "R_OTHER")],
        "employee_id long, username string, role string")
    rows = governance.effective_permissions(accounts, governance.grants_table(spark)).collect()
    held = defaultdict(set)
    for r in rows:
        held[r.employee_id].add((r.object, r.privilege))
    assert set(held) == {1, 2}
    assert held[1] == {("findings_today", "SELECT")} | {
        (t, p) for t in ("receipts", "receipt_lines", "invoices") for p in ("SELECT", "INSERT")}
    assert held[2] == {("vat_by_quarter", "SELECT")} | {
        ("payslips", p) for p in ("SELECT", "INSERT", "UPDATE", "DELETE")}


def test_sketches_are_near_the_exact_values(spark, sf01):
    s = Store(spark, sf01)
    exact = defaultdict(set)
    for r in s.receipts.select("ordered_at", "member_dni").collect():
        exact[r.ordered_at.year, (r.ordered_at.month + 2) // 3].add(r.member_dni)
    rows = sketches.approx_members_by_quarter(s.receipts).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = len(exact[r.year, r.quarter] - {None})
        assert abs(r.members - want) <= max(2, 0.05 * want)

    category = {r.barcode: r.category_id for r in s.products.select("barcode", "category_id").collect()}
    sold = defaultdict(list)
    for r in s.receipt_lines.distinct().select("product_id", "quantity").collect():
        if r.product_id in category:
            sold[category[r.product_id]].append(r.quantity)
    rows = sketches.approx_line_quantity_quantiles(s.receipt_lines, s.products).collect()
    assert {r.category_id: r.lines for r in rows} == {c: len(q) for c, q in sold.items()}
    for r in rows:
        ordered = np.sort(np.array(sold[r.category_id], float))
        for value, share in ((r.p50, 0.5), (r.p95, 0.95)):
            low, high = (np.searchsorted(ordered, float(value), side) / len(ordered) for side in ("left", "right"))
            assert low - 0.02 <= share <= high + 0.02
