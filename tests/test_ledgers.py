"""Order-dependent jobs on small hand-made inputs, and against sequential
models on the test tables: stock admission, points redemption, price
capture, username assignment and the two-level scans behind them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.functions.scans import max_plus_scan, running_sum
from shopfloor.operators import admission, pricing, staff
from shopfloor.sources.tables import SCHEMAS

T0 = dt.datetime(2019, 3, 1, 9, 0)


def _tables(spark, stock, lines):
    """Products with the given shelf stock, one receipt per line in order."""
    products = spark.createDataFrame(
        [(pid, Decimal(s)) for pid, s in stock.items()], "barcode long, shelf_stock decimal(12,3)")
    receipts = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i)) for i in range(len(lines))],
        "id long, ordered_at timestamp_ntz")
    rows = [(pid, 1, Decimal(q), i) for i, (pid, q) in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "product_id long, line long, quantity decimal(12,3), receipt_id long")
    return lines_df, receipts, products


def _statuses(result):
    return [r.status for r in result.statuses.orderBy("receipt_id").collect()]


@pytest.mark.parametrize("rounds", [1, 8])
def test_refused_line_uses_no_stock(spark, rounds):
    lines, receipts, products = _tables(spark, {1: "5"}, [(1, "3"), (1, "4"), (1, "2")])
    result = admission.admit_sale_lines(lines, receipts, products, max_rounds=rounds)
    assert _statuses(result) == ["accepted", "refused", "accepted"]
    assert result.products.first().shelf_stock == Decimal("0.000")


def test_lines_are_sorted_before_columns_are_derived_from_them(spark):
    """Such columns would only be moved along with the lines."""
    lines, receipts, products = _tables(spark, {1: "5"}, [(1, "3"), (1, "4"), (1, "2")])
    plans = []

    def materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return checkpointed(df)

    result = admission.admit_sale_lines(lines, receipts, products, materialize=materialize)
    (moved,) = (p.split("RepartitionByExpression")[1] for p in plans if "RepartitionByExpression" in p)
    assert " AS units" not in moved and " AS start" not in moved
    assert _statuses(result) == ["accepted", "refused", "accepted"]


@pytest.mark.parametrize("job", [admission.admit_sale_lines, admission.admit_sale_lines_lenient])
def test_statuses_are_stored_only_where_they_are_kept(spark, job):
    lines, receipts, products = _tables(spark, {1: "5"}, [(1, "3"), (1, "4"), (1, "2")])
    steps, kept = [], []

    def store(into):
        return lambda df: into.append(df.columns) or admission.checkpointed(df)

    result = job(lines, receipts, products, materialize=store(steps), keep=store(kept))
    assert kept == [result.statuses.columns] and result.statuses.columns not in steps
    assert result.statuses.count() == 3


def test_exact_fit_negative_and_unknown(spark):
    lines, receipts, products = _tables(
        spark, {1: "2", 2: "1"}, [(1, "2"), (1, "-1"), (1, "0"), (3, "1"), (2, "1.5")])
    result = admission.admit_sale_lines(lines, receipts, products)
    assert _statuses(result) == ["accepted", "negative", "accepted", "unknown_product",
                                 "refused"]


@pytest.mark.parametrize("rounds", [1, 8])
def test_lenient_returns_raise_stock(spark, rounds):
    lines, receipts, products = _tables(
        spark, {1: "1"}, [(1, "2"), (1, "-3"), (1, "2"), (1, "3")])
    result = admission.admit_sale_lines_lenient(lines, receipts, products, max_rounds=rounds)
    shorts = [r.short for r in result.statuses.orderBy("receipt_id").collect()]
    assert shorts == [True, False, False, True]
    assert result.products.first().shelf_stock == Decimal("2.000")


def test_returns_raise_stock_that_is_below_zero(spark):
    lines, receipts, products = _tables(spark, {1: "-5"}, [(1, "-3"), (1, "1"), (1, "-4"), (1, "2")])
    result = admission.admit_sale_lines_lenient(lines, receipts, products)
    shorts = [r.short for r in result.statuses.orderBy("receipt_id").collect()]
    assert shorts == [False, True, False, False]
    assert result.products.first().shelf_stock == Decimal("0.000")


def _sequential_admission(data_dir, lenient):
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT l.product_id, l.line, l.quantity, l.receipt_id, r.ordered_at, p.shelf_stock,
               r.id IS NULL AS no_r, p.barcode IS NULL AS no_p
        FROM (SELECT DISTINCT * FROM read_parquet('{data_dir}/receipt_lines.parquet')) l
        LEFT JOIN read_parquet('{data_dir}/receipts.parquet') r ON l.receipt_id = r.id
        LEFT JOIN read_parquet('{data_dir}/products.parquet') p ON l.product_id = p.barcode
        ORDER BY l.product_id, r.ordered_at, l.receipt_id, l.line, l.quantity""").fetchall()
    out, left, current = {}, None, None
    for product_id, line, quantity, receipt_id, _, shelf_stock, no_r, no_p in rows:
        key = (receipt_id, line, product_id, quantity)
        if no_r or no_p:
            out[key] = None if lenient else ("unknown_receipt" if no_r else "unknown_product")
            continue
        if not lenient and quantity < 0:
            out[key] = "negative"
            continue
        if product_id != current:
            current, left = product_id, shelf_stock
        ok = quantity <= left
        if ok:
            left -= quantity
        out[key] = (not ok) if lenient else ("accepted" if ok else "refused")
    return {k: v for k, v in out.items() if v is not None}


@pytest.mark.parametrize("lenient", [False, True])
@pytest.mark.parametrize("rounds", [2, 8])
def test_admission_equals_sequential_model(spark, odd_dir, lenient, rounds):
    s = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{odd_dir}/{n}.parquet")
         for n in ("receipt_lines", "receipts", "products")}
    job = admission.admit_sale_lines_lenient if lenient else admission.admit_sale_lines
    result = job(s["receipt_lines"], s["receipts"], s["products"], max_rounds=rounds)
    col = "short" if lenient else "status"
    got = {(r.receipt_id, r.line, r.product_id, r.quantity): r[col]
           for r in result.statuses.collect()}
    assert got == _sequential_admission(odd_dir, lenient)


def test_one_product_in_many_slices(spark):
    """A product that keeps running dry is folded in several tasks with the result of
    a sequential fold. Quantities are made up; fractions keep a remainder on the shelf."""
    rng = random.Random(1)
    quantities = [rng.choice(["0.137", "1.5", "2.25", "-3", "4", "-0.001"]) for _ in range(2000)]
    lines, receipts, products = _tables(spark, {1: "20.5"}, [(1, q) for q in quantities])
    slices = []

    def materialize(df):
        done = checkpointed(df)
        if "slice" in done.columns and "pos" in done.columns:
            slices.append(done.select("slice").distinct().count())
        return done

    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = admission.admit_sale_lines_lenient(lines, receipts, products, materialize=materialize)
        shorts = [r.short for r in result.statuses.orderBy("receipt_id").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    left, want = Decimal("20.5"), []
    for q in map(Decimal, quantities):
        want.append(not (q < 0 or q <= left))
        left -= 0 if want[-1] else q
    assert shorts == want and result.products.first().shelf_stock == left and slices == [8]


@pytest.mark.parametrize("job", [admission.admit_sale_lines, admission.admit_sale_lines_lenient])
def test_refusals_cost_no_further_passes(spark, job):
    """A product that refuses line after line, each smaller than the one before. The
    quantities are made up."""
    lines, receipts, products = _tables(spark, {1: "1"}, [(1, str(q)) for q in range(12, 0, -1)])
    passes = []

    def materialize(df):
        passes.append(df)
        return checkpointed(df)

    result = job(lines, receipts, products, materialize=materialize)
    assert result.products.first().shelf_stock == 0 and len(passes) <= 8


def test_stock_never_negative_and_conserved(spark, sf001):
    s = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{sf001}/{n}.parquet")
         for n in ("receipt_lines", "receipts", "products")}
    result = admission.admit_sale_lines(s["receipt_lines"], s["receipts"], s["products"])
    after = result.products.select("barcode", F.col("shelf_stock").alias("after"))
    before = s["products"].select("barcode", F.col("shelf_stock").alias("before"))
    used = (result.statuses.filter("status = 'accepted'").groupBy("product_id")
            .agg(F.sum("quantity").alias("used")).withColumnRenamed("product_id", "barcode"))
    rows = before.join(after, "barcode").join(used, "barcode", "left").collect()
    for r in rows:
        assert r.after == r.before - (r.used or 0)
        assert r.after >= 0 or r.before < 0


def test_running_sum_with_hot_key_matches_pandas(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 5), i, rng.randint(-3, 9), i // 7)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, pos long, v long, b long")
    got = {r.pos: r.c for r in running_sum(df, "k", "b", "pos", "v", "c").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "pos", "v", "b"]).sort_values("pos")
    want = dict(zip(pdf.pos, pdf.groupby("k").v.cumsum()))
    assert got == want


def test_max_plus_scan_matches_loop(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        k = 1 if rng.random() < 0.5 else rng.randint(2, 4)
        add = rng.randint(-50, 40)
        floor = 0 if rng.random() < 0.7 else None
        rows.append((k, i, add, floor, 20 * k - 30, i // 9))
    df = spark.createDataFrame(rows, "k long, pos long, a long, f long, s long, b long")
    got = {r.pos: (r.before, r.after) for r in
           max_plus_scan(df, "k", "b", "pos", "a", "f", "s", "before", "after").collect()}
    bal = {}
    for k, pos, add, floor, start, _ in rows:
        x = bal.get(k, start)
        y = x + add if floor is None else max(x + add, floor)
        bal[k] = y
        assert got[pos] == (x, y)


def _redeem_model(requests, receipts, members):
    tot = {r["id"]: r["total"] for r in receipts}
    pts = {m["member_no"]: m["points"] for m in members}
    out = {}
    for q in sorted(requests, key=lambda q: (q["requested_at"], q["request_id"])):
        if q["receipt_id"] not in tot:
            out[q["request_id"]] = "unknown_receipt"
        elif q["member_no"] not in pts:
            out[q["request_id"]] = "unknown_member"
        elif tot[q["receipt_id"]] is None:
            out[q["request_id"]] = "null_total"
        else:
            t, p = tot[q["receipt_id"]], pts[q["member_no"]]
            if t >= Decimal(p) / 100:
                t, p = t - Decimal(p) / 100, 0
            else:
                t, p = Decimal("0.00"), p - int(t * 100)
            tot[q["receipt_id"]], pts[q["member_no"]] = t, p
            out[q["request_id"]] = ("applied", t, p)
    return out


def test_capture_rejects_colliding_keys(spark):
    products = spark.createDataFrame(
        [(1, Decimal("2.00")), (2, None)], "barcode long, current_price decimal(6,2)")
    history = spark.createDataFrame(
        [(1, T0 + dt.timedelta(days=9), Decimal("1.00"))],
        "product_id long, valid_until timestamp_ntz, price decimal(12,2)")
    # Made-up calls: two changes of product 1 in the same instant, one whose key
    # is already in the history, and a product without a price.
    calls = [(1, T0, 1, Decimal("3.00")), (2, T0, 1, Decimal("4.00")),
             (3, T0 + dt.timedelta(days=10), 1, Decimal("5.00")),
             (4, T0 + dt.timedelta(days=11), 1, None), (5, T0 + dt.timedelta(days=12), 1,
                                                         Decimal("6.00")),
             (6, T0, 2, None), (7, T0, 2, Decimal("1.50")), (8, T0, 3, Decimal("1.00"))]
    reqs = spark.createDataFrame(calls, "request_id long, requested_at timestamp_ntz, "
                                        "product_id long, amount decimal(12,2)")
    result = pricing.capture_price_history(products, history, reqs)
    got = {r.request_id: (r.status, r.logged_price) for r in result.statuses.collect()}
    assert got == {1: ("applied", Decimal("2.00")), 2: ("rejected", None),
                   3: ("rejected", None), 4: ("applied", Decimal("3.00")),
                   5: ("applied", None), 6: ("applied", None), 7: ("applied", None),
                   8: ("unknown_product", None)}
    prices = {r.barcode: r.current_price for r in result.products.collect()}
    assert prices == {1: Decimal("6.00"), 2: Decimal("1.50")}


def test_username_freed_then_taken(spark):
    employees = spark.createDataFrame(
        [(1, "11A", "ana", 1), (2, "22B", None, 1), (3, "33C", None, 2)],
        "id long, dni string, username string, job_title_id long")
    titles = spark.createDataFrame([(1, "Director"), (2, "Cajero-Reponedor")],
                                   "id long, name string")
    # Made-up calls: 22b asks for 'ana' while 1 holds it, 1 moves to 'bea',
    # then 33C takes 'ana'; 22B's later request for 'bea' collides.
    calls = [(1, T0, "22b", "ana"), (2, T0 + dt.timedelta(hours=1), "11a", "bea"),
             (3, T0 + dt.timedelta(hours=2), "33C", "ana"),
             (4, T0 + dt.timedelta(hours=3), "22B", "bea"), (5, T0, "99Z", "x")]
    reqs = spark.createDataFrame(
        [(i, at, "assign_account", d, u) for i, at, d, u in calls],
        "request_id long, requested_at timestamp_ntz, action string, dni string, "
        "text_value string")
    result = staff.assign_accounts(employees, titles, reqs)
    got = {r.request_id: r.status for r in result.statuses.collect()}
    assert got == {1: "name_taken", 2: "assigned", 3: "assigned", 4: "name_taken",
                   5: "unknown"}
    accts = {r.employee_id: (r.username, r.role) for r in result.accounts.collect()}
    assert accts == {1: ("bea", "R_DIRECTOR"), 3: ("ana", "R_CAJERO")}


def test_previous_value_across_buckets(spark):
    from shopfloor.functions.scans import previous_value

    rng = random.Random(5)
    rows = [(1 if rng.random() < 0.7 else 2, i, None if rng.random() < 0.2 else i * 10, i // 6)
            for i in range(120)]
    df = spark.createDataFrame(rows, "k long, pos long, v long, b long")
    got = {r.pos: r.prev for r in previous_value(df, "k", "b", "pos", "v", "prev").collect()}
    last = {}
    for k, pos, v, _ in rows:
        assert got[pos] == last.get(k), pos
        last[k] = v


def _assign_model(data_dir):
    con = duckdb.connect()
    employees = con.sql(
        f"SELECT id, dni, username FROM read_parquet('{data_dir}/employees.parquet')").fetchall()
    calls = con.sql(f"""SELECT DISTINCT request_id, requested_at, dni, text_value
                        FROM read_parquet('{data_dir}/requests.parquet')
                        WHERE action = 'assign_account'
                        ORDER BY requested_at, request_id""").fetchall()
    by_key = {}
    for eid, dni, _ in employees:
        by_key.setdefault(dni.upper(), []).append(eid)
    names = {eid: user for eid, _, user in employees}
    out = {}
    for rid, _, dni, user in calls:
        ids = by_key.get(dni.upper()) if dni is not None else None
        if not ids:
            out[rid] = "unknown"
        elif len(ids) > 1:
            out[rid] = "ambiguous"
        elif user is not None and any(n == user and e != ids[0] for e, n in names.items()):
            out[rid] = "name_taken"
        else:
            names[ids[0]] = user
            out[rid] = "assigned"
    return out, {e: n for e, n in names.items() if n is not None}


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_assign_accounts_equals_sequential_model(spark, request, which):
    from shopfloor.operators.checkout import requests_of
    from shopfloor.sources.tables import Store

    data_dir = request.getfixturevalue(which)
    s = Store(spark, data_dir)
    result = staff.assign_accounts(s.employees, s.job_titles,
                                   requests_of(s.requests, "assign_account"))
    statuses, holders = _assign_model(data_dir)
    assert {r.request_id: r.status for r in result.statuses.collect()} == statuses
    assert {r.employee_id: r.username for r in result.accounts.collect()} == holders
