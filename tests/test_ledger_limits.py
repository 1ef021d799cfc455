"""Long chains of calls and wide batches, against sequential models. All rows are
made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.operators import pricing, staff
from shopfloor.sources.ingest import assign_surrogate_keys

T0 = dt.datetime(2019, 7, 1)
REQUESTS = ("request_id long, requested_at timestamp_ntz, action string, dni string, member_no long, "
            "receipt_id long, product_id long, aisle_id long, text_value string, postcode int, "
            "amount decimal(12,2), net_amount decimal(12,2)")


def _requests(spark, rows):
    names = [c.split()[0] for c in REQUESTS.replace("decimal(12,2)", "decimal").split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REQUESTS)


def test_surrogate_keys_of_wide_rows_are_consecutive(spark):
    n = 100_000
    wide = spark.range(n, numPartitions=16).select(
        F.hash("id").alias("k"), *[F.sha2(F.concat("id", F.lit(str(i))), 256).alias(f"c{i}") for i in range(8)])
    old = spark.range(1, 18)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        ids = assign_surrogate_keys(old, wide, "id", ["k"])
        got = ids.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(got) == (n, n, 18, n + 17)


def test_day_of_rejected_calls_keeps_the_earlier_price(spark):
    day = dt.timedelta(days=1)
    calls = [(1, T0, 5, Decimal("2.00")), (2, T0 + day, 5, Decimal("3.00")), (3, T0 + 3 * day, 5, Decimal("4.00"))]
    done = pricing.capture_price_history(
        spark.createDataFrame([(5, None)], "barcode long, current_price decimal(6,2)"),
        spark.createDataFrame([(5, T0, Decimal("1.00"))], "product_id long, valid_until timestamp_ntz, price decimal(12,2)"),
        spark.createDataFrame(calls, "request_id long, requested_at timestamp_ntz, product_id long, amount decimal(12,2)"))
    got = {r.request_id: (r.status, r.logged_price) for r in done.statuses.collect()}
    assert got == {1: ("applied", None), 2: ("rejected", None), 3: ("applied", Decimal("2.00"))}


def test_patches_apply_in_order_and_refuse_bad_emails(spark):
    row = {c: None for c in staff.EMPLOYEE_COLUMNS} | {"id": 1, "dni": "11a", "name": "Ana", "email": "a@b.es"}
    people = spark.createDataFrame(
        [tuple(row[c] for c in staff.EMPLOYEE_COLUMNS)],
        "id long, dni string, name string, surname1 string, surname2 string, address string, postcode int, "
        "phone string, email string, job_title_id long, hired_at timestamp_ntz, username string")
    calls = [("set_name", "11A", "Eva", 0), ("set_name", "11a", "Luz", 2), ("set_name", "11a", "Mar", 1),
             ("set_email", "11a", "no mail", 3), ("set_phone", "99Z", "1", 4)]
    done = staff.patch_employees(people, _requests(spark, [
        {"request_id": i, "requested_at": T0 + dt.timedelta(hours=h), "action": a, "dni": d, "text_value": t}
        for i, (a, d, t, h) in enumerate(calls)]))
    after = done.employees.first()
    assert (after.name, after.email) == ("Luz", "a@b.es")
    assert {r.request_id for r in done.refused.collect()} == {3, 4}
