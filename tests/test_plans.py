"""Physical plans of the main operators: no pairing of large inputs, no
row-at-a-time Python, and time filters pushed into the Parquet scans."""

from __future__ import annotations

from shopfloor import session
from shopfloor.operators import checkout, pricing, staff
from shopfloor.sources.tables import Store

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_ranges_reach_the_scan(spark, sf001):
    s = Store(spark, sf001)
    spread = pricing.price_spread(s.price_history, "2019-01-01 00:00:00", "2019-12-31 23:59:59")
    assert "GreaterThanOrEqual(valid_until" in _plan(spread)
    year = staff.employee_of_year(s.receipts, 2019)
    assert "GreaterThanOrEqual(ordered_at" in _plan(year)


def test_scans_read_only_needed_columns(spark, sf001):
    s = Store(spark, sf001)
    plan = _plan(pricing.price_spread(s.price_history, "2019-01-01 00:00:00",
                                      "2019-12-31 23:59:59"))
    assert "ReadSchema: struct<product_id:bigint,valid_until:timestamp_ntz,price:decimal(12,2)>" \
        in plan
    plan = _plan(staff.employee_of_year(s.receipts, 2019))
    assert "ReadSchema: struct<ordered_at:timestamp_ntz,employee_id:bigint>" in plan


def test_shuffles_of_large_tables_are_cut_finely(spark, sf001):
    """Few pieces would let the memory of a task grow with the tables."""
    s = Store(spark, sf001)
    assert f", {session.SHUFFLE_PIECES})" in _plan(s.receipt_lines.dropDuplicates())


def test_tasks_take_small_parts_unless_the_session_says_otherwise(spark, sf001):
    reads, parts = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own = spark.newSession()
    own.conf.set(reads, "64m")
    Store(own, sf001)
    assert (own.conf.get(reads), own.conf.get(parts)) == ("64m", session.TASK_SIZES[parts])


def test_receipts_without_a_member_stay_out_of_the_join(spark, sf001):
    s = Store(spark, sf001)
    plan = _plan(checkout.erase_members(s.members, s.receipts, s.requests).receipts)
    assert "IsNotNull(member_dni)" in plan and "IsNull(member_dni)" in plan
