"""Properties that hold whatever the data: conservation, no orphans, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from shopfloor.operators import admission, checkout, loyalty, tax
from shopfloor.operators.tax import LINE_KEY
from shopfloor.sources.tables import Store


def test_erasure_leaves_no_orphans(spark, odd_dir):
    s = Store(spark, odd_dir)
    result = checkout.erase_members(s.members, s.receipts, s.requests)
    erased = result.erased.filter("kind = 'member'").select(F.col("ref").alias("dni"))
    assert result.members.join(erased, "dni", "left_semi").count() == 0
    assert result.receipts.join(erased.withColumnRenamed("dni", "member_dni"), "member_dni",
                                "left_semi").count() == 0
    assert result.receipts.count() == s.receipts.count()


def test_admission_decides_every_distinct_line_once(spark, sf001):
    s = Store(spark, sf001)
    result = admission.admit_sale_lines(s.receipt_lines, s.receipts, s.products)
    distinct = s.receipt_lines.select(*LINE_KEY).distinct().count()
    assert result.statuses.count() == distinct
    assert result.statuses.select(*LINE_KEY).distinct().count() == distinct


def test_results_do_not_depend_on_partitioning(spark, sf001):
    s = Store(spark, sf001)
    shuffled = s.receipt_lines.repartition(7, "quantity").sortWithinPartitions(F.rand(3))
    pv = tax.product_vat(s.products, s.categories, s.vat_rates)
    assert spark_rows(tax.vat_by_quarter(s.receipts, s.receipt_lines, pv)) == \
        spark_rows(tax.vat_by_quarter(s.receipts, shuffled, pv))
    plain = admission.admit_sale_lines(s.receipt_lines, s.receipts, s.products).statuses
    mixed = admission.admit_sale_lines(shuffled, s.receipts.repartition(5),
                                       s.products.repartition(3)).statuses
    assert spark_rows(plain) == spark_rows(mixed)


def test_points_spent_equal_cents_discounted(spark, odd_dir):
    s = Store(spark, odd_dir)
    reqs = loyalty.redemption_requests(s.requests, s.receipts, s.members)
    ledger = loyalty.settle(loyalty._redemption_events(reqs))
    sums = ledger.agg(F.sum(F.col("balance_before") - F.col("balance_after")).alias("points"),
                      F.sum(F.col("cents_before") - F.col("cents_after")).alias("cents")).first()
    assert sums.points == sums.cents
    assert ledger.filter((F.col("balance_after") < 0) & (F.col("balance_before") >= 0)).count() == 0
