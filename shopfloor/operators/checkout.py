"""Checkout and loyalty: receipt totals, points accrual, the redeemable
discount and member erasure."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.tax import LINE_KEY


def requests_of(requests: DataFrame, *actions: str) -> DataFrame:
    """Calls of the given actions, each once: rows with the same request id
    are copies of one call, so de-duplicating on the id is exact."""
    return (requests.filter(F.col("action").isin(list(actions)))
            .dropDuplicates(["request_id"]))


def ticket_totals(receipts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Total of every receipt at current prices: ``receipt_id, total, status``.

    Distinct lines are joined to their product (a skewed key, left to the
    adaptive skew-join split), summed per receipt with a map-side partial
    aggregate, then matched back to every receipt. A receipt without a line
    of a known product is 'not_found' with a NULL total; unpriced products
    add nothing.
    """
    per_receipt = (
        lines.select(*LINE_KEY).dropDuplicates()
        .join(products.select(F.col("barcode").alias("product_id"), "current_price"), "product_id")
        .groupBy("receipt_id")
        .agg(F.sum(F.col("quantity") * F.col("current_price")).alias("total"),
             F.count(F.lit(1)).alias("n_lines"))
    )
    return (receipts.select(F.col("id").alias("receipt_id"))
            .join(per_receipt, "receipt_id", "left")
            .select("receipt_id",
                    F.col("total").cast("decimal(25,5)").alias("total"),
                    F.when(F.col("n_lines") > 0, F.lit("ok")).otherwise(F.lit("not_found"))
                    .alias("status")))


def store_totals(receipts: DataFrame, totals: DataFrame) -> DataFrame:
    """Receipts with each found total stored, rounded half up to cents."""
    found = totals.filter(F.col("status") == "ok").select(
        F.col("receipt_id").alias("id"), F.col("total").cast("decimal(12,2)").alias("_total"),
        F.lit(True).alias("_found"))
    return (receipts.join(found, "id", "left")
            .withColumn("total", F.when(F.col("_found"), F.col("_total")).otherwise(F.col("total")))
            .select(*receipts.columns))


def max_discount(members: DataFrame) -> DataFrame:
    """Largest discount in euros each member could redeem now: one cent per
    point, exactly (negative balances give negative discounts)."""
    return members.select(
        "member_no",
        (F.col("points").cast("decimal(19,0)") * F.lit(0.01).cast("decimal(2,2)"))
        .cast("decimal(21,2)").alias("max_discount"))


class Accrual(NamedTuple):
    credited: DataFrame   # dni, points_before, points_after
    members: DataFrame    # the member table with new balances
    rejected: DataFrame   # request_id, receipt_id, dni, reason


def accrue_points(members: DataFrame, totals: DataFrame, requests: DataFrame) -> Accrual:
    """Credit one point per whole euro of each requested receipt's total.

    Points are the total truncated toward zero, per receipt; the member is
    matched on the exact document. Every distinct request credits again,
    also for the same receipt. Credits are summed per member before the
    member join, so a member named in many requests costs one joined row.
    """
    reqs = requests_of(requests, "accrue_points").select("request_id", "receipt_id", "dni")
    ok = totals.filter(F.col("status") == "ok").select(
        "receipt_id", "total", F.lit(True).alias("_found"))
    member_keys = members.select(F.col("dni"), F.lit(True).alias("_member"))
    resolved = (reqs.join(ok, "receipt_id", "left")
                .join(member_keys, "dni", "left"))
    # A found receipt whose products are all unpriced has a NULL total and earns nothing.
    credits = (resolved.filter(F.col("_found") & F.col("_member"))
               .groupBy("dni")
               .agg(F.sum(F.coalesce(F.col("total").cast("long"), F.lit(0))).alias("credit")))
    credited = (members.select("dni", F.col("points").alias("points_before"))
                .join(credits, "dni")
                .select("dni", "points_before",
                        (F.col("points_before") + F.col("credit"))
                        .alias("points_after")))
    new_members = (members.join(credited.select("dni", "points_after"), "dni", "left")
                   .withColumn("points", F.coalesce(F.col("points_after"), F.col("points")))
                   .select(*members.columns))
    rejected = resolved.filter(F.col("_found").isNull() | F.col("_member").isNull()).select(
        "request_id", "receipt_id", "dni",
        F.when(F.col("_found").isNull(), F.lit("receipt_not_found"))
        .otherwise(F.lit("member_not_found")).alias("reason"))
    return Accrual(credited, new_members, rejected)


class Erasure(NamedTuple):
    erased: DataFrame     # kind, ref
    members: DataFrame    # members without the erased ones
    receipts: DataFrame   # receipts with the member link nulled


def erase_members(members: DataFrame, receipts: DataFrame, requests: DataFrame) -> Erasure:
    """Remove requested members and unlink their receipts, keeping the
    receipts. Documents match exactly; unknown ones change nothing."""
    asked = requests_of(requests, "erase_member").select("dni").distinct()
    removed = members.select("dni").join(asked, "dni", "left_semi")
    unlinked = (receipts.select("id", F.col("member_dni").alias("dni"))
                .join(removed, "dni", "left_semi"))
    erased = (removed.select(F.lit("member").alias("kind"), F.col("dni").alias("ref"))
              .unionByName(unlinked.select(F.lit("receipt").alias("kind"),
                                           F.col("id").cast("string").alias("ref"))))
    gone = removed.select(F.col("dni").alias("member_dni"), F.lit(True).alias("_gone"))
    # receipts without a member would all meet in one task of the join
    new_receipts = (receipts.where("member_dni is not null").join(gone, "member_dni", "left")
                    .withColumn("member_dni",
                                F.when(F.col("_gone"), F.lit(None).cast("string"))
                                .otherwise(F.col("member_dni")))
                    .select(*receipts.columns)
                    .unionByName(receipts.where("member_dni is null")))
    new_members = members.join(removed, "dni", "left_anti")
    return Erasure(erased, new_members, new_receipts)
