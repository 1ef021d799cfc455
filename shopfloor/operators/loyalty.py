"""Loyalty ledger: points redeemed against receipt totals in request order,
and the running balance of each member over accruals and redemptions.

A redemption of a member with balance ``B`` (points, one point a cent)
against a receipt of ``c`` cents leaves ``greatest(B - c, 0)`` points and
``greatest(c - B, 0)`` cents; an accrual adds its points. Both steps have
the form ``x -> greatest(x + add, floor)``, so each member's balances are
one max-plus scan (see :mod:`shopfloor.functions.scans`), spread over
(member, day) tasks instead of one task per member.

A receipt can be redeemed by more than one request; the later one sees the
total the earlier one left, by the same rule with the sides exchanged: a
redemption takes a total ``c`` to ``greatest(c - B, 0)``. So members and
receipts are scanned in turn, each scan using what the other left before
every event, until no total changes. An event only depends on earlier ones,
so each pass settles at least the earliest one that is still wrong, and all
redemptions of one receipt by different members in one pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.lineage import Materialize, checkpointed
from shopfloor.functions.scans import max_plus_scan
from shopfloor.operators.checkout import requests_of



def redemption_requests(requests: DataFrame, receipts: DataFrame,
                        members: DataFrame) -> DataFrame:
    """Distinct redemption calls with the receipt's stored total (cents), the
    member's balance and a ``reason`` when the call cannot apply."""
    reqs = requests_of(requests, "redeem_points").select(
        "request_id", "requested_at", "receipt_id", "member_no")
    rec = receipts.select(F.col("id").alias("receipt_id"),
                          (F.col("total") * 100).cast("long").alias("cents0"),
                          F.lit(True).alias("_receipt"))
    mem = members.select("member_no", "dni", F.col("points").alias("start"),
                         F.lit(True).alias("_member"))
    reason = (F.when(F.col("_receipt").isNull(), F.lit("unknown_receipt"))
              .when(F.col("_member").isNull(), F.lit("unknown_member"))
              .when(F.col("cents0").isNull(), F.lit("null_total")))
    return (reqs.join(rec, "receipt_id", "left").join(mem, "member_no", "left")
            .withColumn("reason", reason).drop("_receipt", "_member"))


def _scan(events: DataFrame) -> DataFrame:
    """Balances before and after each event of ``events`` (member_no, pos,
    day, add, floor, start)."""
    return max_plus_scan(events, "member_no", "day", "pos", "add", "floor", "start",
                         "balance_before", "balance_after")


def settle(events: DataFrame, materialize: Materialize = checkpointed) -> DataFrame:
    """Run the ledger over ``events`` (one row per event: request_id,
    member_no, pos, day, start, kind 'accrue' or 'redeem', earn for accruals,
    receipt_id and cents0 for redemptions) until shared receipts settle.

    Adds ``balance_before``, ``balance_after`` and, for redemptions,
    ``cents_before`` and ``cents_after``.
    """
    redeem = F.col("kind") == "redeem"
    base = materialize(events.withColumn("cents", F.col("cents0")))
    while True:
        steps = base.withColumn("add", F.when(redeem, -F.col("cents")).otherwise(F.col("earn"))) \
            .withColumn("floor", F.when(redeem, F.lit(0).cast("long")))
        scanned = _scan(steps).withColumn(
            "cents_after",
            F.when(redeem, F.col("cents") - (F.col("balance_before") - F.col("balance_after"))))
        # The receipts' side: what each redemption finds, given the balances.
        totals = max_plus_scan(
            scanned.filter(redeem).withColumn("_less", -F.col("balance_before"))
            .withColumn("_zero", F.lit(0).cast("long")),
            "receipt_id", "day", "pos", "_less", "_zero", "cents0", "_next", "_left")
        redo = materialize(totals.drop("_less", "_zero", "_left").unionByName(
            scanned.filter(~redeem).withColumn("_next", F.lit(None).cast("long"))))
        changed = redo.filter(redeem & ~F.col("_next").eqNullSafe(F.col("cents")))
        if changed.isEmpty():
            return redo.withColumnRenamed("cents", "cents_before").drop("_next", "add", "floor")
        base = redo.withColumn("cents", F.col("_next")).select(*base.columns)


def _redemption_events(reqs: DataFrame) -> DataFrame:
    return (reqs.filter(F.col("reason").isNull())
            .select("request_id", "member_no", "receipt_id", "cents0", "start",
                    F.struct("requested_at", "request_id").alias("pos"),
                    F.date_trunc("day", "requested_at").alias("day"),
                    F.lit("redeem").alias("kind"), F.lit(None).cast("long").alias("earn")))


class Redemption(NamedTuple):
    statuses: DataFrame  # request_id, status, total_after, points_after
    receipts: DataFrame  # receipts with the totals left
    members: DataFrame   # members with the points left


def redeem_points(requests: DataFrame, receipts: DataFrame, members: DataFrame,
                  materialize: Materialize = checkpointed) -> Redemption:
    """Redeem members' points against receipt totals in request order."""
    reqs = materialize(redemption_requests(requests, receipts, members))
    ledger = settle(_redemption_events(reqs), materialize=materialize)
    applied = ledger.select("request_id", F.lit("applied").alias("_st"),
                            (F.col("cents_after").cast("decimal(16,0)")
                             * F.lit("0.01").cast("decimal(2,2)"))
                            .cast("decimal(14,2)").alias("total_after"),
                            F.col("balance_after").cast("long").alias("points_after"))
    statuses = (reqs.select("request_id", "reason").join(applied, "request_id", "left")
                .select("request_id", F.coalesce("reason", "_st").alias("status"),
                        "total_after", "points_after"))
    return Redemption(statuses, receipts_left(receipts, ledger), members_left(members, ledger))


def receipts_left(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """``receipts`` with the totals that the settled ``ledger`` leaves."""
    last = (ledger.filter(F.col("kind") == "redeem").groupBy(F.col("receipt_id").alias("id"))
            .agg(F.max_by("cents_after", "pos").alias("_cents")))
    total = (F.col("_cents").cast("decimal(16,0)") * F.lit("0.01").cast("decimal(2,2)"))
    return (receipts.join(last, "id", "left")
            .withColumn("total", F.coalesce(total.cast("decimal(12,2)"), F.col("total")))
            .select(*receipts.columns))


def members_left(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """``members`` with the points that the settled ``ledger`` leaves."""
    last = ledger.groupBy("member_no").agg(F.max_by("balance_after", "pos").alias("_points"))
    return (members.join(last, "member_no", "left")
            .withColumn("points", F.coalesce(F.col("_points"), F.col("points")))
            .select(*members.columns))


def accrual_events(requests: DataFrame, totals: DataFrame, members: DataFrame) -> DataFrame:
    """Accrual calls that credit a member: the receipt is found in
    ``totals`` (ticket totals) and the document names a member exactly;
    each earns its receipt's total truncated to whole euros."""
    reqs = requests_of(requests, "accrue_points").select(
        "request_id", "requested_at", "receipt_id", "dni")
    ok = totals.filter(F.col("status") == "ok").select(
        "receipt_id", F.coalesce(F.col("total").cast("long"), F.lit(0)).alias("earn"))
    mem = members.select("dni", "member_no", F.col("points").alias("start"))
    return (reqs.join(ok, "receipt_id").join(mem, "dni")
            .select("request_id", "member_no", "receipt_id",
                    F.lit(None).cast("long").alias("cents0"), "start",
                    F.struct("requested_at", "request_id").alias("pos"),
                    F.date_trunc("day", "requested_at").alias("day"),
                    F.lit("accrue").alias("kind"), "earn"))


def settled_ledger(requests: DataFrame, receipts: DataFrame, totals: DataFrame,
                   members: DataFrame, materialize: Materialize = checkpointed) -> DataFrame:
    """Every applied accrual and redemption with what it found and left, as
    :func:`settle` returns it."""
    reqs = redemption_requests(requests, receipts, members)
    events = _redemption_events(reqs).unionByName(accrual_events(requests, totals, members))
    return settle(events, materialize=materialize)


def points_ledger(ledger: DataFrame) -> DataFrame:
    """Every event of the settled ``ledger`` with the balance it left:
    ``member_no, request_id, requested_at, action, points_change,
    balance_after``."""
    return ledger.select(
        "member_no", "request_id", F.col("pos.requested_at").alias("requested_at"),
        F.when(F.col("kind") == "redeem", F.lit("redeem_points"))
        .otherwise(F.lit("accrue_points")).alias("action"),
        (F.col("balance_after") - F.col("balance_before")).alias("points_change"),
        "balance_after")
