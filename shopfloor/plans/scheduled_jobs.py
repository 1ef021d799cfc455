"""The store's recurring jobs: the daily 07:00 cold-chain audit and the
Saturday 22:00 shelf move, each over a run of dates.

Both keep one folder per run time under a long-lived table. A run whose
folder is complete (has its success marker) is skipped, so a job restarted
after a stop resumes where it left off and a repeated run adds nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.columns import parse_ts, ts_lit
from shopfloor.operators import coldchain, shelf
from shopfloor.operators.tax import LINE_KEY
from shopfloor.plans.outputs import path_exists, shared_table, write
from shopfloor.sources.tables import Store

DAILY_FIRST, DAILY_LAST, DAILY_AT = "2019-12-25", "2019-12-31", "07:00:00"
WEEKLY_FIRST, WEEKLY_LAST, WEEKLY_AT = "2019-10-05", "2019-12-28", "22:00:00"
FINDING_COLUMNS = ["checked_at", "barcode", "aisle_id", "expected_zone"]


def _stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S")


def _done(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def run_times(first: str, last: str, at: str, every_days: int) -> list[dt.datetime]:
    """Run times from ``first`` to ``last`` (dates, inclusive) at ``at``."""
    t = parse_ts(f"{first} {at}")
    end = parse_ts(f"{last} {at}")
    out = []
    while t <= end:
        out.append(t)
        t += dt.timedelta(days=every_days)
    return out


def daily_cold_chain(spark: SparkSession, data_dir: str, first: str = DAILY_FIRST,
                     last: str = DAILY_LAST, at: str = DAILY_AT) -> DataFrame:
    """Run the cold-chain audit once per day at ``at`` and append each day's
    findings to the daily findings table; days already written are skipped.
    Returns the findings of every run in the date range."""
    s = Store(spark, data_dir)
    table = shared_table(spark, "daily_cold_chain_findings", data_dir)
    folders = []
    for t in run_times(first, last, at, 1):
        folder = f"{table}/run={_stamp(t)}"
        if not _done(spark, folder):
            write(coldchain.cold_chain_audit(s.products, s.aisles, t), folder)
        folders.append(folder)
    return spark.read.parquet(*folders).select(*FINDING_COLUMNS)


def weekly_units(lines: DataFrame, receipts: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Units per (run, product) for every weekly run at once: each receipt in
    ``[run - 7 days, run)`` belongs to that run (windows do not overlap when
    runs are a week apart). One pass over the lines instead of one per week;
    the receipt side is pruned to the covered dates before the join."""
    first = runs[0] - dt.timedelta(days=7)
    run_of = None
    for t in runs:
        inside = (F.col("ordered_at") >= ts_lit(t - dt.timedelta(days=7))) & \
                 (F.col("ordered_at") < ts_lit(t))
        run_of = F.when(inside, ts_lit(t)) if run_of is None else run_of.when(inside, ts_lit(t))
    rec = (receipts.filter((F.col("ordered_at") >= ts_lit(first))
                           & (F.col("ordered_at") < ts_lit(runs[-1])))
           .select(F.col("id").alias("receipt_id"), run_of.alias("run_at"))
           .filter(F.col("run_at").isNotNull()))
    # lines of other dates leave before repeated ones are looked for
    return (lines.select(*LINE_KEY).join(rec, "receipt_id").dropDuplicates(LINE_KEY)
            .groupBy("run_at", "product_id").agg(F.sum("quantity").alias("units")))


def weekly_picks(products: DataFrame, units_all: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Best and worst seller of every run: ``run_at, role, barcode``.

    Picks depend on units and prices only, never on shelf metres, so every
    week is picked in one job (one branch per run over the product table)
    before any metres move.
    """
    from functools import reduce

    parts = []
    for t in runs:
        week = units_all.filter(F.col("run_at") == ts_lit(t)).select(
            F.col("product_id").alias("barcode"), "units")
        units = (products.select("barcode", "current_price").join(week, "barcode", "left")
                 .select("barcode", "current_price",
                         F.coalesce(F.col("units"), F.lit(0).cast("decimal(22,3)"))
                         .alias("units")))
        parts.append(shelf.best_worst_seller(units).select(
            ts_lit(t).alias("run_at"), "role", "barcode"))
    return reduce(DataFrame.unionByName, parts)


def replay_moves(picks: list, metres: dict, step: Decimal = Decimal(shelf.STEP_METRES)) -> list:
    """Apply the weekly moves in run order to the metres of the picked
    products: the worst gives ``step`` to the best when they differ and it
    has strictly more than ``step``; a NULL on the receiver counts as 0.
    ``picks`` holds one ``(run_at, best, worst)`` per run. Returns one
    ``(run_at, best, worst, moved, donor_after, changes)`` per run, where
    ``changes`` maps barcode to metres after that run."""
    out = []
    for run_at, best, worst in picks:
        donor = metres.get(worst)
        moved = best != worst and donor is not None and donor > step
        changes = {}
        if moved:
            metres[worst] = donor - step
            metres[best] = (metres.get(best) or Decimal(0)) + step
            changes = {worst: metres[worst], best: metres[best]}
        out.append((run_at, best, worst, moved, metres.get(worst), changes))
    return out


def weekly_shelf_moves(spark: SparkSession, data_dir: str, first: str = WEEKLY_FIRST,
                       last: str = WEEKLY_LAST, at: str = WEEKLY_AT) -> DataFrame:
    """Run the shelf move every Saturday at ``at``, in date order, each run
    over the past week's sales and the metres the previous run left.

    Units for all weeks come from one aggregation and the picks for all
    weeks from one job. The only order-dependent part, whether each week's
    donor can spare half a metre, touches at most two products a week, so it
    is replayed over those products' metres (a handful of values, bounded by
    the number of runs). Each run then writes its product table and a one-row
    report under its own folder; a finished run is kept, not redone.
    """
    s = Store(spark, data_dir)
    runs = run_times(first, last, at, 7)
    table = shared_table(spark, "weekly_shelf_moves", data_dir)
    folder = {t: f"{table}/run={_stamp(t)}" for t in runs}
    todo = [t for t in runs if not _done(spark, f"{folder[t]}/report")]
    if todo:
        # Units and picks depend on the run times, so they are kept per run range.
        span = f"{_stamp(runs[0])}-{_stamp(runs[-1])}"
        units_path = f"{table}/units-{span}"
        if not _done(spark, units_path):
            write(weekly_units(s.receipt_lines, s.receipts, runs), units_path,
                  partition_by=["run_at"])
        picks_path = f"{table}/picks-{span}"
        if not _done(spark, picks_path):
            write(weekly_picks(s.products, spark.read.parquet(units_path), runs), picks_path)
        picks = spark.read.parquet(picks_path)
        rows = picks.groupBy("run_at").agg(
            F.max(F.when(F.col("role") == "best", F.col("barcode"))).alias("best"),
            F.max(F.when(F.col("role") == "worst", F.col("barcode"))).alias("worst"),
        ).orderBy("run_at").collect()
        picked = s.products.join(
            F.broadcast(picks.select(F.col("barcode")).distinct()), "barcode", "left_semi")
        metres = {r.barcode: r.shelf_metres for r in picked.select("barcode", "shelf_metres")
                  .collect()}
        replayed = replay_moves([(r.run_at, r.best, r.worst) for r in rows], metres)
        cumulative: dict = {}
        for run_at, best, worst, moved, donor_after, changes in replayed:
            cumulative.update(changes)
            if run_at not in todo:
                continue
            overrides = spark.createDataFrame(
                [(b, m) for b, m in cumulative.items()],
                "barcode long, _metres decimal(12,3)")
            after = (s.products.join(F.broadcast(overrides), "barcode", "left")
                     .withColumn("shelf_metres", F.coalesce(F.col("_metres"),
                                                            F.col("shelf_metres")))
                     .select(*s.products.columns))
            write(after, f"{folder[run_at]}/products")
            report = spark.createDataFrame(
                [(run_at, best, worst, moved, donor_after)],
                "run_at timestamp_ntz, best_barcode long, worst_barcode long, moved boolean, "
                "donor_metres_after decimal(12,3)")
            write(report.coalesce(1), f"{folder[run_at]}/report")
    return spark.read.parquet(*[f"{folder[t]}/report" for t in runs])


def _audit_sql(t: dt.datetime) -> str:
    return f"""
SELECT * FROM (
  SELECT TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}' AS checked_at, p.barcode, p.aisle_id,
         CASE WHEN p.temperature < 0 AND upper(a.description) <> 'CONGELADOS' THEN 'Congelados'
              WHEN p.temperature BETWEEN 0 AND 6 AND upper(a.description) <> 'REFRIGERADOS'
                THEN 'Refrigerados' END AS expected_zone
  FROM products p JOIN aisles a ON p.aisle_id = a.id) WHERE expected_zone IS NOT NULL"""


DAILY_COLD_CHAIN_SQL = " UNION ALL ".join(
    _audit_sql(t) for t in run_times(DAILY_FIRST, DAILY_LAST, DAILY_AT, 1))
