"""Shelf-space allocation: units sold since a date, best and worst seller,
and the half-metre shelf move between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import ts_lit
from shopfloor.operators.tax import LINE_KEY

STEP_METRES = "0.5"


def _sold_units(lines: DataFrame, receipts: DataFrame, start, end=None) -> DataFrame:
    """Units per product over distinct lines of receipts with
    ``start <= ordered_at`` (and ``< end`` when given).

    The time filter reaches the receipt scan; lines are de-duplicated before
    any key-skewed step, then summed with a map-side partial aggregate.
    """
    cond = F.col("ordered_at") >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col("ordered_at") < ts_lit(end))
    rec = receipts.filter(cond).select(F.col("id").alias("receipt_id"))
    return (lines.select(*LINE_KEY).join(rec, "receipt_id", "left_semi")
            .dropDuplicates(LINE_KEY)
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))


def units_sold_since(products: DataFrame, lines: DataFrame, receipts: DataFrame,
                     since: str | dt.datetime, until: str | dt.datetime | None = None) -> DataFrame:
    """Units sold per product from ``since`` on: ``barcode, current_price,
    units``; products without sales show 0. Lines of unknown receipts or
    products count nowhere."""
    sold = _sold_units(lines, receipts, since, until).withColumnRenamed("product_id", "barcode")
    return (products.select("barcode", "current_price")
            .join(sold, "barcode", "left")
            .select("barcode", "current_price",
                    F.coalesce(F.col("units"), F.lit(0).cast("decimal(22,3)")).alias("units")))


def units_sold_since_as_written(products: DataFrame, lines: DataFrame, receipts: DataFrame,
                                since: str | dt.datetime) -> DataFrame:
    """As the original cursor returns it: its filter on the outer side of the
    join drops unsold products."""
    sold = _sold_units(lines, receipts, since).withColumnRenamed("product_id", "barcode")
    return products.select("barcode", "current_price").join(sold, "barcode").select(
        "barcode", "current_price", "units")


def _pick(units: DataFrame, worst_higher_price: bool) -> DataFrame:
    """Best and worst seller in one aggregation pass with ``max``/``min`` over
    ordering structs. Best: most units, then higher price, unpriced after
    all, then lowest barcode. Worst: fewest units, then lower (or, as
    written, higher) price, unpriced after all, then lowest barcode."""
    price = F.col("current_price")
    best_key = F.struct(F.col("units"), price.isNotNull().alias("k1"), price.alias("k2"),
                        (-F.col("barcode")).alias("k3"),
                        F.col("barcode").alias("b"), price.alias("p"))
    worst_price = -price if worst_higher_price else price
    worst_key = F.struct(F.col("units"), price.isNull().alias("k1"), worst_price.alias("k2"),
                         F.col("barcode").alias("k3"),
                         F.col("barcode").alias("b"), price.alias("p"))
    picked = units.agg(F.max(best_key).alias("best"), F.min(worst_key).alias("worst"))
    rows = picked.select(F.explode(F.array(
        F.struct(F.lit("best").alias("role"), F.col("best").alias("k")),
        F.struct(F.lit("worst").alias("role"), F.col("worst").alias("k")),
    )).alias("r"))
    return (rows.filter(F.col("r.k").isNotNull())
            .select(F.col("r.role").alias("role"), F.col("r.k.b").alias("barcode"),
                    F.col("r.k.p").alias("current_price"), F.col("r.k.units").alias("units")))


def best_worst_seller(units: DataFrame) -> DataFrame:
    """Two rows, roles 'best' and 'worst', over ``units_sold_since`` rows."""
    return _pick(units, worst_higher_price=False)


def best_worst_seller_as_written(units: DataFrame) -> DataFrame:
    """The original pick: the worst seller's price tie goes to the higher price."""
    return _pick(units, worst_higher_price=True)


def shelf_moves(products: DataFrame, picks: DataFrame, as_written: bool = False,
                step: str = STEP_METRES) -> DataFrame:
    """The products whose shelf metres change: ``barcode, metres_before,
    metres_after``.

    The worst seller gives ``step`` metres to the best seller only if it has
    strictly more than ``step``. By default the two must differ and a NULL on
    the receiver counts as 0, so metres are conserved. As written, a NULL on
    the receiver stays NULL and the same product gives and takes.
    """
    step_col = F.lit(step).cast("decimal(12,3)")
    metres = products.select("barcode", "shelf_metres")
    roles = F.broadcast(picks.select("role", "barcode"))
    both = roles.join(metres, "barcode").groupBy().agg(
        F.max(F.when(F.col("role") == "best", F.col("barcode"))).alias("best"),
        F.max(F.when(F.col("role") == "worst", F.col("barcode"))).alias("worst"),
        F.max(F.when(F.col("role") == "worst", F.col("shelf_metres"))).alias("worst_metres"),
    )
    can_move = F.col("worst_metres") > step_col
    if not as_written:
        can_move = can_move & (F.col("best") != F.col("worst"))
    deltas = both.filter(can_move).select(F.explode(F.array(
        F.struct(F.col("worst").alias("barcode"), (-step_col).alias("delta")),
        F.struct(F.col("best").alias("barcode"), step_col.alias("delta")),
    )).alias("d")).select("d.*").groupBy("barcode").agg(F.sum("delta").alias("delta"))
    before = F.col("shelf_metres")
    after = (before if as_written else F.coalesce(before, F.lit(0).cast("decimal(12,3)"))) \
        + F.col("delta")
    return (metres.join(F.broadcast(deltas), "barcode")
            .select("barcode", before.alias("metres_before"),
                    after.cast("decimal(12,3)").alias("metres_after"))
            .filter(~F.col("metres_before").eqNullSafe(F.col("metres_after"))))


def apply_shelf_moves(products: DataFrame, moves: DataFrame) -> DataFrame:
    """The product table with the moved metres written in (at most two rows
    change, so the moves are broadcast)."""
    moved = F.broadcast(moves.select("barcode", "metres_after", F.lit(True).alias("_moved")))
    return (products.join(moved, "barcode", "left")
            .withColumn("shelf_metres",
                        F.when(F.col("_moved"), F.col("metres_after"))
                        .otherwise(F.col("shelf_metres")))
            .select(*products.columns))
