"""Stock admission at checkout: sale lines taken from shelf stock in sale
order, per product.

Strict admission refuses a line larger than the stock left and decrements
stock otherwise; a refused line uses no stock, so the result is not a plain
running sum (stock 5 and lines 3, 4, 2 give accept, refuse, accept).
Lenient admission keeps a short line with a warning and leaves stock as it
was; its negative lines (returns) are taken and raise the stock.

All lines are sorted by product and sale order into slices of equal size, and every
slice is folded as it is sorted. Only products that lie in several slices need more:
their slices are folded again, at the same time, from a guessed stock, and put right
where the guess matters. So no task holds all lines of a product that sells a lot.

Lines can also be settled in rounds first, which run over all products at once. In a
round every active product starts from its stock left and its last short
line. Lines that cannot fit whatever happens (larger than the stock left
plus every return before them) are set aside. Over the rest, totals per
(product, hour) find the first bucket that could overflow; every line before
it is taken, and only that bucket is scanned line by line for the first line
that does not fit. That line is short, and the product's next round starts
after it with the stock left at that point.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.lineage import Materialize, checkpointed
from shopfloor.functions.tasks import NO_LIMIT, carry_stock, fold_slices, take_lines
from shopfloor.operators.tax import LINE_KEY

SALE_ORDER = ["ordered_at", "receipt_id", "line", "quantity"]


def sale_lines(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with their receipt time, whether the receipt and the
    product exist, and the product's shelf stock."""
    rec = receipts.select(F.col("id").alias("receipt_id"), "ordered_at",
                          F.lit(True).alias("_receipt"))
    return with_stock(lines.select(*LINE_KEY).join(rec, "receipt_id", "left").dropDuplicates(LINE_KEY), products)


def with_stock(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with the shelf stock of their product and whether it exists."""
    prod = products.select(F.col("barcode").alias("product_id"), "shelf_stock",
                           F.lit(True).alias("_product"))
    return lines.join(prod, "product_id", "left")


def _with_order(df: DataFrame, bucket: str) -> DataFrame:
    return df.withColumn("pos", F.struct(*SALE_ORDER)).withColumn(
        "bucket", F.date_trunc(bucket, "ordered_at"))


def _fold(open_lines: DataFrame, materialize: Materialize) -> DataFrame:
    """Exact fold over ``open_lines``: each line with ``taken``.

    Products within one slice are settled by the first pass. For the others all slices
    are folded at once, the later ones of a product as if nothing was left. The stock is
    then carried through them, and only slices in which it changes a decision are folded
    again. Each pass settles at least one more slice of every product; as a rule few
    passes settle all.
    """
    thousandths = lambda c: (F.col(c) * 1000).cast("long")
    # a line without all its values never fits
    units = F.when(F.expr(" and ".join(f"{c} is not null" for c in [*LINE_KEY, "left"])), thousandths("quantity"))
    # what follows from other columns is added after the shuffle
    sliced = (open_lines.select("product_id", "pos.*", thousandths("left").alias("left"))
              .repartitionByRange("product_id", *SALE_ORDER).sortWithinPartitions("product_id", *SALE_ORDER)
              .select("product_id", F.struct(*SALE_ORDER).alias("pos"), F.coalesce(units, F.lit(NO_LIMIT)).alias("units"),
                      F.coalesce("left", F.lit(0)).alias("start"), F.spark_partition_id().alias("slice")))
    lines = materialize(sliced.mapInArrow(take_lines, T.StructType([*sliced.schema, T.StructField("taken", T.BooleanType())])))
    keys = ["product_id", "slice"]
    several = materialize(lines.groupBy("product_id").agg(F.min("slice").alias("first"), F.max("slice").alias("last"))
                          .where("first < last"))
    whole = lambda df: df.select("product_id", "pos.line", "pos.quantity", "pos.receipt_id", "taken")
    if several.isEmpty():
        return whole(lines)
    settled = lines.join(F.broadcast(several), "product_id", "left_anti")
    lines = lines.join(F.broadcast(several), "product_id")
    slices = materialize(lines.groupBy(*keys).agg(
        F.max("start").alias("stock"), F.max(F.when(F.col("slice") == F.col("first"), F.col("start")).otherwise(0)).alias("start")))

    def sorted_from(starts: DataFrame) -> DataFrame:
        return (lines.select(*keys, "pos", "units").join(F.broadcast(starts.select(*keys, "start")), keys)
                .repartition(*keys).sortWithinPartitions(*keys, "pos"))

    todo, folded = slices, None
    while True:
        again = sorted_from(todo).select(*keys, "units", "start").mapInPandas(
            fold_slices, "product_id long, slice int, start long, end long, down long, up long")
        folded = materialize(again if folded is None else folded.join(todo, keys, "left_anti").unionByName(again))
        carried = materialize(folded.join(slices.select(*keys, "stock"), keys).groupBy("product_id").applyInPandas(
            carry_stock, "product_id long, slice int, start long, stale boolean"))
        todo = carried.filter("stale")
        if todo.isEmpty():
            last = sorted_from(carried)
            return whole(settled).unionByName(whole(last.mapInArrow(
                take_lines, T.StructType([*last.schema, T.StructField("taken", T.BooleanType())]))))


def _may_fit(rem: DataFrame) -> DataFrame:
    """Open lines that could still fit in lenient admission: no larger than
    the stock left plus every return of the product up to the line's hour.
    The others are short whatever happens and leave the stock alone."""
    returns = rem.groupBy("product_id", "bucket").agg(
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(F.lit(0)))
        .alias("_ret"))
    upto = F.sum("_ret").over(Window.partitionBy("product_id").orderBy("bucket")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    room = returns.select("product_id", "bucket", upto.alias("_room"))
    return rem.join(room, ["product_id", "bucket"]).filter(
        (F.col("quantity") < 0) | (F.col("quantity") <= F.col("left") + F.col("_room"))).drop("_room")


def _round(rem: DataFrame, lenient: bool, materialize: Materialize):
    """One round over the open lines of every active product.

    ``rem`` holds the open lines with the product's stock ``left``. Bucket
    totals give each bucket the sum of the candidates before it; every
    bucket before the first one that could overflow (its carry plus its
    positive quantities exceed the stock left) is taken whole, and only that
    one bucket per product is scanned row by row. Returns the taken lines and
    the products' next state (``left``, ``after``), or no row for a product
    with nothing left to decide.
    """
    if lenient:
        cand = materialize(_may_fit(rem))
    else:
        cand = rem.filter(F.col("quantity") <= F.col("left"))
    sums = cand.groupBy("product_id", "bucket", "left").agg(
        F.sum("quantity").alias("_total"),
        F.sum(F.greatest(F.col("quantity"), F.lit(0))).alias("_gain"),
        F.max("pos").alias("_last"))
    before = Window.partitionBy("product_id").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.withColumn("_carry", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    risky = materialize(
        carried.filter(F.col("_carry") + F.col("_gain") > F.col("left"))
        .groupBy("product_id", "left")
        .agg(F.min_by(F.struct("bucket", "_carry", "_total", "_last"), F.col("bucket"))
             .alias("_r"))
        .select("product_id", F.col("left").alias("_left"), F.col("_r.bucket").alias("_rb"),
                F.col("_r._carry").alias("_rc"), F.col("_r._total").alias("_rt"),
                F.col("_r._last").alias("_rl")))
    marked = cand.join(risky.drop("_left"), "product_id", "left")
    safe = marked.filter(F.col("_rb").isNull() | (F.col("bucket") < F.col("_rb")))
    scan = marked.filter(F.col("bucket") == F.col("_rb")).withColumn(
        "_csum", F.col("_rc") + F.sum("quantity").over(
            Window.partitionBy("product_id").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Only the risky buckets are scanned row by row, so this stays lazy: it is
    # cheap to recompute from the written open lines and decisions.
    over = (scan.filter((F.col("_csum") > F.col("left")) & (F.col("quantity") >= 0))
            .groupBy("product_id")
            .agg(F.min_by(F.struct(F.col("pos").alias("k"),
                                   (F.col("_csum") - F.col("quantity")).alias("used")),
                          F.col("pos")).alias("_k")))
    scanned = scan.join(over, "product_id", "left")
    took = safe.select(*LINE_KEY).unionByName(
        scanned.filter(F.col("_k").isNull() | (F.col("pos") < F.col("_k.k"))).select(*LINE_KEY))
    # A product whose risky bucket fit after all goes on after that bucket.
    nxt = (risky.join(over, "product_id", "left")
           .select("product_id",
                   F.when(F.col("_k").isNotNull(), F.col("_left") - F.col("_k.used"))
                   .otherwise(F.col("_left") - F.col("_rc") - F.col("_rt")).alias("left"),
                   F.coalesce(F.col("_k.k"), F.col("_rl")).alias("after")))
    return took, nxt


def admit(lines: DataFrame, lenient: bool, max_rounds: int | None = None, bucket: str = "hour",
          materialize: Materialize = checkpointed) -> DataFrame:
    """``LINE_KEY`` and ``taken`` for each of ``lines``, which carry
    ``LINE_KEY``, ``ordered_at`` and the product's starting ``shelf_stock``.
    Strict callers pass no negative quantities.

    With ``max_rounds``, so many rounds settle what they can before the fold."""
    base = _with_order(lines, bucket).select(
        *LINE_KEY, "pos", "bucket", F.col("shelf_stock").alias("left"))
    if not max_rounds:
        return _fold(base, materialize)
    rem = base
    accepted_parts = []
    for _ in range(max_rounds):
        took, state = _round(rem, lenient, materialize)
        accepted_parts.append(took)
        if state.isEmpty():
            break
        rem = rem.drop("left").join(state, "product_id").filter(F.col("pos") > F.col("after"))
        if not lenient:
            # Strict stock only falls: a line larger than the stock left never fits.
            rem = rem.filter(F.col("quantity") <= F.col("left"))
        rem = materialize(rem.drop("after"))
    else:
        # Lines that can never fit stay short without passing through the fold.
        rest = _fold(_may_fit(rem) if lenient else rem, materialize)
        accepted_parts.append(materialize(rest.where("taken").select(*LINE_KEY)))
    out = reduce(DataFrame.unionByName, accepted_parts)
    return base.select(*LINE_KEY).join(out.withColumn("taken", F.lit(True)), LINE_KEY, "left").fillna(False, "taken")


class Admission(NamedTuple):
    statuses: DataFrame  # LINE_KEY, status (strict) or short (lenient)
    products: DataFrame  # products with shelf stock after the taken lines
    refused: DataFrame   # lines not taken, with reason


def _stock_after(products: DataFrame, taken: DataFrame) -> DataFrame:
    used = taken.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    return (products.join(used.withColumnRenamed("product_id", "barcode"), "barcode", "left")
            .withColumn("shelf_stock",
                        (F.col("shelf_stock") - F.coalesce(F.col("_used"), F.lit(0)))
                        .cast(products.schema["shelf_stock"].dataType))
            .select(*products.columns))


def admit_sale_lines(lines: DataFrame, receipts: DataFrame, products: DataFrame,
                     max_rounds: int | None = None,
                     materialize: Materialize = checkpointed, keep: Materialize | None = None) -> Admission:
    """Strict admission: status per distinct line is 'unknown_receipt',
    'unknown_product', 'negative', 'accepted' or 'refused'; total stock is
    never touched. ``keep`` stores the statuses and reads them back, if they
    belong elsewhere than other steps."""
    return decide_sale_lines(sale_lines(lines, receipts, products), products, max_rounds, materialize, keep)


def decide_sale_lines(lines: DataFrame, products: DataFrame, max_rounds: int | None = None,
                      materialize: Materialize = checkpointed, keep: Materialize | None = None) -> Admission:
    """Strict admission of distinct lines that are matched as in :func:`sale_lines`."""
    all_lines = materialize(lines)
    base = (F.when(F.col("_receipt").isNull(), F.lit("unknown_receipt"))
            .when(F.col("_product").isNull(), F.lit("unknown_product"))
            .when(F.col("quantity") < 0, F.lit("negative")))
    tagged = all_lines.withColumn("_base", base)
    decided = admit(tagged.filter(F.col("_base").isNull()), lenient=False,
                    max_rounds=max_rounds, materialize=materialize)
    columns = ["receipt_id", "line", "product_id", "quantity"]
    statuses = (keep or materialize)(
        decided.select(*columns, F.when(F.col("taken"), "accepted").otherwise("refused").alias("status"))
        .unionByName(tagged.where("_base is not null").select(*columns, F.col("_base").alias("status"))))
    refused = statuses.filter(F.col("status") != "accepted").withColumnRenamed("status", "reason")
    taken_lines = statuses.filter(F.col("status") == "accepted")
    return Admission(statuses, _stock_after(products, taken_lines), refused)


def admit_sale_lines_lenient(lines: DataFrame, receipts: DataFrame, products: DataFrame,
                             max_rounds: int | None = None,
                             materialize: Materialize = checkpointed, keep: Materialize | None = None) -> Admission:
    """Lenient admission: every distinct line of a known receipt and product
    is kept, ``short`` when it exceeded the stock left (stock unchanged);
    returns (negative lines) are taken and raise the stock."""
    all_lines = materialize(sale_lines(lines, receipts, products))
    known = all_lines.filter(F.col("_receipt") & F.col("_product"))
    decided = admit(known, lenient=True, max_rounds=max_rounds, materialize=materialize)
    statuses = (keep or materialize)(decided.select("receipt_id", "line", "product_id", "quantity", (~F.col("taken")).alias("short")))
    refused = statuses.filter("short").select(*LINE_KEY, F.lit("short").alias("reason"))
    return Admission(statuses, _stock_after(products, statuses.filter(~F.col("short"))), refused)
