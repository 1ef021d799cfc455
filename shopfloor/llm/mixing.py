"""Mixing sources to target weights.

Every source gets a share of the total size by its weight. A source whose
target exceeds its size is repeated in complete epochs first; the fraction that
remains is a weighted sample without replacement (Efraimidis and Spirakis):
each document draws an exponential key divided by its quality weight, and the
smallest keys are taken until their sizes add up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.functions.scans import running_sum
from shopfloor.llm.storage import free_name, numbered
from shopfloor.llm.words import word_count

#: Key buckets for each factor e between keys: no bucket holds over a thousandth of a source.
BUCKETS_PER_E = 512
LEAST_WEIGHT = 1e-6


def letter_share(text: str) -> Column:
    """Quality weight of a text: the share of letters in its characters."""
    return F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}]+", "")), F.length(text))


def source_targets(sizes: DataFrame, max_epochs: int = 3,
                   weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to a table of one row for each ``source`` and its
    ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes. Targets stop at ``max_epochs`` times the source's size;
    the excess is shared again by weight until no target is above. That is one
    common level a unit of weight: with the sources in the order in which they
    reach their limit, it is the largest level that any prefix of limited
    sources leaves to the others.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    full = Window.orderBy("_full_at", "source")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
            .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_full_at", F.col("_limit") / F.col("weight"))
            .withColumn("_level", (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .withColumn("target", F.least("_limit", F.col("_level") * F.col("weight")))
            .drop("_limit", "_full_at", "_level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", quality: Column | None = None, max_epochs: int = 3,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns, for every row of ``docs``, ``id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``size * copies``).
    The sample of a source ends at the document border nearest to its target.
    ``quality`` is a column of ``docs``; by default the share of letters. Null
    or non-positive weights count as the least weight. A null text has size 0;
    a null source is a source of its own; reruns take the same documents.
    """
    return _copies(docs, F.monotonically_increasing_id(), id_col, source_col, text_col, quality, max_epochs,
                   seed).drop("row")


def _copies(docs: DataFrame, row: Column, id_col: str, source_col: str, text_col: str, quality: Column | None,
            max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``mix_sources`` with the number ``row`` of each row."""
    weight = F.greatest(F.coalesce(letter_share(text_col) if quality is None else quality, F.lit(0.0)),
                        F.lit(LEAST_WEIGHT))
    rows = checkpointed(docs.select(
        row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), weight.cast("double").alias("quality")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).withColumn(
        "_source", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))

    # without an id, rows are drawn by their number
    drawn = F.xxhash64(F.lit(seed), "id", F.when(F.col("id").isNull(), F.col("row")))
    chance = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (rows.withColumn("_key", -F.log(chance) / F.col("quality"))
             .withColumn("_bucket", F.floor(F.log("_key") * BUCKETS_PER_E))
             .join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))))
    summed = running_sum(keyed, "_source", "_bucket", F.struct("_key", "id", "size", "row"), "size", "_upto")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    fraction = F.col("target") - epochs * F.col("source_size")
    sampled = (F.col("_upto") - F.col("size") / 2 <= fraction) & (F.col("size") > 0)
    # a target that rounding leaves just above the limit must not add an epoch
    copies = F.least(epochs + sampled.cast("long"), F.lit(max_epochs))
    return (summed.withColumn("copies", copies.cast("long"))
            .select("row", "id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text", quality: Column | None = None) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as it takes them."""
    row = free_name(docs)
    rows = numbered(docs, row)
    copies = _copies(rows, F.col(row), id_col, source_col, text_col, quality).where("copies > 0").select(
        F.col("row").alias(row), F.explode(F.expr("sequence(1, copies)"))).select(row)
    return rows.join(copies, row).select(*docs.columns)
