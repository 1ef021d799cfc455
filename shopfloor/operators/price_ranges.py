"""Price statistics for many requests, each with its own product and dates.

Prices are summed up once over blocks of 1, 2, 4, 8... days. A range of dates is made
of a few blocks, so a request reads these and the rows of its first and last day, but
never the whole history of its product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks have up to 2 ** LEVELS days.
LEVELS = 12


def _summary(price: str = "price") -> list[Column]:
    return [F.min(price).alias("least"), F.max(price).alias("most"), F.sum(price).alias("total"), F.count(price).alias("n")]


def _day(time: str) -> Column:
    return F.datediff(F.col(time), F.lit("1970-01-01").cast("date"))


def price_blocks(history: DataFrame) -> DataFrame:
    """Least, highest and summed price and their number for each product and block:
    ``level`` and ``block``, the number of the block among those of its size."""
    days = history.groupBy("product_id", _day("valid_until").alias("day")).agg(*_summary())
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    return (days.select("*", levels).groupBy("product_id", "level", F.expr("day >> level").alias("block"))
            .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("total").alias("total"), F.sum("n").alias("n")))


def _blocks_between(first: str, end: str) -> Column:
    """Blocks that together make up the days from ``first`` up to ``end``, exclusive."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), level)
        low, high = F.ceil(F.col(first) / size).cast("int"), F.floor(F.col(end) / size).cast("int")
        block = lambda taken, number: F.when((low < high) & taken, F.struct(level.alias("level"), number.alias("block")))
        # the largest blocks are all taken, of others those without a pair inside the range
        top = F.when((low < high) & (level == LEVELS), F.transform(
            F.sequence(low, high - 1), lambda b: F.struct(level.alias("level"), b.alias("block"))))
        return F.coalesce(top, F.array(block(low % 2 != 0, low), block(high % 2 != 0, high - 1)))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)), lambda b: b.isNotNull())


def price_stats_of_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """``min_price``, ``max_price``, ``avg_price`` and ``prices`` (how many) of each
    request's product between its ``start`` and ``end``, both inclusive.

    ``requests`` has a unique ``request_id``, ``product_id``, ``start`` and ``end``.
    Exact repeated history rows count once. A request without prices in its range, or
    whose range ends before it starts, has nulls and zero.
    """
    rows = history.select("product_id", "valid_until", "price").dropDuplicates()
    asked = requests.select("request_id", "product_id", "start", "end",
                            (_day("start") + 1).alias("_first"), _day("end").alias("_end"))
    blocks = asked.select("request_id", "product_id", F.explode(_blocks_between("_first", "_end")).alias("b"))
    whole = blocks.select("request_id", "product_id", "b.*").join(price_blocks(rows), ["product_id", "level", "block"])
    edges = asked.select("request_id", "product_id", "start", "end",
                         F.explode(F.array_distinct(F.array(F.col("_first") - 1, F.col("_end")))).alias("day"))
    single = edges.join(rows.withColumn("day", _day("valid_until")), ["product_id", "day"]).where(
        F.col("valid_until").between(F.col("start"), F.col("end")))
    parts = whole.select("request_id", "least", "most", "total", "n").unionByName(
        single.select("request_id", F.col("price").alias("least"), F.col("price").alias("most"), F.col("price").alias("total"),
                      F.when(F.col("price").isNotNull(), 1).otherwise(0).cast("long").alias("n")))
    found = parts.groupBy("request_id").agg(F.min("least").alias("min_price"), F.max("most").alias("max_price"),
                                            F.sum("total").alias("total"), F.sum("n").alias("n"))
    return requests.select("request_id", "product_id").join(found, "request_id", "left").select(
        "request_id", "product_id", "min_price", "max_price",
        F.try_divide(F.col("total").cast("double"), F.col("n")).alias("avg_price"), F.coalesce("n", F.lit(0)).alias("prices"))
