"""Approximate aggregates: distinct members per quarter and line-quantity
quantiles per category. Both are single-pass, mergeable sketches, so their
cost per task stays fixed however large a group grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.tax import LINE_KEY

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_members_by_quarter(receipts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null member documents per calendar quarter."""
    return (receipts
            .groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter"))
            .agg(F.approx_count_distinct("member_dni", rsd).alias("members")))


def approx_line_quantity_quantiles(lines: DataFrame, products: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of line quantity per category,
    with the exact line count, over distinct lines of known products."""
    cats = products.select(F.col("barcode").alias("product_id"), "category_id")
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (lines.select(*LINE_KEY).dropDuplicates()
            .join(cats, "product_id")
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category_id", "lines",
                    F.col("_q")[0].cast("decimal(12,3)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,3)").alias("p95")))
