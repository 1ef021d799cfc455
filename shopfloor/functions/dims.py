"""Joining results of one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Append the columns of a result with at most one row to every row of
    ``df``, as scalar subqueries: the single row is computed once and read by
    every task, so no join and no pairs are formed. ``df`` keeps its rows
    only when ``one`` has its row; a second row fails the query."""
    present = one.select(F.count(F.lit(1))).scalar() > 0
    out = df
    for name in one.columns:
        out = out.withColumn(name, one.select(name).scalar())
    return out.filter(present)
