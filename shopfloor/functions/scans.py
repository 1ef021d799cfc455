"""Ordered scans per key that stay spread over many tasks.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one
task, which a hot key (one product holding a tenth of all sale lines, one
member redeeming all day) turns into a straggler or an out-of-memory task.
These scans work in two levels instead: rows are grouped by key and a coarse
``bucket`` that grows with the order (a time slice), each bucket is
summarised by a partial aggregate, a small window over the bucket summaries
gives each bucket its carry-in, and the row-level window runs per
``(key, bucket)``. Only the bucket summaries of a key meet in one task.

``bucket`` must be non-decreasing in the row order within each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: list[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def running_sum(df: DataFrame, key: list[str] | str, bucket: str, order: Column | str,
                value: str, out: str) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per ``key`` in
    ``order``."""
    key = _cols(key)
    per_bucket = df.groupBy(*key, bucket).agg(F.sum(value).alias("_bsum"))
    before = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*key, bucket,
                              F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_carry"))
    upto = (Window.partitionBy(*key, bucket).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.join(carry, [*key, bucket])
            .withColumn(out, F.col("_carry") + F.sum(value).over(upto))
            .drop("_carry"))


def max_plus_scan(df: DataFrame, key: list[str] | str, bucket: str, order: Column | str,
                  add: str, floor: str, start: str, before: str, after: str) -> DataFrame:
    """Run ``x -> greatest(x + add, floor)`` over each key's rows in order,
    from ``start`` (a per-key column), adding the value ``before`` and
    ``after`` each row. A NULL ``floor`` means no floor.

    Such steps compose into the same form, so the scan has a closed form:
    with ``A`` the running sum of ``add``, the value after a row is
    ``A + greatest(start, max over earlier-or-same rows k of (floor_k - A_k))``.
    Both running aggregates are computed in two levels as above.
    """
    key = _cols(key)
    upto = (Window.partitionBy(*key, bucket).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (df.withColumn("_a", F.sum(add).over(upto))
             .withColumn("_m", F.max(F.col(floor) - F.col("_a")).over(upto)))
    per_bucket = local.groupBy(*key, bucket).agg(
        F.sum(add).alias("_bsum"), F.max(F.col(floor) - F.col("_a")).alias("_bmax"))
    prior = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *key, bucket,
        F.coalesce(F.sum("_bsum").over(prior), F.lit(0)).alias("_carry"),
        # bucket maxima shifted by their own carry-in, then the running max
        F.col("_bmax"), F.col("_bsum"))
    carry = carry.withColumn("_shifted", F.col("_bmax") - F.col("_carry")).withColumn(
        "_mprev", F.max("_shifted").over(prior)).drop("_bmax", "_bsum", "_shifted")
    joined = local.join(carry, [*key, bucket])
    a_incl = F.col("_carry") + F.col("_a")
    m_incl = F.greatest(F.col("_mprev"), F.col("_m") - F.col("_carry"))
    value_after = a_incl + F.greatest(F.col(start), m_incl)
    # The value before a row is the value after the previous one, or start.
    a_excl = a_incl - F.col(add)
    m_excl_local = F.max(F.col(floor) - F.col("_a")).over(
        Window.partitionBy(*key, bucket).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1))
    m_excl = F.greatest(F.col("_mprev"), m_excl_local - F.col("_carry"))
    value_before = a_excl + F.greatest(F.col(start), m_excl)
    return (joined.withColumn(after, value_after).withColumn(before, value_before)
            .drop("_a", "_m", "_carry", "_mprev"))


def previous_value(df: DataFrame, key: list[str] | str, bucket: str, order: Column | str,
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in
    ``order``, NULL for a key's first row. Within a bucket it is a plain
    ``lag``; a bucket's first row takes the last value of the nearest earlier
    bucket of its key, found from per-bucket summaries."""
    key = _cols(key)
    boxed = F.struct(F.col(value).alias("v"))
    local = df.withColumn("_prev", F.lag(boxed).over(
        Window.partitionBy(*key, bucket).orderBy(order)))
    last = df.groupBy(*key, bucket).agg(F.max_by(boxed, order if isinstance(order, Column)
                                                 else F.col(order)).alias("_last"))
    carry = last.select(*key, bucket, F.lag("_last").over(
        Window.partitionBy(*key).orderBy(bucket)).alias("_carry"))
    return (local.join(carry, [*key, bucket])
            .withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry")).getField("v"))
            .drop("_prev", "_carry"))
