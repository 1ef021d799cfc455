"""Alerts for products that stopped selling, raised while sales stream in.

The state of a product is its spells of steady sales, a few rows however much it
sells. Sales that arrive late join or extend spells, which withdraws an alert that was
raised too early. Each batch writes the state it leaves and the changes of alerts
under its own id, reading the state of the batch before, so a batch that is run again
after a stop leaves the same data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.silence import daily_sales, merged_spells, silences
from shopfloor.sources.tables import Store
from shopfloor.streaming.jobs import _versions, read_stream, run_available

SPELLS = "product_id long, sold_from timestamp_ntz, sold_to timestamp_ntz"


def _alerts(spells: DataFrame) -> DataFrame:
    """Silences that are due by the latest sale seen."""
    return silences(spells, spells.agg(F.max("sold_to")).scalar())


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of alerts between two states: ``raised``, ``resumed`` (the product
    sold again, or earlier than known) or ``withdrawn``, with the alert's columns."""
    old = _alerts(before).select("product_id", "last_sold_at", F.struct("alert_at", "resumed_at").alias("old"))
    new = _alerts(after).select("product_id", "last_sold_at", F.struct("alert_at", "resumed_at").alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").when(
        ~F.col("old").eqNullSafe(F.col("new")), "resumed")
    return old.join(new, ["product_id", "last_sold_at"], "full").withColumn("change", change).where(
        "change is not null").select("change", "product_id", "last_sold_at", F.coalesce("new", "old").alias("a")).select(
        "change", "product_id", "last_sold_at", "a.*")


def stream_silent_products(spark: SparkSession, source_dir: str, data_dir: str, output: str,
                           files_per_batch: int | None = None) -> None:
    """Follow receipt lines that arrive as files in ``source_dir``, with receipts and
    products from ``data_dir``. Writes ``output/spells/batch=<id>`` (the state) and
    ``output/changes/batch=<id>`` (alerts raised, resumed or withdrawn by the batch).
    Takes what has arrived and stops; the next call goes on from there."""
    s = Store(spark, data_dir)

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = [v for v in _versions(session, f"{output}/spells", "batch") if v < batch_id]
        before = session.read.schema(SPELLS).parquet(f"{output}/spells/batch={earlier[-1]}") if earlier else (
            session.createDataFrame([], SPELLS))
        state = f"{output}/spells/batch={batch_id}"
        merged_spells(before.unionByName(daily_sales(batch, s.receipts, s.products))).write.mode("overwrite").parquet(state)
        alert_changes(before, session.read.schema(SPELLS).parquet(state)).write.mode("overwrite").parquet(
            f"{output}/changes/batch={batch_id}")

    lines = read_stream(spark, source_dir, "receipt_lines", files_per_batch)
    run_available(lines.writeStream.foreachBatch(follow).option("checkpointLocation", f"{output}/checkpoint"))


def silent_products(spark: SparkSession, output: str, until: str | dt.datetime) -> DataFrame:
    """All silences known after the last batch whose alert is due by ``until``."""
    batches = _versions(spark, f"{output}/spells", "batch")
    if not batches:
        raise FileNotFoundError(f"no batch written under {output}")
    return silences(spark.read.schema(SPELLS).parquet(f"{output}/spells/batch={batches[-1]}"), until)


STREAM_SILENT_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT product_id, ordered_at FROM receipt_lines JOIN receipts ON id = receipt_id
           WHERE quantity > 0 AND product_id IN (SELECT barcode FROM products) AND ordered_at IS NOT NULL),
g AS (SELECT product_id, ordered_at AS last_sold_at, ordered_at + INTERVAL 28 DAY AS alert_at,
             lead(ordered_at) OVER (PARTITION BY product_id ORDER BY ordered_at) AS resumed_at FROM s)
SELECT * FROM g WHERE (resumed_at IS NULL OR resumed_at > alert_at) AND alert_at <= TIMESTAMP '2020-01-01 00:00:00'
"""
