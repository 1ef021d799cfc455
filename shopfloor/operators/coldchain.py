"""Cold-chain audit: frozen and chilled goods placed outside their aisle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import CHILLED_AISLE, FROZEN_AISLE, on_day, ts_lit

# Temperatures (degrees C) of chilled goods, both ends included; frozen goods are below 0.
CHILLED_MIN = 0
CHILLED_MAX = 6


def _placed(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Products with a temperature, joined to their (known) aisle's name in
    upper case, untrimmed. Aisles are a small fixed table and are broadcast."""
    names = aisles.select(F.col("id").alias("aisle_id"), F.upper("description").alias("zone_name"))
    return (products.select("barcode", "aisle_id", "temperature")
            .filter(F.col("temperature").isNotNull())
            .join(names, "aisle_id"))


def expected_zone(temperature, zone_name):
    """'Congelados' for a frozen product outside the frozen aisle, else
    'Refrigerados' for a chilled product outside the chilled aisle, else NULL.
    A NULL aisle name never flags."""
    return (
        F.when((temperature < 0) & (zone_name != FROZEN_AISLE), F.lit("Congelados"))
        .when(temperature.between(CHILLED_MIN, CHILLED_MAX) & (zone_name != CHILLED_AISLE),
              F.lit("Refrigerados"))
    )


def cold_chain_audit(products: DataFrame, aisles: DataFrame,
                     as_of: str | dt.datetime) -> DataFrame:
    """Findings of one audit run: ``checked_at, barcode, aisle_id, expected_zone``.

    One scan of the products with a broadcast aisle lookup; no shuffle.
    """
    zone = expected_zone(F.col("temperature"), F.col("zone_name"))
    return (_placed(products, aisles)
            .select(ts_lit(as_of).alias("checked_at"), "barcode", "aisle_id",
                    zone.alias("expected_zone"))
            .filter(F.col("expected_zone").isNotNull()))


def cold_chain_frozen(products: DataFrame, aisles: DataFrame,
                      as_of: str | dt.datetime) -> DataFrame:
    """The earlier audit: frozen products outside the frozen aisle only."""
    return (_placed(products, aisles)
            .filter((F.col("temperature") < 0) & (F.col("zone_name") != FROZEN_AISLE))
            .select(ts_lit(as_of).alias("checked_at"), "barcode", "aisle_id"))


def findings_on_day(findings: DataFrame, day: str | dt.date) -> DataFrame:
    """Findings recorded on one calendar day, as a half-open time range so
    that a findings table stored by time can prune files and row groups."""
    return findings.filter(on_day("checked_at", day))
