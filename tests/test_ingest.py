"""Ingest and layout helpers on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources import ingest
from shopfloor.sources.tables import SCHEMAS, SchemaMismatch, check_schema


def test_locale_text_years_commas_and_rejects(spark):
    # Made-up export lines, two of them deliberately broken.
    lines = spark.createDataFrame(
        [("7;31/12/75 23:59:58;2,78",), ("8;01/01/30 00:00:00;0,5",), ("9;;",),
         ("x;32/13/19 00:00:00;1,0",), ("10;01/02/19 10:00:00",), ("11;29/02/19 00:00:00;1",)],
        "value string")
    parsed = ingest.parse_locale_text(lines, SCHEMAS["price_history"])
    rows = {r.product_id: (r.valid_until, r.price) for r in parsed.rows.collect()}
    assert rows == {
        7: (dt.datetime(1975, 12, 31, 23, 59, 58), Decimal("2.78")),
        8: (dt.datetime(2030, 1, 1), Decimal("0.50")),
        9: (None, None),
    }
    reasons = {r.raw: r.reason for r in parsed.rejects.collect()}
    assert reasons == {"x;32/13/19 00:00:00;1,0": "unparsable",
                       "10;01/02/19 10:00:00": "field_count",
                       "11;29/02/19 00:00:00;1": "unparsable"}


def test_append_refuses_existing_and_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "x"), (3, "y"), (3, "z"), (4, "w")], "id long, v string")
    result = ingest.append_rows(target, batch, "id", ["v"])
    statuses = {(r.id, r.status) for r in result.statuses.collect()}
    assert statuses == {(2, "duplicate"), (3, "duplicate"), (3, "appended"), (4, "appended")}
    assert sorted(r.id for r in result.table.collect()) == [1, 2, 3, 4]


def test_surrogate_keys_are_consecutive_across_partitions(spark):
    existing = spark.createDataFrame([(5,), (17,)], "id long")
    new = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(13)
    keyed = ingest.assign_surrogate_keys(existing, new, "id", [F.col("k")])
    got = sorted((r.k, r.id) for r in keyed.collect())
    assert got == [(k, 18 + k) for k in range(1000)]


def test_evolving_layouts_read_as_one_table(spark):
    root = tempfile.mkdtemp(prefix="layouts-")
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("total", T.DecimalType(12, 2))])
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{root}/old")
    spark.createDataFrame([(2, Decimal("3.10"))], schema).write.parquet(f"{root}/new")
    got = {r.id: r.total for r in ingest.read_evolving(spark, [f"{root}/old", f"{root}/new"],
                                                       schema).collect()}
    assert got == {1: None, 2: Decimal("3.10")}


def test_ingest_quarantines_empty_text_and_counts(spark):
    raw = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 1), (2, "", 1), (3, None, 1), (4, " ", None)],
        "id long, name string, vat_code long")
    result = ingest.split_flagged(ingest.distinct_flagged(raw, ["id", "name", "vat_code"]), "t")
    summary = result.summary.first()
    assert (summary.rows_in, summary.duplicates_dropped, summary.quarantined,
            summary.rows_out) == (5, 1, 3, 1)
    assert [r.id for r in result.clean.collect()] == [1]


def test_schema_mismatch_fails(spark, sf001):
    assert ingest.read_declared(spark, sf001, "products").columns == SCHEMAS["products"].names
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{sf001}/receipts.parquet", SCHEMAS["products"])
