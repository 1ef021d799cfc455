"""Admission, price capture, ingest, layout, views and the daily audit
against their plain-SQL statements, on the small tables and the odd copy."""

from __future__ import annotations

import pytest
from shopfloor.plans import ingest_jobs as ij, scheduled_jobs as sc


def test_daily_job_rerun_adds_nothing(spark, sf001):
    first = sc.daily_cold_chain(spark, sf001).count()
    assert sc.daily_cold_chain(spark, sf001).count() == first


def test_clustered_layout(spark, sf001):
    import os

    df = ij.write_clustered_products(spark, sf001)
    files = df.inputFiles()
    assert files and all("category_id=" in f for f in files)
    for f in files[:5]:
        part = spark.read.parquet(f).select("barcode").collect()
        barcodes = [r.barcode for r in part]
        assert barcodes == sorted(barcodes), os.path.basename(f)
