"""The quality report over tables with broken rows: its counts, its quarantine and how often it reads a table."""

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from conftest import duck
from shopfloor.operators import quality
from shopfloor.plans import outputs, quality_jobs
from shopfloor.sources.tables import Store


@pytest.fixture()
def broken_dir(spark, sf001, scratch_dir) -> str:
    """Store tables with rows made up to break rules: repeated, null and unknown keys, bad values."""
    s = Store(spark, sf001)
    lines, receipts, members = s.receipt_lines.limit(40), s.receipts.limit(30), s.members.limit(20)
    changed = {
        "receipt_lines": lines.unionByName(lines.limit(3)).unionByName(lines.limit(3)).unionByName(
            lines.limit(4).withColumn("product_id", F.lit(-7).cast("long"))).unionByName(
            lines.limit(2).withColumn("receipt_id", F.lit(None).cast("long"))),
        "receipts": receipts.unionByName(receipts.limit(1)).unionByName(receipts.limit(2).withColumns({
            "id": F.lit(None).cast("long"), "member_dni": F.lit("made-up-dni"), "points": F.lit(-1)})),
        "members": members.unionByName(members.limit(2).withColumns({
            "dni": F.lit(None).cast("string"), "email": F.lit(""), "points": F.lit(-3).cast("long")})),
        "price_history": s.price_history.limit(0),
    }
    for name in quality_jobs.QUALITY_TABLES:
        changed.get(name, s.table(name)).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_report_and_quarantine_of_broken_rows(spark, broken_dir, monkeypatch):
    plans, write = [], outputs.write

    def noted(df, path, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(outputs, "write", noted)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        report = quality_jobs.quality_report(spark, broken_dir)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert assert_matches_sql(report, duck(broken_dir), quality_jobs.QUALITY_REPORT_SQL) > 8
    listed = spark.read.parquet(report.inputFiles()[0].rsplit("/report/", 1)[0] + "/quarantine")
    want = quality.quarantine({t: Store(spark, broken_dir).table(t) for t in quality_jobs.QUALITY_TABLES})
    assert listed.exceptAll(want).isEmpty() and want.exceptAll(listed).isEmpty()
    # once for its key, once for each of its two references, and once for all flawed rows
    assert "\n".join(plans).count(f"{broken_dir}/receipt_lines.parquet") == 4
