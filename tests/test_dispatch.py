"""The tables that the request dispatcher writes agree with one another."""

from pyspark.sql import functions as F

from shopfloor.operators import quality
from shopfloor.sources.tables import Store


def test_each_rule_reaches_quarantine(spark, sf001):
    s = Store(spark, sf001)
    tables = {"products": s.products.limit(2).unionByName(s.products.limit(1)).withColumns({
        "stock": F.lit(-1).cast("decimal(12,3)"), "category_id": F.lit(10 ** 6).cast("long")}),
        "categories": s.categories, "members": s.members.limit(1).withColumns({
            "points": F.lit(-5).cast("long"), "email": F.lit("x")}),
        "payslips": s.payslips.limit(1).withColumn("net_pay", F.col("gross_pay") + 1),
        "employees": s.employees.limit(1).withColumns({"name": F.lit("n" * 40), "dni": F.lit(None).cast("string")})}
    found = {(r.table_name, r.rule) for r in quality.quarantine(tables).select("table_name", "rule").distinct().collect()}
    assert {("products", "unique"), ("products", "non_negative"), ("products", "foreign_key"), ("members", "points"),
            ("members", "email"), ("payslips", "net_le_gross"), ("employees", "type_bounds"),
            ("employees", "not_null")} <= found
