"""Spanish-locale delimited text whose quoted fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it. Files are still
read in parallel: every part of a file counts its quotes, the counts are summed in
order, and each line then knows whether it begins and ends inside quotes. Only lines
of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.lineage import Materialize, checkpointed
from shopfloor.functions.scans import running_sum
from shopfloor.sources.ingest import ParsedText, _typed_field

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
#: How numbers must look; decimals have a comma and no thousands separator.
WHOLE, DECIMAL = r"^-?\d+$", r"^-?\d+(,\d+)?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, ended by line feeds only, with ``file``, ``part`` (where
    the part of the file begins that a task read) and their order ``at``."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), "value")


def cut_records(lines: DataFrame, materialize: Materialize = checkpointed) -> DataFrame:
    """Records of :func:`read_lines` as ``record``, and whether they are ``closed``.

    A record ends with the first line that leaves no quote open. If a file ends inside
    quotes, the lines since the last closed record are given one by one as not closed,
    so a lost quote never makes one value of half a file. Empty lines between records
    are left out.
    """
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")
    rows = materialize(lines.select("*", quotes))
    counted = running_sum(rows, "file", "part", "at", "quotes", "upto")
    ends_inside = F.col("upto") % 2 == 1
    begins_inside = (F.col("upto") - F.col("quotes")) % 2 == 1
    marked = counted.select("file", "part", "at", "value", ends_inside.alias("open"), begins_inside.alias("inside"))
    single = marked.where("not open and not inside and value <> ''").select(
        F.col("value").alias("record"), F.lit(True).alias("closed"))
    begins = (F.col("open") & ~F.col("inside")).cast("long")
    several = running_sum(marked.where("open or inside").withColumn("begins", begins),
                          "file", "part", "at", "begins", "number")
    last = marked.groupBy("file").agg(F.max_by("open", "at").alias("unclosed"),
                                      F.sum((F.col("open") & ~F.col("inside")).cast("long")).alias("number"))
    lost = last.where("unclosed").select("file", "number")
    joined = several.join(lost, ["file", "number"], "left_anti").groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("of")).select(
        F.array_join(F.col("of.value"), "\n").alias("record"), F.lit(True).alias("closed"))
    alone = several.join(lost, ["file", "number"], "left_semi").select(
        F.col("value").alias("record"), F.lit(False).alias("closed"))
    return single.unionByName(joined).unionByName(alone)


def _typed(raw: Column, kind: T.DataType) -> Column:
    quoted = raw.startswith('"')
    text = F.when(quoted, F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
    if isinstance(kind, T.DecimalType):
        decimals = F.length(F.regexp_extract(text, r",(\d*)$", 1))
        return F.when(text.rlike(DECIMAL) & (decimals <= kind.scale), _typed_field(text, kind))
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE), text.try_cast(kind))
    return _typed_field(text, kind)


def parse_records(records: DataFrame, schema: T.StructType, sep: str = ";") -> ParsedText:
    """Type the records of :func:`cut_records` under ``schema``, fields in its order.

    Quoted fields keep every character, with doubled quotes made single. An empty
    field is null, quoted or not. Records that aren't closed, have another number of
    fields or a field that doesn't parse are rejected whole, with the reason.
    """
    field = f'({QUOTED}|[^{sep}"]*+)'
    shape = f"(?s)^{sep.join([field] * len(schema))}$"
    raw = records.select("record", "closed", *(
        F.regexp_extract("record", shape, i + 1).alias(f"_{i}") for i in range(len(schema))),
        F.col("record").rlike(shape).alias("_shaped"))
    bad, typed = F.lit(False), []
    for i, f in enumerate(schema.fields):
        value = F.when(~F.col(f"_{i}").isin("", '""'), _typed(F.col(f"_{i}"), f.dataType))
        bad = bad | (~F.col(f"_{i}").isin("", '""') & value.isNull())
        typed.append(value.alias(f.name))
    reason = (F.when(~F.col("closed"), "open_quote").when(~F.col("_shaped"), "field_count").when(bad, "unparsable"))
    tagged = raw.select(F.col("record").alias("raw"), *typed, reason.alias("reason"))
    return ParsedText(tagged.where("reason is null").select(*schema.fieldNames()),
                      tagged.where("reason is not null").select("raw", "reason"))
