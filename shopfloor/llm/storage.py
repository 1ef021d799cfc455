"""Intermediate tables of operators that read one several times."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import new_run_dir

#: Column of row numbers.
ROW = "_row"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet to the session's shared folder and
    read back: computed once, and no executor's loss brings it back to work."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(f"{path}/table")
    return df.sparkSession.read.parquet(f"{path}/table")


def free_name(df: DataFrame, name: str = ROW) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, row: str = ROW) -> DataFrame:
    """``df`` written with a unique number ``row`` for every row, which tells
    rows apart whose columns are all equal or null."""
    return written(df.withColumn(row, F.monotonically_increasing_id()), "numbered_rows")


def packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def carried(docs: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows for a function on Arrow batches that reads ``column`` and passes the
    columns ``keep`` (by default all) on: as the struct ``doc``, and ``column``
    beside it unless it is among them. ``value_of`` finds it either way."""
    keep = keep or docs.columns
    beside = [] if column in keep else [F.col(column)]
    return docs.select(F.struct(*keep).alias("doc"), *beside)


def value_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    return batch.column(1) if batch.num_columns > 1 else batch["doc"].field(column)
