"""Where jobs write their tables, and how.

Tables are never updated in place: every run writes new snapshots under a
fresh run folder in the session's shared output location, then reads its
report back from what it wrote, which also cuts the lineage of iterative
jobs. Nothing a run did not create is ever removed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import new_run_dir, output_root


def data_tag(data_dir: str) -> str:
    """Name of an input folder for output paths: its base name plus a short
    hash of the whole path, so two inputs with the same base name never share
    outputs or the resume state of recurring jobs."""
    path = data_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(path) or 'data'}-{digest}"


def run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return new_run_dir(spark, f"{data_tag(data_dir)}/{job}")


def shared_table(spark: SparkSession, name: str, data_dir: str) -> str:
    """Location of a long-lived table that runs append to (e.g. findings)."""
    return f"{output_root(spark)}/{data_tag(data_dir)}/tables/{name}"


def write(df: DataFrame, path: str, mode: str = "overwrite",
          partition_by: list[str] | None = None) -> str:
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_outputs(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                  report: str) -> DataFrame:
    """Write every named table under ``folder`` and return the ``report``
    table read back from disk."""
    for name, df in tables.items():
        write(df, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{report}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def materializer(spark: SparkSession, folder: str):
    """A function that writes a DataFrame under ``folder`` and reads it back,
    cutting its lineage; each call takes the next numbered subfolder, so
    iterative jobs keep every round they wrote."""
    count = [0]

    def materialize(df: DataFrame) -> DataFrame:
        count[0] += 1
        path = f"{folder}/step-{count[0]:03d}"
        write(df, path)
        return spark.read.parquet(path)

    return materialize
