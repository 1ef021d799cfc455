"""Session helpers: a local session for tests and scripts, and the shared
output location that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "shopfloor.output.dir"
PIECES_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Pieces that a shuffle is cut into before adaptive execution joins small ones.
SHUFFLE_PIECES = 960
#: What one task takes of a stored table and of a shuffle. Lines of a receipt are packed
#: to a few bytes there and need a hundred times as much in joins and aggregates.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "shopfloor", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; the session time zone is UTC so that event-time arithmetic in
    streams is stable; the web UI stays off. ``checkpoint_dir`` sets
    ``spark.checkpoint.dir`` (a static setting) for sessions that lack one.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def cut_shuffles_finely(spark: SparkSession) -> None:
    """Let shuffles start with many pieces and tasks take small ones, unless the session
    sets these numbers itself.

    Adaptive execution joins small pieces but cannot split those of an aggregate, so
    with few pieces the memory of a task grows with the tables."""
    if not spark.conf.get(PIECES_CONF, None):
        spark.conf.set(PIECES_CONF, str(max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    for conf, size in TASK_SIZES.items():
        if not spark.conf.get(conf, None):
            spark.conf.set(conf, size)


def output_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their result tables under.

    Taken from ``shopfloor.output.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir`` (a folder every executor can reach). A local
    session may have neither and takes the SQL warehouse folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            root = root.rstrip("/") + "/shopfloor"
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shopfloor"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share a folder."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, pointing the context at the
    configured ``spark.checkpoint.dir`` when it has not been set yet, or to a
    folder of the output location where that is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = f"{output_root(spark)}/checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()
