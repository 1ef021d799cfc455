"""Cutting the lineage of iterative jobs.

Jobs that loop (rounds of the stock admission, fixed points of the ledgers)
reuse each round's result several times in the next; left lazy, the plan
grows with every round. Each round's result is therefore written out: to a
folder the caller chooses, or by default as a reliable checkpoint in the
session's ``spark.checkpoint.dir``, which every executor can read.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from shopfloor.session import ensure_checkpoint_dir

Materialize = Callable[[DataFrame], DataFrame]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder, with its
    lineage cut (survives the loss of executors, unlike local checkpoints)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
