"""From raw documents to encoded training texts.

    python corpus_pipeline.py DATA_DIR

runs all stages over the table ``documents`` and prints where the result lies.
Each stage is written as Parquet and read again by the next, so a lost executor
or a stop costs one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import jobs, mixing, piece_codec, simhash, training_shards
from shopfloor.plans.outputs import run_folder


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, as little-endian unsigned 32-bit integers."""
    model = training_shards.tokenizer_file(jobs.PIECES)
    return piece_codec.encode_texts(docs, model, keep=["doc_id", "lang", "source"]).select(
        "doc.*", "n_tokens", "ids")


STAGES = [
    ("quality classifier", jobs.perplexity_filter),
    ("quality rules", jobs.rule_filter),
    ("near-duplicates", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("piece encoding", encoding_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    folder = run_folder(spark, "corpus", data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
