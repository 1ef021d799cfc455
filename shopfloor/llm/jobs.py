"""Jobs over the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations`` of a folder. Each runs one operator over its whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    boosted_rules, chat_tree, maxent_lm, mixing, neighbours, ngram_quality, page_content, periodic_runs,
    piece_codec, simhash, toxic_passages, training_shards, turn_repair,
)
from shopfloor.plans.outputs import run_folder

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in training order; the index of all
    sequences."""
    make, end_id = training_shards.rank_file_encoder(training_shards.tokenizer_file(RANKS))
    folder = run_folder(spark, "token_shards", data_dir)
    return training_shards.write_training_shards(_table(spark, data_dir, "documents"), folder, make, end_id)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return maxent_lm.score_texts(_table(spark, data_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents")
    encoded = piece_codec.encode_texts(docs, training_shards.tokenizer_file(PIECES), keep=["doc_id"])
    return encoded.select("doc.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees and digest what each one's path
    through them reads as: its turns, and the text that is learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, pieces in zip(batch["conv_id"].to_pylist(), batch["pieces"]):
                pieces = pieces.as_py()
                formatted = "".join(p["piece"] for p in pieces)
                turns = chat_tree.read_turns(formatted)
                learned = "".join(chat_tree.unescaped(p["piece"][p["learn_from"]:p["learn_to"]])
                                  for p in pieces if p["learn_from"] is not None)
                digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
                rows.append({
                    "conv_id": conv, "n_turns": len(turns), "loss_chars": len(learned),
                    "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                    "loss_sha256": digest(learned), "formatted_chars": len(formatted)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(names.items())
    return chat_tree.read_back(*chat_tree.format_conversations(turns)).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
             " formatted_chars long")


def _perplexity(spark: SparkSession, docs: DataFrame, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return ngram_quality.classify(docs, _table(spark, data_dir, "documents"), keep=keep, good=good)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled good, the
    threshold of its language, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    return _perplexity(spark, docs, data_dir, ["doc_id", "lang"]).select(
        "doc.*", "n_chars", "perplexity", "threshold", "kept")


def perplexity_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows of ``docs`` that the perplexity classifier keeps."""
    return _perplexity(spark, docs, data_dir).where("kept").select("doc.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0")).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def _rules(spark: SparkSession, data_dir: str) -> boosted_rules.Trees:
    return boosted_rules.fit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and the verdict of rules and boosted trees."""
    docs = _table(spark, data_dir, "documents")
    return boosted_rules.judge(docs, _rules(spark, data_dir), keep=["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "score")


def rule_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows of ``docs`` that pass the rules and the boosted trees."""
    return boosted_rules.judge(docs, _rules(spark, data_dir)).where("kept").select("doc.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return page_content.extract(pages, page_content.fit(pages), keep=["page_id", "url"]).select(
        "doc.*", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Probability that each document is toxic, with its toxic passages, learned from
    three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    lexicon = toxic_passages.fit(docs, _table(spark, data_dir, "labels"), ~held_out)
    return toxic_passages.score_texts(docs, lexicon, keep=["doc_id"]).select(
        "doc.doc_id", "score", "passages").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each ``conv_id``
    of ``conversations``, also those that have no ``turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for of, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or of != conv:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = of, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "sha"])
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "sha": digest.hexdigest()}],
                                             pa.schema({"conv_id": pa.int64(), "sha": pa.string()}.items()))

    repaired = turn_repair.repair(turns)
    digests = (repaired.turns.where("edit <> 'D'").repartition("conv_id")
               .sortWithinPartitions("conv_id", "piece", "place", "step").select("conv_id", "role", "text")
               .mapInArrow(run, "conv_id long, sha string"))
    same = lambda other: F.col("conv_id").eqNullSafe(F.col(other))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct()
            .join(repaired.conversations.withColumnRenamed("conv_id", "_found"), same("_found"), "left")
            .join(digests.withColumnRenamed("conv_id", "_hashed"), same("_hashed"), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the text
    without its repetitions, for each of ``docs``."""
    found = periodic_runs.find_runs(docs, keep=["doc_id"], digest=True)
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", F.get(longest, F.lit(0))).select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.floor(1000 * F.col("_longest.length") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.col("collapsed").alias("collapsed_sha256"))
