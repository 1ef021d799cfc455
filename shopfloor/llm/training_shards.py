"""Token ids on disk in training order.

Documents become token sequences of one length. A keyed Feistel network permutes
the numbers of all sequences, so each knows its place in the training order as soon
as it is made, and moves once. Ranges of places become shard files of fixed stride;
a sequence's slot is its rank in the order. A reader finds any slot by file sizes
and an offset, and resumes where it stopped.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Encode = Callable[[str], list[int]]

#: How a byte-level BPE vocabulary of this family cuts text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ROUNDS = 6
#: Tasks that can number sequences, and with it the numbers that are permuted.
TASKS = 1_000_000
NUMBERS = TASKS << 32
#: Tokens that a task gathers before it cuts them into sequences.
HELD = 1 << 20


def rank_file_encoder(path: str) -> tuple[Callable[[], Encode], int]:
    """A maker of encoders for a file of ``base64 rank`` lines, to be called in
    each task, and the first free id, which ends documents."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    def make() -> Encode:
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    return make, max(ranks.values()) + 1


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where the keyed permutation of ``0..n-1`` sends ``numbers``.

    A balanced Feistel network permutes the next power of four; results outside
    the range are sent through again until they fall inside (cycle walking).
    """
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = network(numbers.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, make_encoder: Callable[[], Encode], end_id: int, length: int,
                    key: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of each partition, each closed by ``end_id``, cut into sequences of
    ``length`` tokens; the last one of a partition is filled up with ``end_id``.

    Returns ``place`` (unique, less than ``NUMBERS``), ``n_tokens`` (without the
    filling), ``doc_ids`` and ``tokens`` (little-endian, unsigned 16 bits).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, made = make_encoder(), TaskContext.get().partitionId(), 0
        if task >= TASKS:
            raise ValueError(f"more than {TASKS} partitions")
        held, owners = np.empty(0, "<u2"), []  # owners: id and end of each document in held

        def cut(n: int) -> pa.RecordBatch:
            """The first ``n`` sequences of what is held."""
            nonlocal held, owners, made
            ends = np.array([e for _, e in owners], np.int64)
            counts, ids, tokens = [], [], []
            for at in range(0, n * length, length):
                part = held[at:at + length]
                first, until = np.searchsorted(ends, at, "right"), np.searchsorted(ends, at + length, "left") + 1
                counts.append(len(part))
                ids.append([d for d, _ in owners[first:until]])
                tokens.append(part.tobytes() + end.tobytes() * (length - len(part)))
            places = permute(np.arange(made, made + n) * TASKS + task, NUMBERS, key)
            held, made = held[n * length:], made + n
            owners = [(d, e - n * length) for d, e in owners if e > n * length]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip((places, counts, ids, tokens), SEQUENCES.types)], schema=SEQUENCES)

        end = np.array([end_id], "<u2")
        pieces, at = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                pieces += [np.array(encode(text.as_py() or ""), "<u2"), end]
                at += len(pieces[-2]) + 1
                owners.append((doc, at))
                if at >= HELD:
                    held = np.concatenate([held, *pieces])
                    yield cut(len(held) // length)
                    pieces, at = [], len(held)
        held = np.concatenate([held, *pieces])
        yield cut(-(-len(held) // length))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "place long, n_tokens int, doc_ids array<long>, tokens binary")


SEQUENCES = pa.schema([("place", pa.int64()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                       ("tokens", pa.binary())])


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_training_shards(docs: DataFrame, folder: str, make_encoder: Callable[[], Encode],
                          end_id: int, length: int = 1024, shard_bytes: int = 16 << 20, key: int = 1,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs``, a table read from files, and write the sequences in
    permuted order under ``folder``, which all executors share.

    There is a shard file for each ``shard_bytes`` of text, with ``2 * length``
    bytes for each sequence. Returns the index, also written under ``folder``:
    ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` and the ``doc_ids`` in the
    sequence. A null or empty text is its end token alone; without documents
    there are no shards. A file appears under its name when complete, so repeated
    tasks do no harm.
    """
    if end_id >= 1 << 16:
        raise ValueError("token ids must fit 16 bits")
    spark, stride = docs.sparkSession, 2 * length
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    width = -(-NUMBERS // shards)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        own = f"{root}/.writing-{uuid.uuid4().hex}"
        out, shard, at = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out, shard = store.open_output_stream(own), batch["place"][0].as_py() // width
            for tokens in batch["tokens"]:
                out.write(tokens.as_buffer())
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, shard, np.int32)), pa.array(np.arange(at, at + n) * stride),
                 batch["n_tokens"], batch["doc_ids"]], ["shard", "byte_offset", "n_tokens", "doc_ids"])
            at += n
        if out is not None:
            out.close()
            store.move(own, f"{root}/{shard_name(shard)}")

    (token_sequences(docs, make_encoder, end_id, length, key, id_col, text_col)
     .repartitionById(shards, F.expr(f"cast(place div {width} as int)")).sortWithinPartitions("place")
     .mapInArrow(write, "shard int, byte_offset long, n_tokens int, doc_ids array<long>")
     .write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    # one row for each shard file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = index.groupBy("shard").count().select(
        "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return index.join(first, "shard").select(
        (F.col("first") + F.expr(f"byte_offset div {stride}")).alias("slot"), "shard", "byte_offset", "n_tokens",
        "doc_ids")


def read_sequences(folder: str, start: int, length: int = 1024) -> Iterator[np.ndarray]:
    """Token sequences from slot ``start`` on, in order: what a training process
    reads, and how it resumes."""
    store, root = fs.FileSystem.from_uri(folder)
    stride, skip = 2 * length, start
    shards = [f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("shard-")]
    for info in sorted(shards, key=lambda f: f.base_name):
        if skip * stride >= info.size:
            skip -= info.size // stride
            continue
        with store.open_input_file(info.path) as shard:
            shard.seek(skip * stride)
            while data := shard.read(stride):
                yield np.frombuffer(data, "<u2")
        skip = 0


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
