"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes, for each bit, the majority over the hashes of a
document's word shingles. To find fingerprints within ``max_distance`` bits,
the 64 bits are cut into ``max_distance // 2 + 1`` segments, so few that two
such fingerprints differ by at most one bit in one of them. Each segment is
indexed once for every bit, with that bit deleted: fingerprints that share a
signature are compared in full, and all others are further apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.llm.components import connected_components
from shopfloor.llm.storage import free_name, numbered
from shopfloor.llm.words import lower_words

HASH_SEED = 42
#: Shingle hashes whose bits are counted at once, and rows of a signature compared at once.
HASH_BLOCK, PAIR_BLOCK = 1 << 16, 1 << 10


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of one UTF-8 text, unsigned; 0 without words.

    Repeated shingles count each time; a text shorter than a shingle is one.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed=HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASH_BLOCK):
        octets = hashes[i:i + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4, row: Column | None = None) -> DataFrame:
    """``row``, ``id`` and ``simhash`` (the 64 bits as a signed long) of every
    document. Rows are numbered unless the column ``row`` does it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(found.view(np.int64))],
                                             ["row", "id", "simhash"])

    return docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"),
                       F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "row long, id long, simhash long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = max_distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def signatures(classes: DataFrame, max_distance: int) -> DataFrame:
    """One row for each fingerprint and deleted bit: ``bit``, the rest of its
    segment as ``kept``, ``simhash`` and ``node``."""
    rows = []
    for first, width in segments(max_distance):
        segment = F.shiftrightunsigned("simhash", first)
        for bit in range(width):
            mask = ((1 << width) - 1) & ~(1 << bit)
            if mask >= 1 << 63:
                mask -= 1 << 64
            rows.append(F.struct(F.lit(first + bit).alias("bit"),
                                 segment.bitwiseAND(F.lit(mask).cast("long")).alias("kept")))
    return classes.select("node", "simhash", F.explode(F.array(*rows)).alias("s")).select(
        "s.bit", "s.kept", "simhash", "node")


def _links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_distance`` in one signature's
    rows: at most one less than rows, never all pairs."""
    if len(prints) == 2:
        near = int(prints[0] ^ prints[1]).bit_count() <= max_distance
        return [(int(nodes[0]), int(nodes[1]))] if near else []
    root = np.arange(len(prints))
    found = []
    for at in range(0, len(prints), PAIR_BLOCK):
        for to in range(at, len(prints), PAIR_BLOCK):
            apart = np.bitwise_count(prints[at:at + PAIR_BLOCK, None] ^ prints[None, to:to + PAIR_BLOCK])
            for i, row in enumerate(apart <= max_distance, at):
                other = np.flatnonzero(row) + to
                other = other[root[other] != root[i]]
                for r in np.unique(root[other]).tolist():
                    found.append((int(nodes[i]), int(nodes[other[root[other] == r][0]])))
                if len(other):
                    root[np.isin(root, root[other])] = root[i]
    return found


def similar_fingerprints(classes: DataFrame, max_distance: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` between nodes of ``classes`` (``node``, distinct
    ``simhash``) that connect all fingerprints linked by steps of at most
    ``max_distance`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 4
        edges: list[tuple[int, int]] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            bit, kept, prints, nodes = held
            cuts = np.flatnonzero((bit[1:] != bit[:-1]) | (kept[1:] != kept[:-1])) + 1
            # the last signature may go on in the next batch
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(bit)]])
            if batch is not None:
                starts, ends = starts[:-1], ends[:-1]
            some = ends - starts > 1
            for a, b in zip(starts[some].tolist(), ends[some].tolist()):
                edges += _links(prints[a:b].view(np.uint64), nodes[a:b], max_distance)
            done = ends[-1] if len(ends) else 0
            held = [h[done:] for h in held]
            if edges:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*set(edges))], ["a", "b"])
                edges = []

    return (signatures(classes, max_distance).select(F.col("bit").cast("long").alias("bit"), "kept", "simhash", "node")
            .repartition("bit", "kept").sortWithinPartitions("bit", "kept")
            .mapInArrow(run, "a long, b long"))


def _grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first`` to a saved table of fingerprints: the ``id`` and ``row`` of
    the row that stands for the group, that of the smallest id. Null ids are last."""
    classes = prints.groupBy("simhash").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")).withColumn(
        "node", F.col("first.row"))
    linked = connected_components(similar_fingerprints(classes, max_distance)).join(classes, "node")
    groups = linked.groupBy("component").agg(F.min("first").alias("_first"))
    named = classes.join(linked.join(groups, "component").select("simhash", "_first"), "simhash", "left").select(
        "simhash", F.coalesce("_first", "first").alias("first"))
    return prints.join(named, "simhash")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, by at most ``max_distance`` differing bits.

    Returns ``id``, ``simhash`` and ``component``, the smallest id of the group,
    for every row; it is null where the whole group has no ids. Texts that are
    null, empty or without words have the fingerprint zero and are linked like any
    other; repeated ids keep a row each; an empty table gives an empty result.
    Equal fingerprints are one class, so copies never meet in pairs.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    return _grouped(prints, max_distance).select("id", "simhash", F.col("first.id").alias("component"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row, of the smallest id, for each group of
    near-duplicates. Columns stay as they are."""
    row = free_name(docs)
    rows = numbered(docs, row)
    prints = checkpointed(fingerprints(rows, id_col, text_col, shingle_words, F.col(row)))
    kept = _grouped(prints, max_distance).where("row = first.row").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
