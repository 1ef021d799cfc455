"""Nearest neighbours by few stable projections.

Vectors of length one are projected on a few Gaussian directions. The squared
distance of two projections, over that of the vectors, then follows a chi-square
distribution. A kd-tree hands out a query's neighbours by projected distance; each
is compared in full, until the test says that a nearer one would have come by now.
Leaves are taken in growing steps; a step in which the search may have ended is taken
again in halves, so it ends at the same leaf as one that looks at each by itself.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projections (an even number), vectors in a leaf, vectors and queries that one task compares.
PROJECTIONS, LEAF, BLOCK, QUERIES = 12, 64, 8192, 4096
#: Queries that are multiplied with a leaf at once.
TOGETHER = 32
#: Chance of having met a nearer neighbour at which a search stops.
SURE = 0.98
RESULT = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def usable(vector: str) -> Column:
    """Whether a vector is not null, has only finite components and is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def chi_square(x: float) -> float:
    """Distribution function for ``PROJECTIONS`` degrees of freedom."""
    half = min(float(x) / 2, 700)
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` by leaf, halved at the median of the widest dimension."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        wide = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, wide], len(rows) // 2)]
        todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


def ends(reach: float, best: np.ndarray, k: int) -> bool:
    """Whether a search that has the cosines ``best`` can stop before a leaf at the
    squared projected distance ``reach``."""
    return len(best) == k and reach > 0 and (best[-1] >= 1 or chi_square(reach / (2 - 2 * best[-1])) >= SURE)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> list[tuple[int, int, float]]:
    """``(query, id, cosine)`` of the ``k`` nearest rows found for each query,
    besides the query's own; equal cosines go to smaller ids."""
    # powers of two change no cosine, but keep squares from vanishing or overflowing
    vectors, queries = (np.ldexp(v, -np.frexp(np.abs(v).max(axis=1, keepdims=True))[1]) for v in (vectors, queries))
    length = lambda v: np.sqrt((v * v).sum(axis=1))
    norms, query_norms = length(vectors), length(queries)
    directions = np.random.default_rng(0).standard_normal((vectors.shape[1], PROJECTIONS))
    points = vectors / norms[:, None] @ directions
    leaves = kd_leaves(points)
    low = np.stack([points[rows].min(axis=0) for rows in leaves])
    high = np.stack([points[rows].max(axis=0) for rows in leaves])
    places, found = queries / query_norms[:, None] @ directions, []
    for first in range(0, len(queries), TOGETHER):
        group = slice(first, first + TOGETHER)
        asked = queries[group] / query_norms[group, None]
        # rounded otherwise than the cosines that count, so these only tell which rows to compare in full
        about = cache(lambda leaf: asked @ vectors[leaves[leaf]].T / norms[leaves[leaf]])
        for i, (own, query, norm, at) in enumerate(zip(query_ids[group], queries[group], query_norms[group], places[group])):
            gap = np.maximum(0, np.maximum(low - at, at - high))
            # equal vectors can differ by rounding
            reach = np.maximum((gap * gap).sum(axis=1) - 1e-9, 0)
            order = np.argsort(reach, kind="stable").tolist()
            best_ids, best, done, step = np.empty(0, np.int64), np.empty(0), 0, 1
            while done < len(order) and not ends(reach[order[done]], best, k):
                some = order[done:done + step]
                rows = np.concatenate([leaves[leaf] for leaf in some])
                if len(best) == k:
                    rows = rows[np.concatenate([about(leaf)[i] for leaf in some]) > best[-1] - 1e-9]
                rows = rows[ids[rows] != own]
                cosines = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
                all_ids, cosines = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, cosines])
                top = np.lexsort((all_ids, -cosines))
                top = top[np.sort(np.unique(all_ids[top], return_index=True)[1])[:k]]  # an id counts once
                if len(some) > 1 and ends(reach[some[-1]], cosines[top], k):
                    step = len(some) // 2
                    continue
                best_ids, best = all_ids[top], cosines[top]
                done, step = done + len(some), 2 * len(some)
            found += zip([int(own)] * len(best), best_ids.tolist(), best.tolist())
    return found


def search(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by cosine for each row of ``queries``.

    Returns ``query``, ``rank`` from 1, ``id`` and ``score``, the cosine in
    double precision. Rows with the query's own id don't count. Null and zero
    vectors and those with null or infinite components take no part; vectors
    meet only those of their own length. Rows that share an id count once, with the
    larger cosine. Blocks of vectors are searched by
    blocks of queries, so no task holds more than one of each; copies spread over
    blocks. The best of each block are merged.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
            F.size(vector_col).alias("d"))

    index, asked = clean(vectors), clean(queries)
    blocks, groups = max(1, -(-index.count() // BLOCK)), max(1, -(-asked.count() // QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("id", "d"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("b", spread(blocks)).withColumn("q", every(groups))
    right = asked.withColumn("q", spread(groups)).withColumn("b", every(blocks))

    def compare(block: pa.Table, group: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and group.num_rows:
            sides = []
            for side in (block, group):
                flat = side["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                sides += [side["id"].to_numpy(), flat.reshape(side.num_rows, -1)]
            rows = nearest(*sides, k)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([],) * 3, RESULT.types)], schema=RESULT)

    found = left.groupBy("d", "b", "q").cogroup(right.groupBy("d", "b", "q")).applyInArrow(
        compare, "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
