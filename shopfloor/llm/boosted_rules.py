"""Quality rules: gradient-boosted trees over document statistics.

Statistics of each text go through fixed base rules and through boosted trees
fitted on labelled documents. The trees are complete and lie flat in numpy
arrays, so a batch of documents is scored level by level. On chosen statistics
the score can only fall: more symbols or more repetition never helps a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import carried, value_of

SPACES, MARKS = b" \t\n\v\f\r", b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: What the trees see, and whether more of it may only lower the score.
FEATURES = {"words": False, "word_length": False, "symbol_share": True, "capital_share": True,
            "dup_line_share": True, "repeat_share": True}
#: Most labelled documents that the trees are fitted on, chosen by a hash of their id.
MAX_LABELLED = 20_000
TREES, DEPTH, BINS, RATE, LEAST_ROWS, RIDGE = 40, 3, 64, 0.3, 10, 1.0


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or
    more, the first time included."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = word[:-2] * len(ids) + word[1:-1]
    if len(ids) > 2_000_000:  # else three ids fit 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    _, which, times = np.unique(pair * len(ids) + word[2:], return_inverse=True, return_counts=True)
    twice = times[which] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i:len(twice) + i] |= twice
    return int(inside.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one UTF-8 text; zeros for ``None``."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    without = lambda what: len(text) - len(text.translate(None, what))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.decode("utf-8", "replace")) - without(SPACES), without(MARKS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), without(CAPITALS))


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics for the trees, a row for each document."""
    words, chars, symbols, dups, repeats, lines, capitals = np.maximum(counts, 0).astype(float).T
    some = lambda x: np.maximum(x, 1)
    return np.stack([words, chars / some(words), symbols / some(chars), capitals / some(chars),
                     dups / some(lines), repeats / some(words)], axis=1)


@dataclass(frozen=True)
class Trees:
    """Complete trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on the log loss, splitting at quantiles of each feature.

    A split on a falling feature needs a right side that is no better, and the
    middle of both sides bounds all leaves below it, so whole trees fall too.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    above = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    margin, falling = np.full(len(x), start), list(FEATURES.values())
    for tree in range(TREES if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = good - p, p * (1 - p)
        node, bounds = np.zeros(len(x), np.int64), {0: (-np.inf, np.inf)}
        for at in range(inner):
            rows, (low, high) = np.flatnonzero(node == at), bounds[at]
            best, cut = 1e-6, None
            value = lambda g, h: np.clip(g / (h + RIDGE), low, high)
            gain = lambda g, h: g * value(g, h) - (h + RIDGE) * value(g, h) ** 2 / 2
            g, h = slope[rows].sum(), bend[rows].sum()
            for f, e in enumerate(edges):
                if not len(e) or len(rows) < 2 * LEAST_ROWS:
                    continue
                sums = lambda w: np.bincount(binned[f][rows], w, len(e) + 1).cumsum()[:-1]
                gl, hl, nl = sums(slope[rows]), sums(bend[rows]), sums(None)
                better = gain(gl, hl) + gain(g - gl, h - hl) - gain(g, h)
                better[(nl < LEAST_ROWS) | (len(rows) - nl < LEAST_ROWS)] = 0
                if falling[f]:
                    better[value(gl, hl) < value(g - gl, h - hl)] = 0
                if better.max() > best:
                    best, k = better.max(), int(better.argmax())
                    cut = f, k, value(gl[k], hl[k]), value(g - gl[k], h - hl[k])
            left, right = (low, high), (low, high)
            if cut:
                f, k, vl, vr = cut
                feature[tree, at], above[tree, at] = f, edges[f][k]
                if falling[f]:
                    left, right = ((vl + vr) / 2, high), (low, (vl + vr) / 2)
                node[rows] = 2 * at + 1 + (binned[f][rows] > k)
            else:
                node[rows] = 2 * at + 1
            bounds |= {2 * at + 1: left, 2 * at + 2: right}
        for i in range(inner + 1):
            rows = node == inner + i
            leaf[tree, i] = RATE * np.clip(slope[rows].sum() / (bend[rows].sum() + RIDGE), *bounds[inner + i])
        margin += leaf[tree, node - inner]
    return Trees(start, feature, above, leaf)


def document_counts(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                    trees: Trees | None = None) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all), the numbers
    named in ``COUNTS`` and the ``score`` of ``trees`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in value_of(batch, text_col).cast(pa.binary())],
                              np.int64).reshape(-1, len(COUNTS))
            scores = trees.scores(features(counts)) if trees else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *map(pa.array, counts.T.copy()), pa.array(scores)], ["doc", *COUNTS, "score"])

    rows = carried(docs, text_col, keep)
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, {numbers}, score double")


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", most: int = MAX_LABELLED) -> Trees:
    """Fit trees on documents whose ``labels`` say ``quality`` 1 or 0. The bounded
    table of their counts, at most ``most`` rows of numbers, comes to the driver."""
    known = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    counts = document_counts(docs.select("doc_id", text_col).join(F.broadcast(known), "doc_id"), text_col, ["doc_id", "quality"])
    rows = counts.select("doc.doc_id", "doc.quality", *COUNTS).toPandas().sort_values(["doc_id", *COUNTS])
    return fit_trees(features(rows[list(COUNTS)].to_numpy()), rows["quality"].to_numpy(float))


def base_failed() -> Column:
    """Too short, or half of it repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, trees: Trees, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Judge every row of ``docs``: its counts, ``score`` (log-odds of good
    quality), ``base_failed`` and ``kept``, with the columns ``keep`` as ``doc``.

    Null, empty and blank texts count as no words and fail the base rules.
    Trees fitted without labels are neutral and keep what passes these.
    """
    return (document_counts(docs, text_col, keep, trees).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0)))
