"""Runs: stretches of a text in which a sequence of words repeats over and over.

A run with period ``q`` is a maximal stretch in which words ``q`` apart are equal.
Periods are taken by octaves. In each octave, tiles lie around evenly spaced words,
so densely that every run has one inside. Z-functions from such a word, forwards and
backwards, tell for all periods at once how far words ``q`` apart stay equal within
the tile. These fragments meet by text and period and are joined to whole runs.
Periods of a few words need no tiles: the text is compared with itself, moved by each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.storage import carried, value_of, written

LEAST_WORDS = 12
#: Periods below this are found without tiles.
SHORT = 32
#: Words in the tiles of one text that are solved where the text lies. More are dealt out.
WORDS_AT_ONCE = 1 << 20

FRAGMENT = pa.struct({"period": pa.int64(), "start": pa.int64(), "end": pa.int64()})


def least_equal(period: int | np.ndarray) -> int | np.ndarray:
    """How many words of a run at least equal the one a period later."""
    return np.maximum(period, LEAST_WORDS - period)


def octave_shape(octave: int) -> tuple[int, int, int, int]:
    """Smallest and end of the periods of an octave, the distance of its tiles'
    middles, and how far a tile reaches to both sides."""
    low = SHORT << octave
    return low, 2 * low, low // 2, 3 * low // 2


def short_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Fragments, as of :func:`solve_tile`, for all runs with periods below ``SHORT``."""
    found = []
    for q in range(1, min(SHORT, len(words))):
        change = np.flatnonzero(np.diff(words[q:] == words[:-q], prepend=False, append=False))
        starts, ends = change[::2], change[1::2]
        for i in np.flatnonzero(ends - starts >= least_equal(q)).tolist():
            root = words[starts[i]:starts[i] + q]
            if not any(q % p == 0 and (root[p:] == root[:-p]).all() for p in range(1, q // 2 + 1)):
                found.append((q, int(starts[i]), int(ends[i])))
    return found


def z_function(s: list[int]) -> list[int]:
    """For each position, how long the sequence from there equals its beginning."""
    n = len(s)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(octave: int, at: int, first: int, words: np.ndarray) -> list[tuple[int, int, int]]:
    """Fragments ``period``, ``start``, ``end`` around the word ``at``: from ``start``
    on, up to ``end``, words equal those a period later. ``words`` holds the hashes of the
    words from ``first`` on. Periods that are multiples of a smaller one are left
    out, and so are fragments that end within the tile and are too short for a run."""
    low, high, _, reach = octave_shape(octave)
    middle = at - first
    after = words[middle:middle + high + reach].tolist()
    forth = np.array(z_function(after))
    periods = np.arange(low, min(high, len(after)))
    periods = periods[forth[periods] > 0]
    # the smallest period of the words up to each period; a divisor makes it no new one
    covered = np.maximum.accumulate(np.arange(1, len(after)) + forth[1:])
    smallest = np.searchsorted(covered, periods) + 1
    periods = periods[(smallest >= periods) | (periods % smallest != 0)]
    if not len(periods):
        return []
    before = words[max(0, middle - reach):middle][::-1].tolist()
    upto = words[max(0, middle - reach):middle + periods[-1]][::-1].tolist()
    equal = z_function(before + [-1] + upto)  # no hash is -1
    found = []
    for q in periods.tolist():
        ahead = min(int(forth[q]), reach)
        back = equal[len(before) + 1 + int(periods[-1]) - q] if before else 0
        if ahead == reach or back == reach or ahead + back >= least_equal(q):
            found.append((q, at - back, at + ahead))
    return found


def _repeats(hashes: np.ndarray) -> int:
    """The least distance of two equal ones; zero if all differ."""
    order = np.argsort(hashes, kind="stable")
    apart = np.diff(order)[hashes[order[1:]] == hashes[order[:-1]]]
    return int(apart.min()) if len(apart) else 0


def candidates(words: np.ndarray) -> tuple[bool, list[tuple[int, int]]]:
    """Whether a text may have runs with short periods, and octave and middle of
    every tile that may hold a part of another run: the words from its middle on,
    half the smallest period or more, return a period later."""
    middles: list[tuple[int, int]] = []
    mixed, length = words.view(np.uint64), 1

    def doubled(h: np.ndarray, n: int) -> np.ndarray:
        h = h[:-n] * np.uint64(0x9E3779B97F4A7C15) + h[n:]
        return h ^ (h >> np.uint64(29))

    while length < 4 and len(mixed) > length:
        mixed, length = doubled(mixed, length), 2 * length
    nearest = _repeats(mixed)
    if len(words) < LEAST_WORDS or not nearest:
        return False, middles
    octave = 0
    while 2 * octave_shape(octave)[0] <= len(words):
        low, high, step, _ = octave_shape(octave)
        while 2 * length <= step:
            mixed, length = doubled(mixed, length), 2 * length
        if not _repeats(mixed):
            break
        at = np.arange(0, len(mixed) - low, step)
        if len(at):
            padded = np.concatenate([mixed, np.zeros(high, np.uint64)])
            later = np.lib.stride_tricks.sliding_window_view(padded, high - low)[at + low]
            middles += [(octave, int(a)) for a in at[(later == mixed[at, None]).any(axis=1)]]
        octave += 1
    return nearest < SHORT, middles


def collapsed(words: list[bytes], runs: list[dict]) -> bytes:
    """The words without those that repeat a run's first period, joined by spaces."""
    drop = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return b" ".join(w for w, n in zip(words, drop.cumsum().tolist()) if not n)


def tile_rows(middles: list[tuple[int, int]], most: int) -> Iterator[tuple[int, list[int], int, int]]:
    """Neighbouring tiles of an octave taken together while they span ``most`` words
    or few tiles: octave, middles, and the first and end word they need."""
    taken: list[int] = []
    for i, (octave, at) in enumerate(middles):
        taken.append(at)
        _, high, _, reach = octave_shape(octave)
        first, end = max(0, taken[0] - reach), at + high + reach
        if i + 1 == len(middles) or middles[i + 1][0] != octave or middles[i + 1][1] - first > max(most, 4 * high):
            yield octave, taken, first, end
            taken = []


def _tiled(docs: DataFrame, text_col: str, keep: list[str] | None, most: int, digest: bool) -> DataFrame:
    """A row for each text with its ``fragments``; if its tiles span more than
    ``most`` words, these follow as rows without ``doc``, to be solved elsewhere.
    A text that has neither is finished and has no ``key``; others are kept."""
    kinds = {"key": pa.binary(), "text": pa.binary(), "collapsed": pa.binary(), "fragments": pa.list_(FRAGMENT),
             "octave": pa.int64(), "middles": pa.list_(pa.int64()), "first": pa.int64(), "words": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in value_of(batch, text_col).cast(pa.binary()):
                text = text.as_py() or b""
                words = text.split()
                numbers = np.fromiter(map(hash, words), np.int64, len(words))
                short, middles = candidates(numbers)
                tiles = list(tile_rows(middles, most))
                found = short_runs(numbers) if short else []
                near = sum(end - first for *_, first, end in tiles) <= most
                if near:
                    found += [f for octave, taken, first, end in tiles for at in taken
                              for f in solve_tile(octave, at, first, numbers[first:end])]
                key = hashlib.md5(text).digest() if found or not near else None
                if not near:
                    for octave, taken, first, end in tiles:
                        tile = {"key": key, "octave": octave, "middles": taken, "first": first,
                                "words": numbers[first:end].tobytes()}
                        yield pa.RecordBatch.from_arrays(
                            [pa.nulls(1, batch["doc"].type), *(pa.array([tile.get(c)], k) for c, k in kinds.items())],
                            ["doc", *kinds])
                row = {"key": key, "text": text if key else None,
                       "fragments": [dict(zip(("period", "start", "end"), f)) for f in found]}
                if not key:
                    plain = b" ".join(words)
                    row["collapsed"] = hashlib.sha256(plain).hexdigest().encode() if digest else plain
                rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *(pa.array([r.get(c) for r in rows], k) for c, k in kinds.items())], ["doc", *kinds])

    rows = carried(docs, text_col, keep)
    return rows.mapInArrow(
        run, f"doc {rows.schema['doc'].dataType.simpleString()}, key binary, text binary, collapsed binary, "
             "fragments array<struct<period: long, start: long, end: long>>, "
             "octave long, middles array<long>, first long, words binary")


def _solved(tiles: DataFrame) -> DataFrame:
    """``key``, ``period``, ``start`` and ``end`` of the fragments in ``tiles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *f) for key, octave, middles, first, words in zip(*(c.to_pylist() for c in batch.columns))
                     for at in middles for f in solve_tile(octave, at, first, np.frombuffer(words, np.int64))]
            kinds = (("key", pa.binary()), ("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, (_, kind) in enumerate(kinds)],
                                             [name for name, _ in kinds])

    return tiles.mapInArrow(run, "key binary, period long, start long, end long")


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs as ``key``, ``start``, ``length`` and ``period`` from fragments
    that overlap or touch. Equal fragments, as copies of a text have them, count once."""
    once = fragments.groupBy("key", "period", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy("key", "period").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = once.withColumn("_new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    joined = pieces.withColumn("_run", F.sum("_new").over(order)).groupBy("key", "period", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    equal = F.col("end") - F.col("start")
    return joined.where(equal >= F.greatest("period", LEAST_WORDS - F.col("period"))).select(
        "key", "start", (equal + F.col("period")).alias("length"), "period")


def find_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
              words_at_once: int = WORDS_AT_ONCE, digest: bool = False) -> DataFrame:
    """Every run of each text: the columns ``keep`` (by default all) as ``doc``;
    ``runs`` by start and period, with ``start`` (a word's number from 0), ``length``
    and smallest ``period`` in words; and ``collapsed``, the text with each run cut to
    its first period and words joined by single spaces, or its SHA-256 in hexadecimal
    digits with ``digest``.

    A run has twelve words or more and at least two periods. Null, empty and short
    texts have none. Repeated rows keep a row each. Texts without any repetition stay
    in their task; others are written once with their fragments.
    """
    rows = written(_tiled(docs, text_col, keep, words_at_once, digest), "repeating_texts")
    near = rows.select("key", F.explode("fragments").alias("f")).select("key", "f.*")
    far = rows.where("doc is null").select("key", "octave", "middles", "first", "words").repartition(
        "key", "octave", "first")
    runs = stitched(near.unionByName(_solved(far))).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [collapsed(text.as_py().split(), found.as_py() or [])
                     for text, found in zip(batch["text"], batch["runs"])]
            if digest:
                texts = [hashlib.sha256(t).hexdigest().encode() for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["runs"], pa.array(texts, pa.binary())],
                                             ["doc", "runs", "collapsed"])

    kind = "array<struct<start: long, length: long, period: long>>"
    some = rows.where("doc is not null and key is not null").join(runs, "key", "left").select("doc", "text", "runs").mapInArrow(
        finish, f"doc {rows.schema['doc'].dataType.simpleString()}, runs {kind}, collapsed binary")
    none = rows.where("key is null").select("doc", F.lit(None).cast(kind).alias("runs"), "collapsed")
    return none.unionByName(some).select("doc", F.coalesce("runs", F.array().cast(kind)).alias("runs"),
                                         F.col("collapsed").cast("string").alias("collapsed"))
