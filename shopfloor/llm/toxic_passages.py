"""Toxic documents by their highest-scoring passages.

Words get log-odds of standing in toxic rather than clean labelled documents, with
a Dirichlet prior from how common each word is in the whole corpus. A linear scan
finds every passage whose words sum to a maximal score; all other words cost a
little, so scattered hits don't join. How surprising the best passages are in a
text of that length follows from extreme-value theory, and is turned into a
probability with the share of toxic documents among the labelled ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import carried, value_of

#: Most labelled documents that are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Weight of the prior against all labelled words, and standard errors by which a word must lean to toxic documents.
PRIOR_SHARE, LEAST_Z = 0.025, 2.0
#: What a word without a score costs a passage.
DRIFT = 2.0
#: Passages are reported that a clean text of the same length has less often than this.
SIGNIFICANT = 0.05
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 20

_ASCII_MARKS = bytes(i for i in range(128) if not chr(i).isalnum())
_TO_SPACES = bytes.maketrans(_ASCII_MARKS, b" " * len(_ASCII_MARKS))


def tokens(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text`` with A-Z in lower case, cut at ASCII marks."""
    return text.lower().translate(_TO_SPACES).split() if text else []


@dataclass(frozen=True)
class Lexicon:
    """Scored words, the scale of their sums and the share of toxic documents."""

    scores: dict[bytes, float]
    scale: float
    base_rate: float


def passages(words: list[bytes], scores: dict[bytes, float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """Every maximal-scoring passage as first word, last word and score.

    Each scored word opens a passage, which joins the nearest earlier one that
    begins lower and ends lower, as long as there is one. ``below`` names the
    nearest earlier passage that begins lower, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, below
    total, previous = 0.0, -1
    for at, word in enumerate(words):
        score = scores.get(word)
        if score is None:
            continue
        low = total - drift * (at - previous - 1)
        total, previous, first = low + score, at, at
        below = len(found) - 1
        while True:
            while below >= 0 and found[below][2] >= low:
                below = found[below][4]
            if below < 0 or found[below][3] >= total:
                break
            first, _, low, _, next_below = found[below]
            del found[below:]
            below = next_below
        found.append((first, at, low, total, below))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def surprise(sums: list[float], n_words: int, scale: float) -> float:
    """How many sets of passages at least as high a clean text of ``n_words`` has
    by chance: the least over the best one, two, three... taken together."""
    least, together = math.inf, 0.0
    for r, value in enumerate(sorted(sums, reverse=True), 1):
        together += scale * value - math.log(n_words)
        if r > 1 and together <= r:
            break
        power = (r - 1) * math.log(together) if r > 1 else 0.0
        least = min(least, power - together - math.lgamma(r + 1) - math.lgamma(r) + r * math.log(2))
    return math.exp(min(least, 700.0))


def probability(expected: float, base_rate: float) -> float:
    """Probability of a toxic text, from the largest odds that its p-value allows."""
    p = max(-math.expm1(-expected), 1e-300)
    odds = base_rate / (1 - base_rate) * (1 if p >= 1 / math.e else -1 / (math.e * p * math.log(p)))
    return odds / (1 + odds)


def _document_counts(docs: DataFrame, text_col: str, group: Column, only: frozenset[bytes] | None) -> DataFrame:
    """In how many documents of each ``group`` (0 or 1) every word of ``only`` (by
    default every word) stands: ``word``, ``group``, ``docs``. The null word has
    the number of distinct words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = [pa.array([key[i] for key in counts], kind) for i, kind in ((0, pa.binary()), (1, pa.int32()))]
            return pa.RecordBatch.from_arrays([*rows, pa.array(counts.values(), pa.int64())], ["word", "group", "docs"])

        for batch in batches:
            for text, of in zip(batch["text"], batch["group"].to_pylist()):
                words = set(tokens(text.as_py()))
                counts[None, of] += len(words)
                counts.update((word, of) for word in (words if only is None else words & only))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    rows = docs.select(F.col(text_col).cast("binary").alias("text"), group.cast("int").alias("group"))
    return (rows.mapInArrow(run, "word binary, group int, docs long")
            .groupBy("word", "group").agg(F.sum("docs").alias("docs")))


def _scale(chances: list[tuple[float, float]], drift: float) -> float:
    """The positive ``x`` for which ``exp(x * score)`` of a clean word is 1 on average."""
    rest = 1 - sum(p for p, _ in chances)
    excess = lambda x: sum(p * math.exp(x * s) for p, s in chances) + rest * math.exp(-x * drift) - 1
    low, high = 1e-3, 1.0
    while chances and excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
        text_col: str = "text", most: int = MAX_LABELLED) -> Lexicon:
    """Learn word scores from documents whose ``labels`` say ``toxic`` 1 or 0 and
    meet the condition ``learn`` on ``id_col``.

    At most ``most`` labelled documents are used, which bounds the words that come
    to the driver: those of two or more toxic documents. Their prior is counted over
    all ``docs``. A word counts once in a document, however often it is repeated.
    Without labels no word has a score and the share of toxic documents is a tenth.
    """
    known = labels.where("toxic in (0, 1)").where(F.lit(True) if learn is None else learn)
    known = (known.groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("_toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(most))
    of_class = {r["_toxic"]: r["n"] for r in known.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}
    base_rate = (of_class.get(1, 0) + 1) / (sum(of_class.values()) + 10)
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "_id")
    counts = _document_counts(labelled, "text", F.col("_toxic"), None)
    by_word = counts.groupBy("word").agg(*(
        F.coalesce(F.sum(F.when(F.col("group") == c, F.col("docs"))), F.lit(0)).alias(name)
        for c, name in ((0, "clean"), (1, "toxic")))).where("toxic >= 2 or word is null")
    found = {None if r.word is None else bytes(r.word): (r.clean, r.toxic) for r in by_word.collect()}
    all_clean, all_toxic = found.pop(None, (0, 0))
    candidates = frozenset(w for w, (clean, toxic) in found.items() if toxic * all_clean > clean * all_toxic)
    if not candidates:
        return Lexicon({}, 1.0, base_rate)
    corpus = {None if r.word is None else bytes(r.word): r.docs
              for r in _document_counts(docs, text_col, F.lit(0), candidates).collect()}
    scores, chances = {}, []
    prior_words = PRIOR_SHARE * (all_clean + all_toxic)
    for word in sorted(candidates):
        clean, toxic = found[word]
        prior = prior_words * corpus[word] / corpus[None]
        odds = lambda n, total: math.log((n + prior) / (total + prior_words - n - prior))
        score = odds(toxic, all_toxic) - odds(clean, all_clean)
        if score > LEAST_Z * math.sqrt(1 / (toxic + prior) + 1 / (clean + prior)) and score > DRIFT:
            scores[word] = score
            chances.append(((clean + prior) / (all_clean + prior_words), score))
    return Lexicon(scores, _scale(chances, DRIFT), base_rate)


def score_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score the whole text of every row of ``docs``: the columns ``keep`` (by
    default all) as ``doc``, ``score`` (probability of a toxic text) and
    ``passages``, every significant one as ``first`` and ``last`` word and
    ``expected``, how many such passages a clean text of that length has.

    Null, empty and wordless texts have no passage and the share of toxic documents
    as score. Repeated rows keep a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in value_of(batch, text_col).cast(pa.binary()):
                words = tokens(text.as_py())
                found = passages(words, lexicon.scores)
                chance = [len(words) * math.exp(-lexicon.scale * value) for _, _, value in found]
                spans.append([{"first": a, "last": b, "expected": e}
                              for (a, b, _), e in zip(found, chance) if e < SIGNIFICANT])
                expected = surprise([value for *_, value in found], len(words), lexicon.scale) if found else math.inf
                scores.append(probability(expected, lexicon.base_rate))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(scores, pa.float64()), pa.array(spans, span)],
                                             ["doc", "score", "passages"])

    span = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "expected": pa.float64()}))
    rows = carried(docs, text_col, keep)
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double, "
                                "passages array<struct<first: long, last: long, expected: double>>")
