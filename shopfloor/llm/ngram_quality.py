"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters of all
scripts, fitted on documents known to be good. Its n-grams are counted, discounted
and joined with their contexts and shorter forms as tables; tasks that score texts
look up the n-grams seen in fitting. Text whose perplexity lies above what nearly all
trusted text of its language reaches is rejected: markup residue, symbol noise,
shouting, lists of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.llm.storage import carried, value_of

#: Characters in the longest n-grams. Each takes 16 bits of their 64-bit codes.
ORDER = 4
#: Share of the trusted documents that the model is fitted on, chosen by a hash of their id or text.
FITTED = 0.8
#: Trusted texts kept from the model that tell what is usual in a language.
FEW = 20
#: Characters at the average surprise that every text is taken to have besides its own.
PRIOR_CHARS = 100
#: Characters scored at once.
BLOCK = 1 << 20


@dataclass(frozen=True)
class CharModel:
    """For n-grams of each length from 1: their sorted codes, the natural log of
    P(last character | those before), and the log of the share that the n-gram, as
    a context, leaves to shorter ones. ``unseen`` is the log probability of a
    character that no trusted text has, before any context."""

    codes: list[np.ndarray]
    log_p: list[np.ndarray]
    log_rest: list[np.ndarray]
    unseen: float

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each n-gram of ``ORDER``."""
        distinct, which = np.unique(codes, return_inverse=True)
        found, left = np.zeros(len(distinct)), np.arange(len(distinct))
        for k in range(ORDER, 0, -1):
            part = distinct[left] & np.uint64((1 << 16 * k) - 1)
            at, seen = _places(self.codes[k - 1], part)
            seen[seen] = ~np.isnan(self.log_p[k - 1][at[seen]])
            found[left[seen]] += self.log_p[k - 1][at[seen]]
            left, part = left[~seen], part[~seen]
            if k > 1:
                at, known = _places(self.codes[k - 2], part >> np.uint64(16))
                found[left[known]] += self.log_rest[k - 2][at[known]]
        found[left] += self.unseen
        return found[which]


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in ``ordered``, and whether they do."""
    at = np.searchsorted(ordered, wanted)
    at[at == len(ordered)] = 0
    return at, ordered[at] == wanted if len(ordered) else np.zeros(len(wanted), bool)


def symbols(text: str) -> np.ndarray:
    """Characters as 16-bit numbers. Those beyond 16 bits share the 6,400 numbers
    of the private use area; one digit is as likely as another."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where((points >= ord("0")) & (points <= ord("9")), ord("0"), points)
    return np.where(points < 0x10000, points, 0xE000 + points % 6400).astype(np.uint64)


def ngram_codes(chars: np.ndarray) -> np.ndarray:
    """Codes of the n-grams of ``ORDER`` in a row of symbols."""
    n = max(0, len(chars) - ORDER + 1)
    return reduce(lambda codes, i: codes << np.uint64(16) | chars[i:i + n], range(ORDER), np.zeros(n, np.uint64))


#: Stands before every text, so that its first characters have a context.
START = "\n" * (ORDER - 1)


def fit(trusted: DataFrame, text_col: str = "text") -> CharModel:
    """Fit the model on ``trusted`` texts.

    The highest order uses counts, lower ones the number of different characters
    seen before; each order's three discounts come from its counts of one to four.
    Only different n-grams reach the driver; they grow far less than the texts.
    Without trusted text all characters are equally likely.
    """

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [START + t for t in batch["text"].to_pylist()]
            codes, counts = np.unique(np.concatenate([ngram_codes(symbols(t)) for t in texts] or [np.empty(0, np.uint64)]),
                                      return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])

    counts = [checkpointed(trusted.where(F.col(text_col) != "").select(F.col(text_col).alias("text"))
                           .mapInArrow(ngrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))]
    for k in range(ORDER - 1, 0, -1):
        counts.insert(0, checkpointed(counts[0].groupBy(_last(k).alias("code")).agg(F.count("*").alias("n"))))
    spread = -float(np.log(counts[0].count() + 1))  # one more for all characters not seen
    known, unseen, rests = None, spread, []
    tables = []
    for k, table in enumerate(counts, 1):
        cut = _discount(table)
        parts = table.select("code", "n", cut.alias("cut"), F.shiftrightunsigned("code", 16).alias("context"), _last(k - 1).alias("shorter"))
        contexts = checkpointed(parts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("rest")))
        shorter = F.exp(F.lit(spread)) if known is None else F.exp("shorter_log_p")
        parts = parts.join(contexts, "context")
        if known is not None:
            parts = parts.join(known.select(F.col("code").alias("shorter"), F.col("log_p").alias("shorter_log_p")), "shorter")
        known = checkpointed(parts.select("code", F.log(
            (F.col("n") - F.col("cut") + F.col("rest") * shorter) / F.col("total")).alias("log_p")))
        rests.append(contexts.select(F.col("context").alias("code"), F.log(F.col("rest") / F.col("total")).alias("log_rest")))
        tables.append(known)
    if first := rests[0].first():
        unseen += first.log_rest
    codes, log_p, log_rest = [], [], []
    for k, table in enumerate(tables, 1):
        rows = (table.join(rests[k], "code", "full") if k < ORDER else table.withColumn("log_rest", F.lit(0.0))).toPandas()
        order = np.argsort(ids := rows["code"].to_numpy(np.int64).view(np.uint64))
        codes.append(ids[order])
        log_p.append(rows["log_p"].to_numpy(np.float32)[order])
        log_rest.append(rows["log_rest"].fillna(0).to_numpy(np.float32)[order])
    return CharModel(codes, log_p, log_rest, unseen)


def _last(k: int) -> Column:
    """The last ``k`` characters of an n-gram longer than that."""
    return F.col("code").bitwiseAND(F.lit((1 << 16 * k) - 1))


def _discount(table: DataFrame) -> Column:
    """What is taken from each count ``n`` of ``table``."""
    times = {r.n: r["count"] for r in table.where("n <= 4").groupBy("n").count().collect()}
    n = [max(1, times.get(i, 0)) for i in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    cuts = np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.01, [0.95, 1.9, 2.85])
    return F.element_at(F.array(*map(F.lit, cuts.tolist())), F.least("n", F.lit(3)).cast("int"))


def log_likelihood(docs: DataFrame, model: CharModel, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all), ``n_chars``
    and ``log_p``, the natural log of the text's probability, for every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: list[str]) -> list[float]:
        chars = symbols("".join(START + t for t in texts))
        logs = np.concatenate([np.zeros(ORDER - 1), *(
            sent.value.score(ngram_codes(chars[at:at + BLOCK + ORDER - 1])) for at in range(0, len(chars) - ORDER + 1, BLOCK))])
        ends = np.cumsum([len(START) + len(t) for t in texts])
        return [float(logs[end - len(t):end].sum()) for end, t in zip(ends, texts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sums, waiting, size = [], [], [], 0
            for text in value_of(batch, text_col):
                waiting.append(text.as_py() or "")
                lengths.append(len(waiting[-1]))
                size += lengths[-1]
                if size >= BLOCK:
                    sums += scores(waiting)
                    waiting, size = [], 0
            sums += scores(waiting) if waiting else []
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(lengths, pa.int64()), pa.array(sums, pa.float64())],
                ["doc", "n_chars", "log_p"])

    rows = carried(docs, text_col, keep)
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, n_chars long, log_p double")


def surprise(mean: Column) -> Column:
    """Natural log of a text's perplexity, drawn to ``mean`` as if it had
    ``PRIOR_CHARS`` more characters: a few odd words don't condemn a short text."""
    return (F.lit(PRIOR_CHARS) * mean - F.col("log_p")) / (F.col("n_chars") + PRIOR_CHARS)


def classify(docs: DataFrame, trusted: DataFrame, text_col: str = "text", lang_col: str = "lang",
             keep: list[str] | None = None, quantile: float = 0.999, good: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``docs`` by a model of the texts of ``trusted``; if a
    table ``good`` of distinct ``doc_id`` is given, of those with these ids.

    Returns ``doc`` (a struct of the columns ``keep``, by default all; the
    language must be among them),
    ``n_chars``, ``perplexity``, ``threshold`` and ``kept``. The model is fitted
    on four in five trusted texts; all others
    set the thresholds. A language's threshold is the quantile ``quantile`` of its
    texts. Where these are too few to have one, it lies as far above what is usual
    in the language as the quantile of all texts does: above their mean, or the
    median of ``docs`` in a language with fewer than ``FEW`` of them, where it also
    allows for how far ``docs`` spread. Rows without a language take the quantile of all. Null and empty texts have perplexity 1
    and are rejected: they hold nothing to keep. Without texts for a threshold,
    everything else is kept.
    """
    key = F.col(text_col if good is None else "doc_id")
    trusted = trusted.where(F.col(text_col) != "").select(
        key.alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    if good:
        good = good.select(F.col("doc_id").alias("key"))
    fitted = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(FITTED * (1 << 30))
    learned, rest = trusted.where(fitted), trusted.where(~fitted)
    if good:  # ids go to the texts, so that no text moves
        learned = learned.join(F.broadcast(good.where(fitted)), "key", "left_semi")
    model = fit(learned.select("text"))
    if good:  # scores meet the ids, so that no text moves
        known = log_likelihood(rest, model, keep=["key", "lang"]).select("doc.*", "n_chars", "log_p").join(
            good, "key", "left_semi")
    else:
        known = log_likelihood(rest, model, keep=["lang"]).select("doc.*", "n_chars", "log_p")
    apart = checkpointed(known.select("lang", "n_chars", "log_p"))
    mean = -F.sum("log_p") / F.sum("n_chars")
    overall = apart.agg(mean.alias("x")).first().x or 0.0
    common = checkpointed(apart.where("lang is not null").groupBy("lang").agg(
        mean.alias("_mean"), F.count("*").alias("_texts")).where(F.col("_texts") >= FEW))
    rare = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text <> ''").join(
        F.broadcast(common.select("lang")), "lang", "left_anti")
    others = checkpointed(log_likelihood(rare, model, keep=["lang"]).select("doc.lang", "n_chars", "log_p"))
    medians = others.groupBy("lang").agg(F.percentile_approx(-F.col("log_p") / F.col("n_chars"), 0.5).alias("_mean"))
    # bad texts lie above the median, so the quartile below it tells how far good ones spread
    normal = NormalDist()
    spread = normal.inv_cdf(quantile) / normal.inv_cdf(0.75)
    by_lang = checkpointed(common.withColumn("_least", F.lit(0.0)).union(
        others.join(F.broadcast(medians), "lang").groupBy("lang", "_mean").agg(
            F.lit(0), spread * (F.first("_mean") - F.percentile_approx(surprise(F.col("_mean")), 0.25)))))
    usual = F.coalesce("_mean", F.lit(overall))
    above = apart.join(F.broadcast(by_lang), "lang", "left").select(
        "lang", (surprise(usual) - usual).alias("_above"), surprise(F.lit(overall)).alias("_surprise"))
    top = lambda x: F.percentile_approx(x, quantile, 100_000)
    enough = F.count("*") * (1 - quantile) >= 1
    # the largest of a few values lies below the quantile that a normal distribution has
    tail = lambda x: F.when(enough, top(x)).otherwise(F.greatest(
        top(x), F.avg(x) + normal.inv_cdf(quantile) * F.stddev(x)))
    every = above.agg(tail("_above").alias("above"), tail("_surprise").alias("limit")).first()
    own = above.groupBy("lang").agg(F.when(enough, top("_above")).alias("_own"))
    limits = by_lang.join(own, "lang", "left").select(
        F.col("lang").alias("_lang"), "_mean",
        (F.col("_mean") + F.coalesce("_own", F.when(F.lit(every.above is not None), F.greatest(F.lit(every.above), "_least")))).alias("_limit"))
    scored = log_likelihood(docs, model, text_col, keep)
    return (scored.join(F.broadcast(limits), F.col(f"doc.`{lang_col}`") == F.col("_lang"), "left")
            .withColumn("perplexity", F.when(F.col("n_chars") > 0, F.exp(-F.col("log_p") / F.col("n_chars"))).otherwise(1.0))
            .withColumn("threshold", F.exp(F.coalesce("_limit", F.lit(every.limit), F.lit(float("inf")))))
            .withColumn("kept", (F.col("n_chars") > 0) & (
                F.exp(surprise(F.coalesce("_mean", F.lit(overall)))) <= F.col("threshold")))
            .select("doc", "n_chars", "perplexity", "threshold", "kept"))
