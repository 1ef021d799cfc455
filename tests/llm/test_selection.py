"""Choosing documents: mixing, near-duplicates, perplexity, rules. Texts are made
up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopfloor.llm import boosted_rules, mixing, ngram_quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, sources=None, langs=None):
    n = len(texts)
    return spark.createDataFrame(
        [(i, t, (langs or ["en"] * n)[i], (sources or ["a"] * n)[i], 0) for i, t in enumerate(texts)], DOCS)


def _words(rng, n, letters="etaoinshr"):
    return [("".join(rng.choices(letters, k=rng.randint(2, 7)))) for _ in range(n)]


def _slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace(
        "\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "ONE", "Éa Éb", "éa éb", "a b\tc\nd", "a b c d e " * 9000]
    for _ in range(25):
        words = _words(rng, 150)
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 5)):  # chains of small edits
            words = words.copy()
            words[rng.randrange(150)] = "x"
            texts.append(" ".join(words))
    prints = [_slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.id: (r.simhash % (1 << 64), r.component) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = {r.doc_id for r in simhash.keep_first(_docs(spark, texts)).collect()}
    assert kept == set(group)
    assert 10 < len(kept) < len(texts) - 10


def test_repeated_rows_and_null_ids_count_as_rows(spark):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, 60)) for _ in range(12)]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts[:6])] * 3  # whole rows, three times
    rows += [(None, t, "en", "a", 0) for t in texts[6:]] + [(None, texts[6], "en", "a", 0), (None, texts[0], "en", "a", 0)]
    rows += [(1, texts[11], "en", "a", 0)]  # another text under an id in use
    docs = spark.createDataFrame(rows, DOCS)
    assert simhash.near_duplicates(docs).count() == len(rows)
    kept = simhash.keep_first(docs)
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got == Counter([*enumerate(texts[:6]), *((None, t) for t in texts[6:11]), (1, texts[11])])
    # one source is taken once as a whole, repeated rows too
    assert Counter(r.text for r in mixing.mixed_documents(kept).collect()) == Counter(texts)
    assert Counter(r.text for r in mixing.mixed_documents(docs).collect()) == Counter(r[1] for r in rows)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_close_fingerprints_share_a_signature(spark, distance):
    rng = random.Random(distance)
    rows = []
    for i in range(40):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), max(1, distance)))
        rows += [(2 * i, a - (a >> 63 << 64)), (2 * i + 1, b - (b >> 63 << 64))]
    found = simhash.similar_fingerprints(spark.createDataFrame(rows, "node long, simhash long"), distance)
    pairs = {tuple(sorted(r)) for r in found.collect()}
    assert pairs == ({(2 * i, 2 * i + 1) for i in range(40)} if distance else set())


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    assert simhash.near_duplicates(none).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert ngram_quality.classify(none, none).isEmpty()
    trees = boosted_rules.fit(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert boosted_rules.judge(none, trees).isEmpty()


def test_targets_share_the_excess(spark):
    sizes = {"b": 10, "a": 500, None: 0, "é": 40, "z": 1000, "Z": 5}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    order = sorted(filter(None, sizes), key=str.encode) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        above = {s for s in sizes if s not in full and level * weight[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    want = {s: 3 * sizes[s] if s in full else level * weight[s] for s in sizes}
    assert got == pytest.approx(want)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    texts = [" ".join(_words(rng, rng.randint(0, 30))) for _ in range(900)] + [None]
    docs = _docs(spark, texts, [("big" if i % 3 else f"s{i % 4}") for i in range(900)] + [None])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.id for r in rows) == list(range(901))
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.id] or "").split()) and r.taken == r.size * r.copies and r.copies <= 3
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 15 for s in target)
    again = {(r.id, r.taken) for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.id, r.taken) for r in rows}
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert mixed == Counter({r.id: r.copies for r in rows if r.copies})


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text"),
        F.when(F.col("id") < 2000, "s").otherwise("t").alias("source"), (F.col("id") % 2).alias("good"))
    quality = F.when(F.col("good") == 1, 4.0).otherwise(1.0)
    rows = mixing.mix_sources(docs, quality=quality).where("source = 's'").collect()
    share = defaultdict(list)
    for r in rows:
        share[r.id % 2].append(r.copies)
    assert np.mean(share[1]) > 1.2 * np.mean(share[0])


def test_perplexity_tells_noise_from_text(spark):
    rng = random.Random(4)
    good = [" ".join(_words(rng, 60)) for _ in range(300)]
    bad = ["".join(c + "#%" for c in t) for t in good[:40]] + [t.upper() for t in good[:40]]
    table = _docs(spark, good + bad + [None, ""], langs=["en"] * 379 + [None, "en", None])
    trusted = _docs(spark, good[:200])
    rows = ngram_quality.classify(table, trusted).select("doc.doc_id", "kept", "perplexity").collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 382 and len(kept & set(range(300))) >= 295 and not kept & set(range(300, 382))


def test_rare_languages_keep_their_clean_texts(spark):
    rng = random.Random(9)
    common = [" ".join(_words(rng, 60)) for _ in range(400)]
    rare = [" ".join(_words(rng, 60, "etaoinshrdlucmfwypvbg")) for _ in range(120)]
    langs = ["en"] * 400 + ["xx"] * 120
    docs = _docs(spark, common + rare, langs=langs)
    for n in (1, 2, 3, 5):  # trusted texts of the rare language
        rows = ngram_quality.classify(docs, docs.where(f"doc_id < {400 + n}")).where("doc.lang = 'xx'").collect()
        assert sum(r.kept for r in rows) >= 114


def test_threshold_is_the_quantile(spark):
    rng = random.Random(10)
    texts = [" ".join(_words(rng, 40)) for _ in range(3000)]
    docs = _docs(spark, texts)
    rows = ngram_quality.classify(docs.where("doc_id >= 1500"), docs.where("doc_id < 1500"), quantile=0.9).collect()
    assert 0.05 < sum(not r.kept for r in rows) / len(rows) < 0.16


def _slow_character_model(texts):
    """P(character | three before it), with counts in dictionaries."""
    counts = [Counter(("\n\n\n" + t)[i:i + 4] for t in texts for i in range(len(t)))]
    for _ in range(3):
        counts.append(Counter(gram[1:] for gram in counts[-1]))
    cuts = []
    for table in counts:
        n = [max(1, sum(c == i for c in table.values())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts.append([min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.01), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.85))])

    def chance(gram):
        if not gram:
            return 1 / (len(counts[3]) + 1)
        table, cut = counts[4 - len(gram)], cuts[4 - len(gram)]
        after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = table[gram]
        rest = sum(cut[min(c, 3) - 1] for c in after)
        return (n - (cut[min(n, 3) - 1] if n else 0) + rest * chance(gram[1:])) / sum(after)

    return chance


def test_character_model_equals_slow_version(spark):
    texts = ["abcabcabd", "bca", "привет, мир", "今天天气很好 😀", "aaaa"]
    model, slow = ngram_quality.fit(_docs(spark, [*texts, None, ""])), _slow_character_model(texts)
    chars = sorted({c for t in texts for c in t})
    for context in ("abc", "\n\n\n", "\n\na", "xyz", "xab", "天天气", "ри?"):
        grams = [context + c for c in [*chars, "Z"]]
        got = np.exp([model.score(ngram_quality.ngram_codes(ngram_quality.symbols(g)))[0] for g in grams])
        assert np.allclose(got, [slow(g) for g in grams], rtol=1e-4)
        assert got.sum() == pytest.approx(1, abs=1e-4)
    scored = ngram_quality.log_likelihood(_docs(spark, ["abd", "", None, "好Z"]), model).orderBy("doc.doc_id").collect()
    want = [sum(np.log(slow(("\n\n\n" + t)[i:i + 4])) for i in range(len(t))) for t in ("abd", "", "", "好Z")]
    assert [r.log_p for r in scored] == pytest.approx(want, rel=1e-4)


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрст", "的一是不了人我在有他这中大来上国"])
def test_all_scripts_are_judged(spark, letters):
    rng = random.Random(12)
    order = {c: rng.sample(letters, 4) for c in letters}

    def text():
        chars = [rng.choice(letters)]
        while len(chars) < 300:
            chars.append(rng.choice(order[chars[-1]]))
        return "".join(chars)

    good = [text() for _ in range(200)]
    noise = ["".join(rng.sample(t, len(t))) for t in good[:40]]  # the same characters, out of order
    english = [" ".join(_words(rng, 60)) for _ in range(200)]
    docs = _docs(spark, good + english + noise, langs=["xx"] * 200 + ["en"] * 200 + ["xx"] * 40)
    kept = {r.doc.doc_id for r in ngram_quality.classify(docs, docs.where("doc_id % 2 = 0 and doc_id < 400")).where("kept").collect()}
    assert len(kept & set(range(400))) >= 390 and not kept & set(range(400, 440))


def test_columns_with_names_used_inside(spark):
    rng = random.Random(13)
    docs = _docs(spark, [" ".join(_words(rng, 80)) for _ in range(60)] + [None, ""])
    for name in ("copies", "quality", "_row", "_ROW_", "_copy", "_lang", "doc", "n", "row", "size", "key", "score", "kept", "n_words"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    docs = docs.union(docs.limit(3))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = [ngram_quality.classify(docs, docs).where("kept").select("doc.*"),
            boosted_rules.judge(docs, boosted_rules.fit(docs, labels)).select("doc.*"),
            simhash.keep_first(docs), mixing.mixed_documents(docs)]
    for table in kept:
        assert table.columns == docs.columns
        row = table.first()
        assert row["_row"] == "own _row" and row["copies"] == "own copies" and row["_lang"] == "own _lang"


def _slow_counts(text):
    words = (text or "").split()
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")),
            len(lines) - len(set(lines)), len(inside))


def test_document_counts_equal_brute_force():
    rng = random.Random(5)
    texts = [None, "", "\n \n", "é é é é", "a b a b a b c", "a\n\na\n a\nb | b"]
    texts += [" ".join(rng.choices(["a", "bé", "c\n", "#d"], k=k)) for k in range(1, 60)]
    for text in texts:
        assert boosted_rules.text_counts(text and text.encode())[:5] == _slow_counts(text)


def test_trees_learn_and_only_fall(spark):
    rng = random.Random(6)
    good = [" ".join(_words(rng, 80)) for _ in range(300)]
    texts = good + [t.replace(" ", "## ") for t in good]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 600, 2)], "doc_id long, quality int")
    trees = boosted_rules.fit(_docs(spark, texts), labels)
    rows = boosted_rules.judge(_docs(spark, [*texts, None, "short"]), trees).select("doc.doc_id", "kept").collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 602 and len(kept ^ set(range(300))) <= 6  # half of them never seen
    x = np.random.default_rng(0).random((500, len(boosted_rules.FEATURES))) * [300, 9, 1, 1, 1, 1]
    for i, falling in enumerate(boosted_rules.FEATURES.values()):
        more = x.copy()
        more[:, i] += 0.3
        assert not falling or (trees.scores(more) <= trees.scores(x) + 1e-9).all()


def test_perplexity_model_learns_from_every_text_not_held_out(spark, monkeypatch):
    """However many trusted texts there are. The texts are made up."""
    fit, sizes = ngram_quality.fit, []

    def counted(trusted):
        sizes.append(trusted.count())
        return fit(trusted)

    monkeypatch.setattr(ngram_quality, "fit", counted)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    ngram_quality.classify(docs.limit(5), docs, good=docs.select("doc_id"))
    ngram_quality.classify(docs.limit(5), docs)
    assert all(23_500 < n < 24_500 for n in sizes) and len(sizes) == 2
