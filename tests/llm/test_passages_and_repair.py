"""Toxic passages, repeated stretches and repair of conversations against slow
versions. Texts and insults are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import jobs, periodic_runs, toxic_passages, turn_repair

SPACE = "[\x20\x09-\x0D]"


# --- runs -------------------------------------------------------------------

def _slow_runs(words):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(12, 2 * q) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng, n, words):
    text = [str(rng.randrange(words)) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 4 else 0):
        start, period = rng.randrange(n), rng.randint(1, n // 2)
        for i in range(start, min(n, start + period * rng.randint(2, 5))):
            text[i] = text[start + (i - start) % period]
    return text


def test_runs_equal_brute_force(spark):
    rng = random.Random(1)
    lists = [_repetitive(rng, rng.randint(0, 160), rng.choice([1, 2, 3, 8, 50])) for _ in range(300)]
    lists += [["a"] * 4000, [*"abcdefghijkl"] * 200, ["É", "é"] * 6]
    texts = [rng.choice([" ", "\n", " \t "]).join(w) for w in lists] + [None, "", " \n"]
    lists += [[], [], []]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(i, texts[i], 1, 2) for i in range(40)]  # some rows twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long, runs long")
    for most in (1 << 20, 60):  # tiles solved in place, and dealt out
        got = periodic_runs.find_runs(docs, words_at_once=most).collect()
        assert sorted(r.doc.doc_id for r in got) == sorted(r[0] for r in rows)
        for r in got:
            words = lists[r.doc.doc_id]
            want = _slow_runs(words) if len(words) < 1000 else [(0, len(words), 1 if words[0] == words[1] else 12)]
            assert [(x.start, x.length, x.period) for x in r.runs] == want and r.doc.key == 1
            dropped = {i for s, n, q in want for i in range(s + q, s + n)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.find_runs(docs.where("false")).isEmpty()


def test_run_digests(spark):
    text = "x " + "a b c " * 5 + "y " + "d " * 20 + "z"
    row = jobs.run_digests(spark.createDataFrame([(7, text), (8, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(row[0]) == (7, 2, 17, 20, 1, 20000, digest("1,15,3\n17,20,1\n"), digest("x a b c y d z"))
    assert tuple(row[1]) == (8, 0, None, None, None, None, digest(""), digest("a b"))


# --- repair -----------------------------------------------------------------

def _slow_repair(turns):
    """Faults, cheapest edits by a search over all of them, and repaired turns."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(f"{SPACE}+$", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    legal = re.compile("(s?(ua)*)?u?$|s$")
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        state = i, roles[:1] == "s", roles[-1:]
        if state in done:
            continue
        done.add(state)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, list(kept)
        ways = [(5, "I", i, r, (r, "")) for r in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            ways.append((2, "D", i + 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                ways += [(more, "K", i + 1, role, (role, text))] if role else []
                ways += [(1 + more, "R", i + 1, r, (r, text)) for r in ("user", "assistant")]
        for extra, edit, at, role, turn in ways:
            after = roles + (role[0] if role else "")
            if legal.match(after):
                # only the first role and the last one matter
                short = after if len(after) < 4 else after[:1] * (after[0] == "s") + ("ua" if after[-1] == "a" else "uau")
                heapq.heappush(heap, (cost + extra, audit + edit, at, short, kept + ((turn,) if turn else ())))


def _conversations(rng):
    texts = ["Yes.", "No!", "Why?", "so then", "well ", "", " ", "Fine. \n", "É"]
    for conv in range(150):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 9)
        for turn, role in enumerate(roles):
            if rng.random() < 0.9:
                yield conv, turn if rng.random() < 0.95 else None, role if rng.random() < 0.8 else rng.choice(
                    ["system", "user", "assistant", "tool"]), rng.choice(texts) + (str(turn) + "." if rng.random() < 0.6 else "")


def test_repair_equals_brute_force(spark):
    rows = list(_conversations(random.Random(3)))
    rows += [(1000, i, "user", f"{i}") for i in range(20)]  # all cut off: costs never settle
    rows += [(1001, i, ["user", "assistant"][i // 9 % 2], f"{i}.") for i in range(27)]
    by_conv = defaultdict(list)
    for row in rows:
        by_conv[row[0]].append(row)
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, piece int")
    for most in (1 << 16, 7):  # whole conversations, and pieces of seven turns
        found = turn_repair.repair(turns, most)
        repaired = defaultdict(list)
        for r in sorted(found.turns.collect(), key=lambda r: (r.piece, r.place, r.step)):
            if r.edit != "D":
                repaired[r.conv_id].append((r.role, r.text))
        got = {r.conv_id: r for r in found.conversations.collect()}
        assert set(got) == set(by_conv)
        for conv, of in by_conv.items():
            md5 = lambda text: hashlib.md5(text.encode()).digest()
            of = sorted(of, key=lambda r: (r[1] is not None, r[1] or 0, r[2], md5(r[3])))
            faults, cost, audit, want = _slow_repair([r[2:] for r in of])
            r = got[conv]
            assert (r.cost, r.audit) == (cost, audit) and repaired[conv] == want
            assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
            known = [x[1] for x in of if x[1] is not None]
            assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
            pairs = [a[2][0] + b[2][0] for a, b in zip(of, of[1:])]
            assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_digests_of_odd_conversations(spark):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yo."), (1, 2, None, None), (None, None, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in jobs.repair_digests(turns, asked).collect()}
    assert got == {1: (0, 1, 0, 0, 1, 2, "KKD", digest("user:Hi.\nassistant:Yo.")), 2: (0,) * 6 + ("", digest("")),
                   None: (0, 0, 0, 0, 0, 2, "D", digest(""))}
    assert jobs.repair_digests(turns.where("false"), asked).count() == 3


# --- toxic passages ---------------------------------------------------------

def _slow_passages(words, scores, drift):
    """Cut out the best passage, then search both sides; the shortest of equal ones."""
    value = [scores.get(w, -drift) for w in words]

    def search(a, b):
        best = max(((sum(value[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return search(a, i) + [(i, j - 1, best[0])] + search(j, b)

    return search(0, len(words))


def test_passages_equal_brute_force():
    rng = random.Random(5)
    scores = {b"x": 3.0, b"y": 7.0, b"z": 1.25}
    for _ in range(400):
        words = rng.choices([b"a", b"x", b"y", b"z"], [rng.randint(1, 9), 2, 1, 2], k=rng.randint(0, 24))
        got = toxic_passages.passages(words, scores, 1.6875)
        assert got == _slow_passages(words, scores, 1.6875)


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(1, 4)))
    texts = [[word() for _ in range(rng.randint(20, 200))] for _ in range(1200)]
    for text in texts[:300]:
        for _ in range(rng.randint(2, 6)):
            text.insert(rng.randrange(len(text)), rng.choice(["Zonk!", "blarg", "FLEEB,"]))
    rows = [(i, " ".join(t), "x", 0) for i, t in enumerate(texts)]
    rows += [(2000, None, "x", 0), (2001, "", "x", 0), (2002, "e " * 300_000, "x", 0), (2003, "e " * 50 + "zonk blarg fleeb", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, toxic int")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 1200, 2)] * 2, "doc_id long, toxic int")
    lexicon = toxic_passages.fit(docs, labels)
    assert {b"zonk", b"blarg", b"fleeb"} <= set(lexicon.scores)
    got = {r.doc.doc_id: r for r in toxic_passages.score_texts(docs, lexicon).collect()}
    score = np.array([got[i].score for i in range(1, 1200, 2)])  # never seen with a label
    assert (score[:150] >= 0.3).mean() > 0.95 and (score[150:] < 0.3).mean() > 0.98
    assert got[2003].score > 0.9 and [(p.first, p.last) for p in got[2003].passages] == [(50, 52)]
    assert all(got[i].score == lexicon.base_rate and not got[i].passages for i in (2000, 2001, 2002))
    assert toxic_passages.score_texts(docs.where("false"), lexicon).isEmpty()
    none = toxic_passages.fit(docs, labels.where("false"))
    assert toxic_passages.score_texts(docs, none).select(F.max("score")).first()[0] < 0.3
