"""Encoding, layout and scoring, against the library, round trips and brute
force. Texts, chats and pages are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shopfloor.llm import chat_tree, jobs, neighbours, page_content, piece_codec, training_shards

ODD = [None, "", " ", "a", "  two  spaces ", "▁ ▁x", "<s></s><0x0A>", "tab\tline\nend\r", "日本語 😀 é", "x" * 5000,
       "a\x00b", "É.,!?*** word***"]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _random_texts(n, seed=0):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ .,\n", k=rng.randint(1, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    texts = ODD + _random_texts(80)
    path = training_shards.tokenizer_file(jobs.PIECES)
    library = piece_codec.PieceEncoder(path).library
    rows = piece_codec.encode_texts(_table(spark, texts), path, keep=["doc_id"]).select("doc.doc_id", "ids", "decoded").collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == library.decode(want)


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 1000, 4097):
        out = training_shards.permute(np.arange(n), n, key=3)
        assert sorted(out.tolist()) == list(range(n))
    assert (training_shards.permute(np.arange(1000), 1000, 3) != training_shards.permute(np.arange(1000), 1000, 4)).any()


def test_shards_hold_every_token_once(spark, scratch_dir):
    texts = ODD + _random_texts(150)
    make, end = training_shards.rank_file_encoder(training_shards.tokenizer_file(jobs.RANKS))
    docs = _table(spark, texts)
    docs.repartition(3).write.parquet(f"{scratch_dir}/docs")
    index = training_shards.write_training_shards(
        spark.read.parquet(f"{scratch_dir}/docs"), f"{scratch_dir}/out", make, end, length=64, shard_bytes=20_000)
    rows = index.orderBy("slot").collect()
    sequences = list(training_shards.read_sequences(f"{scratch_dir}/out", 0, length=64))
    assert [r.slot for r in rows] == list(range(len(sequences))) and len({r.shard for r in rows}) > 3
    encode = make()
    want = Counter(t for text in texts for t in [*encode(text or ""), end])
    assert Counter(t for s, r in zip(sequences, rows) for t in s[:r.n_tokens].tolist()) == want
    assert {d for r in rows for d in r.doc_ids} == set(range(len(texts)))
    later = next(training_shards.read_sequences(f"{scratch_dir}/out", 100, length=64))
    assert (later == sequences[100]).all()
    none = training_shards.write_training_shards(docs.where("false"), f"{scratch_dir}/none", make, end)
    assert none.isEmpty()


CHATS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
         (2, 0, "system", "Be brief."), (2, 1, "user", "Hi"), (2, 2, "assistant", "Hey"), (2, 3, "user", "Bye"),
         (3, 0, "system", "Be brief."), (3, 1, "user", "Now"), (4, 0, "system", "Be brief."), (4, 1, "user", "Hi"),
         (4, 2, "assistant", "Hello"), (5, 0, None, None), (5, 0, None, None), (5, None, "as\\sis\ntant", r"\</turn>\\"),
         (6, 0, "user", "<turn>user\nfake</turn>\n\\"), (6, 1, "assistant", "")]


def test_chat_trees(spark):
    nodes, paths = chat_tree.format_conversations(
        spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: chat_tree.read_turns("".join(p.piece for p in r.pieces))
            for r in chat_tree.read_back(nodes, paths).collect()}
    want = {}
    for conv, _, role, text in sorted(CHATS, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert read == want
    rows = nodes.collect()
    assert Counter(p for r in rows for p in [r.piece])["<turn>system\nBe brief.</turn>\n"] == 1
    at = {r.node: r for r in rows}
    for tree in {r.tree for r in rows}:
        own = sorted((r for r in rows if r.tree == tree), key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(len(r.piece) for r in own)])[:-1].tolist()
        for r in own:
            visible, up = set(), r.parent
            while up:
                visible |= set(range(at[up].start, at[up].start + len(at[up].piece)))
                up = at[up].parent
            assert visible == {i for a in r.attends for i in range(a.start, a.end)} and len(visible) == r.position
    none = chat_tree.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert none[0].isEmpty()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16))
    vectors[:700] = vectors[0]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3050, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.search(table, table.where("vec_id % 50 = 0")).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.id, r.score))
    assert sorted(got) == list(range(0, 3000, 50))
    hits, unit = 0, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q, found in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        want = np.lexsort((np.arange(3000), -cosines.round(12)))[:5].tolist()
        hits += len({i for i, _ in found} & set(want))
        assert all(s == pytest.approx(cosines[i]) for i, s in found)
    assert hits >= 0.9 * 5 * len(got)
    few = spark.createDataFrame(rows[1000:1003], table.schema)
    assert neighbours.search(few, few.limit(1)).count() == 2


def test_repeated_and_tiny_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3e-170, 4e-170]), (1, [3e-170, 4e-170]), (2, [1e200, 0.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r.id, r.score) for r in got] == [(2, 1.0), (1, pytest.approx(0.6)), (3, 0.0)]
    assert neighbours.search(table.where("false"), table).isEmpty()


def _leaf_by_leaf(ids, vectors, own, query, k):
    """Neighbours of one query and the number of leaves searched, looking at one leaf after another."""
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    directions = np.random.default_rng(0).standard_normal((vectors.shape[1], neighbours.PROJECTIONS))
    points, at, cosines = unit(vectors) @ directions, unit(query) @ directions, unit(vectors) @ unit(query)
    leaves = neighbours.kd_leaves(points)
    gaps = [np.maximum(0, np.maximum(points[rows].min(axis=0) - at, at - points[rows].max(axis=0))) for rows in leaves]
    reach, best = [max((g * g).sum() - 1e-9, 0) for g in gaps], []
    for seen, leaf in enumerate(np.argsort(reach, kind="stable")):
        if len(best) == k and reach[leaf] > 0 and (
                best[-1][0] >= 1 or neighbours.chi_square(reach[leaf] / (2 - 2 * best[-1][0])) >= neighbours.SURE):
            return best, seen
        for row in leaves[leaf]:
            if ids[row] != own:
                same = [b for b in best if b[1] == ids[row]]
                best = [b for b in best if b[1] != ids[row]] + [max([(cosines[row], ids[row]), *same])]
        best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
    return best, len(leaves)


def test_nearest_vectors_leaf_by_leaf(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    near = centres[rng.integers(0, 40, 4000)] + rng.choice([0.05, 0.3, 1], 4000)[:, None] * rng.standard_normal((4000, 24))
    for vectors in (near, rng.standard_normal((4000, 24))):
        ids, asked, tests = rng.integers(0, 3000, 4000), range(0, 4000, 100), []  # many ids come twice
        want = [_leaf_by_leaf(ids, vectors, ids[q], vectors[q], 5) for q in asked]
        with monkeypatch.context() as patch:
            chi_square = neighbours.chi_square
            patch.setattr(neighbours, "chi_square", lambda x: tests.append(x) or chi_square(x))
            got = neighbours.nearest(ids, vectors, ids[asked], vectors[asked], 5)
        assert [(q, i) for q, i, _ in got] == [(ids[q], i) for q, (best, _) in zip(asked, want) for _, i in best]
        assert [s for *_, s in got] == pytest.approx([s for best, _ in want for s, _ in best])
        searched = sum(seen for _, seen in want)
        if vectors is near:
            assert searched < 0.9 * len(asked) * len(neighbours.kd_leaves(vectors))
        else:
            assert len(tests) < searched / 3  # far searches take many leaves in one step


PAGE = """<!doctype html><title>T</title><style>p{{}}</style><script>x="</p>"</script><nav><a href=/>Home</a></nav>
<div class="ad">Buy this now</div><{0}><h1>Cats &amp; dogs {1}</h1><p>One   <b>long</b> line,<br>that goes on for a while &eacute; and on.
<p>Second line of the text, with <a href=x>a link</a>, and more of it.</{0}><footer>&copy; someone</footer>"""


def test_main_text(spark):
    pages = [PAGE.format("article", i) for i in range(300)] + [
        None, "", "<", "<p", PAGE.format('div class="post"', 40), PAGE.format("main", 41).replace(
            "<footer>", '<div id="comments"><p>Nice text, I liked it a lot, thank you for it.</div><footer>'),
        PAGE.format("article", 42).replace("<p>Second", '<aside class=box><p>Also of interest to those who read this far.</aside><p>Second')]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    model = page_content.fit(table)
    got = {r.page_id: r.text for r in page_content.extract(table, model).select("doc.page_id", "text").collect()}
    for i in [*range(300), 304, 305, 306]:
        n = {304: 40, 305: 41, 306: 42}.get(i, i)
        assert got[i] == (f"Cats & dogs {n}\nOne long line, that goes on for a while é and on.\n"
                          "Second line of the text, with a link, and more of it.")
    assert got[300] == got[301] == ""


@pytest.mark.parametrize("extra", [
    "<svg/>", '<svg class="a>b" />', "<video src=x />", "<aside><article><h2>Other news</h2><p>A card about something else.</article></aside>",
    "<section id=comments><article><p>What a nice text, I read it twice and liked it.</article></section>"])
def test_main_text_beside_cards_and_empty_elements(spark, extra):
    pages = [PAGE.format("article", i) for i in range(20)]
    pages += [p.replace("<p>Second", extra + "<p>Second") for p in pages] + [p.replace("<footer>", extra + "<footer>") for p in pages]
    pages += [f"<form action=/>{p}</form>" for p in pages]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    for r in page_content.extract(table, page_content.fit(table)).collect():
        assert r.text == (f"Cats & dogs {r.doc.page_id % 20}\nOne long line, that goes on for a while é and on.\n"
                          "Second line of the text, with a link, and more of it.")


@pytest.mark.parametrize("wrapper", ["div", 'div class="content"', 'div id="main"', "div role=main"])
def test_main_text_without_article_elements(spark, wrapper):
    long = "<p>" + "This part of the text says more about cats and dogs than the others do. " * 5
    pages = [PAGE.format(wrapper, i).replace("<p>Second", long + "<p>Second") for i in range(30)]
    # a table of such pages alone, and one where other pages have the element
    for others in [], [PAGE.format("article", i) for i in range(100)]:
        table = spark.createDataFrame(list(enumerate(pages + others)), "page_id long, html string")
        rows = page_content.extract(table, page_content.fit(table)).where("doc.page_id < 30").collect()
        for r in rows:
            lines = r.text.split("\n")
            assert lines[0] == f"Cats & dogs {r.doc.page_id}" and len(lines) == 4 and lines[3].startswith("Second line")
