"""Main text of web pages, by a tree-structured graphical model.

Each block element of a page and each run of text is a node that is content or
not. What a node looks like speaks for one or the other, and so does its parent:
sum-product messages up and down the tree give every node's probability. Both
kinds of potentials are counted on pages whose markup names the article, by an
element or by a class, id or role. They are counted a second time as if articles
had no names: on pages that name none, the length of texts and their share of
links decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import carried, value_of

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu
    nav ol option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content, and those whose content is not page text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = "script|style|title|template|noscript|textarea|iframe|object|svg|math|canvas|audio|video"
#: These hold nothing if their tag ends in a slash.
EMPTY = r"""<(?:svg|math|object|canvas|audio|video)(?=[\s/])(?>"[^"]*"|'[^']*'|[^>"'])*(?<=/)>"""
#: An open element of the second kind ends where one of the first begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "option": {"option"},
          "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tr", "td", "th"}}
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset("aside button dialog footer form head header menu nav option search select".split())
#: Words of class, id and role attributes that name the article, and what surrounds it.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus dialog footer form gdpr header legal masthead
    menu modal nav navbar navigation newsletter notice notices notification pagination popup privacy promo promoted
    promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget widgets""".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{EMPTY}|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^>"'])*)>|<[/!?a-zA-Z][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Finds pages that may name an article, in Spark's regular expressions.
NAMES_ARTICLE = (r"""(?i)<(article|main)[\s/>]|\s(class|id|role)\s*=\s*("[^">]*|'[^'>]*|[^\s"'>]*)"""
                 rf"(?<![a-z0-9])({'|'.join(sorted(ARTICLE_WORDS))})(?![a-z0-9])")
#: Most pages that the potentials are counted on, chosen by a hash of their id.
MAX_LABELLED = 5_000
#: Looks that tell where an article begins or ends; other nodes follow their parent.
NAMED = frozenset(["article", "aside", "root"])
#: Share of the looks' likelihood that is spread evenly over all looks: what was never
#: seen is unlikely, but other looks than the named ones must not outweigh a parent.
SPREAD = {True: 0.01, False: 0.2}
#: Nodes of ten typical pages by look, whether the parent is content, and whether they are.
#: Counted beside the labelled pages, they stand in where there are none.
TYPICAL = Counter({
    ("root", False, False): 20, ("aside", False, False): 40, ("element", False, False): 100,
    ("linked text 1", False, False): 80, ("linked text 2", False, False): 10,
    ("plain text 1", False, False): 30, ("plain text 2", False, False): 10,
    ("article", False, True): 10, ("element", True, True): 80, ("plain text 1", True, True): 10,
    ("plain text 2", True, True): 40, ("plain text 3", True, True): 30})
#: One page in so many without a named article has it in the body itself, among the rest.
UNWRAPPED = 20


@dataclass
class Page:
    """Nodes in page order: a parent stands before its children, -1 above the
    first. ``texts`` has the text of nodes that hold one."""

    parents: list[int] = field(default_factory=list)
    looks: list[str] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)


def _element_look(tag: str, attributes: str) -> str:
    if tag in ("html", "body"):  # their names describe the page, not a part of it
        return "root"
    if tag in ASIDE:
        return "aside"
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[\W_]+", "".join(filter(None, m.groups())).lower())}
    if words & ASIDE_WORDS:
        return "aside"
    if tag in ARTICLE or words & ARTICLE_WORDS:
        return "article"
    return "element"


def parse(source: str | None) -> Page:
    """The block tree of a page. Unclosed and stray tags are mended as browsers
    do in common cases; character references are decoded and white space within
    a block becomes one space."""
    page, stack, tags = Page(), [], []
    run, linked, in_link = [], 0, False

    def add(look: str) -> int:
        page.parents.append(stack[-1] if stack else -1)
        page.looks.append(look)
        return len(page.looks) - 1

    def end_run() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            share = "linked" if 2 * linked > len(text) else "plain"
            page.texts[add(f"{share} text {min(len(text).bit_length(), 9) // 3}")] = text
        run, linked = [], 0

    at, source = 0, source or ""
    for m in TOKEN.finditer(source):
        if m.start() > at:
            run.append(source[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("a", "br"):
            in_link = not m[2] if tag == "a" else in_link
            run.append(" " * (tag == "br"))
        if tag not in BLOCKS:
            continue
        end_run()
        if m[2]:
            if tag in tags:
                while tags.pop() != tag:
                    stack.pop()
                stack.pop()
            continue
        while tags and (tags[-1] == "p" or tags[-1] in CLOSES.get(tag, ())):
            tags.pop()
            stack.pop()
        node = add(_element_look(tag, m[4]))
        if tag not in VOID:
            stack.append(node)
            tags.append(tag)
    run.append(source[at:])
    end_run()
    _set_cards_aside(page)
    return page


def _set_cards_aside(page: Page) -> None:
    """Articles in sidebars and reader comments are no articles. Since a form or
    the like may also hold the whole page, those with the fewest such nodes above
    them stay."""
    above: list[int] = []
    for parent in page.parents:
        above.append(above[parent] + (page.looks[parent] == "aside") if parent >= 0 else 0)
    articles = [v for v, look in enumerate(page.looks) if look == "article"]
    least = min((above[v] for v in articles), default=0)
    for v in articles:
        if above[v] > least:
            page.looks[v] = "aside"


def marked_content(page: Page) -> list[bool] | None:
    """Which nodes lie in an article by the page's own markup; ``None`` if it
    has no article."""
    if "article" not in page.looks:
        return None
    inside: list[bool] = []
    for parent, look in zip(page.parents, page.looks):
        inside.append(look != "aside" and (look == "article" or parent >= 0 and inside[parent]))
    return inside


@dataclass(frozen=True)
class TreeModel:
    """``looks[look]`` has the likelihoods of a look for (other, content) nodes,
    ``steps[named][parent][child]`` the probability of a child's state, by whether
    its look is in ``NAMED``. Pages without a named article go by ``unnamed``."""

    looks: dict[str, tuple[float, float]]
    steps: tuple[tuple[tuple[float, float], tuple[float, float]], ...]
    unnamed: TreeModel | None = None

    def marginals(self, page: Page) -> list[float]:
        """Probability of being content for every node, by exact inference."""
        if self.unnamed and "article" not in page.looks:
            return self.unnamed.marginals(page)
        n = len(page.looks)
        own = [self.looks.get(look, (1.0, 1.0)) for look in page.looks]
        up: list[tuple[float, float]] = [(1.0, 1.0)] * n
        steps = [self.steps[look in NAMED] for look in page.looks]
        for v in range(n - 1, -1, -1):
            (oo, oc), (co, cc) = steps[v]
            o, c = own[v]
            to_o, to_c = oo * o + oc * c, co * o + cc * c
            up[v] = to_o, to_c
            if (p := page.parents[v]) >= 0:
                o, c = own[p][0] * to_o, own[p][1] * to_c
                own[p] = o / (o + c), c / (o + c)
        found: list[tuple[float, float]] = []
        for v, p in enumerate(page.parents):
            (oo, oc), (co, cc) = steps[v]
            if p < 0:
                o, c = oo, oc
            else:  # the parent's belief without what this node told it
                o, c = found[p][0] / up[v][0], found[p][1] / up[v][1]
                o, c = o * oo + c * co, o * oc + c * cc
            o, c = o * own[v][0], c * own[v][1]
            found.append((o / (o + c), c / (o + c)))
        return [c for _, c in found]


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = MAX_LABELLED) -> TreeModel:
    """Count potentials on pages that name their article, at most ``most``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, bool, bool]] = Counter()
            for source in batch["html"]:
                page = parse(source.as_py())
                inside = marked_content(page)
                for v, p in enumerate(page.parents if inside else []):
                    seen[page.looks[v], p >= 0 and inside[p], inside[v]] += 1
            yield pa.RecordBatch.from_pylist(
                [{"look": k, "above": a, "content": c, "n": n} for (k, a, c), n in seen.items()],
                pa.schema([("look", pa.string()), ("above", pa.bool_()), ("content", pa.bool_()), ("n", pa.int64())]))

    chosen = (pages.where(F.col(html_col).rlike(NAMES_ARTICLE)).select(id_col).distinct()
              .orderBy(F.xxhash64(id_col), id_col).limit(most))
    rows = (pages.join(F.broadcast(chosen), id_col, "left_semi").select(F.col(html_col).alias("html"))
            .mapInArrow(count, "look string, above boolean, content boolean, n long")
            .groupBy("look", "above", "content").agg(F.sum("n").alias("n")).collect())
    seen = TYPICAL + Counter({(r.look, r.above, r.content): r.n for r in rows})
    hidden: Counter[tuple[str, bool, bool]] = Counter()
    for (look, above, content), n in seen.items():
        hidden["element" if look == "article" else look, above, content] += n
    return replace(_potentials(seen), unnamed=_potentials(
        hidden + Counter({("root", False, True): -(-hidden["root", False, False] // UNWRAPPED)})))


def _potentials(seen: Counter[tuple[str, bool, bool]]) -> TreeModel:
    """The model of counted looks, by whether the parent and the node are content."""
    looks, steps, states = Counter(), Counter(), Counter()
    for (look, above, content), n in seen.items():
        looks[look, content] += n
        steps[look in NAMED, above, content] += n
        states[content] += n
    names = {look for look, _ in looks}

    def chance(look: str, s: bool) -> float:
        spread = SPREAD[look in NAMED]
        return (1 - spread) * looks[look, s] / states[s] + spread / len(names)

    def step(named: bool, above: bool) -> tuple[float, float]:
        other, content = (steps[named, above, s] + 1 for s in (False, True))
        return other / (other + content), content / (other + content)

    return TreeModel({k: (chance(k, False), chance(k, True)) for k in names},
                     tuple((step(named, False), step(named, True)) for named in (False, True)))


def main_text(source: str | None, model: TreeModel) -> str:
    """Text blocks that are more likely content than not, a line each."""
    page = parse(source)
    found = model.marginals(page)
    return "\n".join(text for v, text in page.texts.items() if found[v] > 0.5)


def extract(pages: DataFrame, model: TreeModel, html_col: str = "html",
            keep: list[str] | None = None) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all) and the main
    ``text`` of every row; null and empty pages, and those without
    anything like an article, have an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py(), model) for source in value_of(batch, html_col)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], ["doc", "text"])

    rows = carried(pages, html_col, keep)
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, text string")
