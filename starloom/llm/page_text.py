"""Extract the main text of web pages with boosted trees over their elements.

A page becomes a tree of block elements.  Each has features: how much text its
subtree holds and how densely, how much of it is links, its depth, its place and
share among its siblings, and what its tag and attribute words say.  Gradient-boosted
trees give the odds that an element belongs to the article.  The elements are then
chosen together, from the leaves up, so that no element is kept below one that is
dropped, and the text of the kept ones is the page's text.

The trees are fitted on layouts: pages put together from known parts (menus,
notices, adverts, comments, an article, ...) and filled with text of a bounded
sample of the pages, so every element's label is known by construction.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_batches, slices
from .trees import Node, read_tree, tree_values

# Pages that lend their words to the layouts, and layouts that are made of them.
SAMPLE_PAGES, LAYOUTS = 200, 500
TREES, DEPTH = 12, 4

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr iframe legend li main menu nav ol p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.  Of these only an svg can close itself.
HIDDEN = ("script", "style", "template", "noscript", "title", "textarea", "svg", "object")
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
# A quote opens a value only after an equals sign; elsewhere it is a stray character of the tag.
INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>|<svg(?=[\s/])" + INSIDE + r"(?<=/)>"
    r"|<(" + "|".join(HIDDEN) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(" + INSIDE + r")>|<[a-zA-Z/!][^<>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags and attribute words of the parts that layouts are put together from.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs pagination topbar links"),
    "header": ("header div", "header masthead branding site-title top logo banner"),
    "footer": ("footer div", "footer copyright bottom legal site-info colophon"),
    "sidebar": ("aside div section", "sidebar widget related popular recommended trending tags archive side more"),
    "notice": ("div section dialog", "cookie consent notice gdpr alert popup modal overlay newsletter subscribe privacy"),
    "advert": ("div aside", "ad ads advert advertisement sponsored promo sponsor banner"),
    "form": ("form div", "form search login contact feedback signup register"),
    "comments": ("section div ol", "comments comment comment-list respond replies discussion thread reader-comments"),
    "share": ("div ul", "share social follow print tools buttons"),
}
ARTICLE = ("article main div section", "content article post entry entry-content article-body story text main body post-content")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    attributes: str = ""
    words: tuple[str, ...] = ()
    texts: list[tuple[int, str]] = field(default_factory=list)
    links: int = 0
    children: list[int] = field(default_factory=list)


def _words(attributes: str) -> tuple[str, ...]:
    return tuple(w.lower() for a in ATTRIBUTE.findall(attributes) for w in ATTRIBUTE_WORD.findall("".join(a))) if attributes else ()


def parse(page: str) -> list[Element]:
    """The page's block elements in order; each holds its own blocks of text, numbered in page order.

    Text directly in the page's body becomes an element ``text`` of its own, with the
    attributes of the inline elements in it, so that it is judged like any other.
    """
    found = [Element("body", -1, 0)]
    path = [0]  # the open elements, outermost first
    places: dict[str, list[int]] = {}  # where in the path the open elements of a tag are
    linked, order, link_chars = False, 0, 0
    buffer: list[str] = []
    inline: list[str] = []

    def flush() -> None:
        nonlocal order, link_chars
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            holder = found[path[-1]]
            if len(path) == 1:
                attributes = " ".join(inline)
                holder = Element("text", 0, 1, attributes, _words(attributes))
                found[0].children.append(len(found))
                found.append(holder)
            holder.texts.append((order, text))
            holder.links += link_chars
            order += 1
        link_chars = 0
        buffer.clear()
        inline.clear()

    def put(text: str) -> None:
        nonlocal link_chars
        if text:
            buffer.append(text)
            link_chars += len(text) * linked

    def innermost(tags: str) -> int:
        return max((places[t][-1] for t in tags.split() if places.get(t)), default=0)

    def close(place: int) -> None:
        while len(path) > place:
            places[found[path.pop()].tag].pop()

    last = 0
    for tag in MARKUP.finditer(page):
        put(page[last:tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if name in BLOCKS and name != "body":
            flush()
            if tag[2]:
                close(innermost(name) or len(path))
                linked = False
                continue
            ended = innermost(ENDS.get(name, "p"))
            if ended > innermost("table ul ol dl button"):
                close(ended)
            if name in VOID:
                continue
            places.setdefault(name, []).append(len(path))
            found[path[-1]].children.append(len(found))
            found.append(Element(name, path[-1], len(path), tag[4], _words(tag[4])))
            path.append(len(found) - 1)
            continue
        if name == "a":
            linked = not tag[2]
        elif name == "br" or name == "head":
            buffer.append(" ")
        if tag[4] and len(path) == 1:
            inline.append(tag[4])
    put(page[last:])
    flush()
    return found


def describe(elements: list[Element], evidence: dict[str, float]) -> list[list[float]]:
    """Features of every element of a page."""
    n = len(elements)
    chars, links, tags, marks, blocks = ([0] * n for _ in range(5))
    for i in range(n - 1, -1, -1):
        e = elements[i]
        for _, text in e.texts:
            chars[i] += len(text)
            marks[i] += text.count(".") + text.count(",")
            blocks[i] += 1
        links[i] += e.links
        tags[i] += 1
        if e.parent >= 0:
            for total in (chars, links, tags, marks, blocks):
                total[e.parent] += total[i]
    own, above = [0.0] * n, [0.0] * n
    rows = []
    for i, e in enumerate(elements):
        own[i] = evidence.get("<" + e.tag, 0.0) + sum(evidence.get(w, 0.0) for w in e.words)
        above[i] = min(above[e.parent], own[e.parent]) if e.parent > 0 else 0.0
        siblings = elements[e.parent].children if e.parent >= 0 else [i]
        whole = chars[e.parent] if e.parent >= 0 else chars[i]
        rows.append([log1p(chars[i]), log1p(chars[i] / tags[i]), links[i] / (chars[i] + 1), marks[i] / (chars[i] + 1),
                     log1p(chars[i] / (blocks[i] + 1)), e.depth, len(siblings), (i - siblings[0]) / (siblings[-1] - siblings[0] + 1),
                     chars[i] / (whole + 1), chars[i] / (chars[0] + 1), own[i], above[i]])
    return rows


@dataclass(frozen=True)
class Extractor:
    """Fitted trees, their weights and what tags and attribute words say about an element."""

    evidence: dict[str, float]
    trees: list[tuple[float, Node]]

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: blocks in page order, one a line."""
        parsed = [parse(p) for p in pages]
        rows = np.array([row for elements in parsed for row in describe(elements, self.evidence)])
        odds = np.clip(2 * sum(w * tree_values(t, rows) for w, t in self.trees), -4, 4).tolist()
        found, at = [], 0
        for elements in parsed:
            found.append("\n".join(_chosen(elements, odds[at:at + len(elements)])))
            at += len(elements)
        return found


def _chosen(elements: list[Element], gain: list[float]) -> list[str]:
    """Text of the best set of elements in which every element's ancestors are kept too."""
    for i in range(len(elements) - 1, 0, -1):
        if gain[i] > 0 and elements[i].parent > 0:
            gain[elements[i].parent] += gain[i]
    kept = [True] * len(elements)
    for i in range(1, len(elements)):
        kept[i] = gain[i] > 0 and kept[elements[i].parent]
    return [text for _, text in sorted(t for e, k in zip(elements, kept, strict=True) if k for t in e.texts)]


def layout(words: list[str], seed: int) -> str:
    """A page put together at random; elements of the article and around it carry the attribute ``data-keep``."""
    rng = random.Random(seed)

    def text(least: int, most: int) -> str:
        start = rng.randrange(max(1, len(words) - most))
        return html.escape(" ".join(words[start:start + rng.randint(least, most)]))

    def start(kind: tuple[str, str], keep: bool) -> tuple[str, str]:
        tag, word = rng.choice(kind[0].split()), rng.choice(kind[1].split())
        if tag == "div" or rng.random() < 0.3:
            named = rng.random() < 0.9
        else:
            named = False
        return f"<{tag}{' data-keep' * keep}" + (f' {rng.choice(("class", "id"))}="{word}"' if named else "") + ">", f"</{tag}>"

    def part(name: str) -> str:
        left, right = start(PARTS[name], False)
        if name in ("menu", "share"):
            inner = "<ul>" + "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        elif name == "comments":
            inner = f"<h3>{text(1, 3)}</h3>" + "".join(
                f'<div class="{rng.choice(("comment", "reply", "comment-body"))}"><p>{text(4, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
        elif name == "form":
            inner = f"<label>{text(1, 4)}</label><input><button>{text(1, 2)}</button>"
        else:
            inner = rng.choice((f"<p>{text(3, 30)}</p>", text(2, 20), f"<h3>{text(1, 4)}</h3><ul><li><a>{text(2, 8)}</a></li><li><a>{text(2, 8)}</a></li></ul>"))
        return left + inner + right

    def maybe(*names: str) -> str:
        return "".join(part(n) for n in names if rng.random() < 0.5)

    def loose() -> str:
        """A notice or links that stand directly in the body."""
        name = rng.choice(("menu", "notice", "advert", "footer", "share", "header"))
        named = f' class="{rng.choice(PARTS[name][1].split())}"' if rng.random() < 0.7 else ""
        if name in ("menu", "share") or not named:
            return f"<hr><span{named}>" + " ".join(f'<a href="#">{text(1, 3)}</a>' for _ in range(rng.randint(1, 7))) + "</span><hr>"
        return f"<hr><span{named}>{text(2, 20)}</span><hr>"

    bare = rng.random() < 0.12  # an article without an element around it
    left, right = ("", "") if bare else start(ARTICLE, True)
    inner = f"<h1 data-keep>{text(2, 12)}</h1>" if rng.random() < 0.8 else ""
    for _ in range(rng.choice((1, 1, 2, 3, 5, 9, 15))):
        draw = rng.random()
        if bare and draw < 0.4:
            inner += f"<hr><span data-keep>{text(5, 100)}</span><hr>"
        elif draw < 0.8:
            inner += f"<p data-keep>{text(1, 100)}</p>"
        elif draw < 0.86:
            inner += f"<h2 data-keep>{text(1, 8)}</h2>"
        elif draw < 0.92:
            inner += "<ul data-keep>" + "".join(f"<li data-keep>{text(2, 20)}</li>" for _ in range(3)) + "</ul>"
        else:
            inner += f"<blockquote data-keep><p data-keep>{text(5, 50)}</p></blockquote>"
        if rng.random() < 0.06:
            inner += part(rng.choice(("advert", "share", "sidebar", "notice")))
    body = left + inner + maybe("share") * (rng.random() < 0.3) + (part("comments") if rng.random() < 0.15 else "") + right
    for _ in range(0 if bare else rng.choice((0, 0, 1, 2))):
        word = rng.choice(("wrapper", "container", "page", "row", "layout", "site"))
        body = f'<div data-keep class="{word}">' + maybe("menu", "advert") + body + maybe("comments", "sidebar") + "</div>"
    return ("<html><body>" + loose() * (rng.random() < 0.2) + maybe("notice", "header", "menu", "form", "advert") + body
            + loose() * (rng.random() < 0.2) + maybe("comments", "sidebar", "advert", "notice") + (part("footer") if rng.random() < 0.8 else "") + "</body></html>")


def fit(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> Extractor:
    """Fit on layouts filled with the words of at most ``sample`` pages, chosen by hash."""
    spark = pages.sparkSession
    hashed = pages.where(F.length(html_col) > 0).select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash"))
    # Only hashes are compared across the table; the pages themselves are fetched afterwards.
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").collect()
    words = [w for r in rows for e in parse(r["html"]) for _, t in e.texts for w in t.split()] or ["word"] * 200
    parsed, labels = [], []
    for seed in range(layouts):
        page = layout(words, seed)
        parsed.append(parse(page))
        labels.append([1.0] + [float("data-keep" in e.attributes) for e in parsed[-1][1:]])
    counts: dict[str, list[float]] = {}
    for elements, own in zip(parsed, labels, strict=True):
        for e, label in zip(elements, own, strict=True):
            for word in {"<" + e.tag, *e.words}:
                counts.setdefault(word, [2.0, 2.0])[int(label)] += 1
    evidence = {w: log(keep / drop) for w, (drop, keep) in counts.items()}
    table = [[*row, label] for elements, own in zip(parsed, labels, strict=True)
             for row, label in list(zip(describe(elements, evidence), own, strict=True))[1:]]
    names = [f"f{i}" for i in range(len(table[0]) - 1)]
    frame = VectorAssembler(inputCols=names, outputCol="features").transform(
        spark.createDataFrame([tuple(map(float, r)) for r in table], [*names, "label"]).coalesce(1))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(frame)
    return Extractor(evidence, [(w, read_tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)])


def extract(pages: DataFrame, extractor: Extractor, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page; a NULL or empty page, or one without an article, has an empty text."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "url": batch.column("url"),
                "text": [t for part in slices(batch.column("html").to_pylist(), 2_000_000) for t in extractor.texts(part)]}

    return map_batches(rows, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string", run)
