"""Extract the article of a web page with boosted trees over the nodes of its element tree.

Every element and every stretch of text in it gets features: how much text, how many links and
how many tags its subtree holds, what its tag and its class, id and role say, how deep it lies,
and how it compares with its siblings. Boosted trees turn them into the odds that the subtree
holds some of the article. The choice is then made for the whole page at once: a part without
article text cannot contain one with it, and of all choices that respect this the likeliest wins.

The trees learn from composed pages, of which every sentence is known to belong to the article
or not. They are composed anew for each training, by rules that mix common page layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import texts
from rowtide.session import shared_root, work_dir

#: Composed pages to learn from, and size of the model.
TRAINING_PAGES, TREES, DEPTH = 2_500, 40, 5

#: Elements that end the line of text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)

#: Elements whose content is no markup, and others of which a reader sees no text or only controls.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNREAD = frozenset("audio button canvas datalist noscript object select template video".split())

#: An element that opens ends the nearest open one of these, unless it stands in a list or table of its own.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}

#: What tags say about their content, one feature each.
TAG_GROUPS = (
    "article main", "section", "div", "p", "h1", "h2 h3 h4 h5 h6 hgroup", "ul ol dl menu", "li dt dd", "table tbody thead tfoot tr caption",
    "nav", "header", "footer", "aside", "form fieldset legend search", "blockquote pre figure figcaption",
)

#: What words in class, id and role say about their element, one feature each.
WORD_GROUPS = (
    "article articlebody blog body content entry main post story text",
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toolbar",
    "banner head header logo masthead top topbar",
    "bottom colophon contentinfo copyright foot footer legal",
    "aside complementary popular rail recommended related sidebar side teaser trending widget",
    "ad ads adslot advert advertisement promo promoted promotion sponsor sponsored",
    "alert consent cookie cookies disclaimer gdpr message modal newsletter notice overlay paywall popup subscribe warning",
    "form login register search signin signup",
    "comment comments discussion disqus feedback replies reply respond responses",
    "author byline date follow meta share sharing social tags",
)

_TOKEN = re.compile(
    r"""(?s)<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z"""
)
_NAMES = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+)))?""")
_NOT_SHOWN = re.compile(r"(?i)(?<![\w-])display\s*:\s*none(?![\w-])")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_FORMULA = re.compile(r"(?i)<(/?)(?:math|annotation(?:-xml)?)(?=[\s/>])[^>]*?(/?)>")
_RAW_END = {tag: re.compile(rf"(?i)</{tag}(?=[\s/>])") for tag in RAW}
_TAG_BIT = {tag: 1 << i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
_WORD_BIT = {word: 1 << len(TAG_GROUPS) + i for i, group in enumerate(WORD_GROUPS) for word in group.split()}
_BITS = len(TAG_GROUPS) + len(WORD_GROUPS)

#: Stands before article text in composed pages.
MARK = "\ue000"


def is_hidden(attributes: str) -> bool:
    """Whether an element with these attributes is hidden: by one of that name, or by its style.

    A part that is only collapsed until a search finds something in it is not.
    """
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" and "".join(values).strip().lower() != "until-found" or name.lower() == "style" and _NOT_SHOWN.search("".join(values)):
            return True
    return False


def annotation_ends(page: str) -> dict[int, int]:
    """Where the annotations of all formulas of a page end, by where their content begins.

    An annotation repeats the formula in another notation, and may hold formulas of its own. Those that
    nothing ends are left out.
    """
    ends, opened = {}, []
    for tag in _FORMULA.finditer(page):
        if not tag[1]:
            opened += [] if tag[2] else [tag.end()]
        elif opened:
            ends[opened.pop()] = tag.start()
    return ends


class PageTrees:
    """The element trees of several pages, with their nodes in page order.

    Text lies in leaves; a leaf is what stands between two ends of lines. ``last`` is the node
    after a node's subtree, ``bits`` are the groups of its tag and names, ``inherited`` also those
    of the nodes around it.
    """

    def __init__(self):
        self.parent: list[int] = []
        self.last: list[int] = []
        self.depth: list[int] = []
        self.bits: list[int] = []
        self.inherited: list[int] = []
        self.text: list[str | None] = []
        self.linked: list[int] = []

    def _open(self, parent: int, bits: int) -> int:
        node = len(self.parent)
        self.parent.append(parent)
        self.last.append(0)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.bits.append(bits)
        self.inherited.append(bits | (self.inherited[parent] if parent >= 0 else 0))
        self.text.append(None)
        self.linked.append(0)
        return node

    def add(self, page: str) -> None:
        """Read one page; open elements end where HTML ends them, and at the end of the page."""
        root = self._open(-1, 0)
        stack: list[tuple[str, int]] = [("", root)]
        unread, link, at = 0, False, 0  # unread: the height of the stack at an element without readable text
        line: list[str] = []
        linked, annotations = 0, None

        def end_line() -> None:
            nonlocal linked
            text = " ".join("".join(line).split())
            if text:
                parent = stack[-1][1]
                leaf = self._open(parent, self.bits[parent])
                self.text[leaf], self.linked[leaf], self.last[leaf] = text, min(linked, len(text)), leaf + 1
            line.clear()
            linked = 0

        def close(height: int) -> None:
            nonlocal unread
            while len(stack) > height:
                self.last[stack.pop()[1]] = len(self.parent)
            if unread >= height:
                unread = 0

        while at < len(page):
            found = _TOKEN.search(page, at)
            until = found.start() if found else len(page)
            if until > at and not unread:
                piece = page[at:until]
                piece = html.unescape(piece) if "&" in piece else piece
                line.append(piece)
                linked += len(piece) if link else 0
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                if tag == "a":
                    link = False
                elif tag in BLOCKS or tag in UNREAD:
                    height = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                    if height:
                        end_line()
                        close(height)
                elif tag in ("td", "th"):
                    line.append(" ")
            elif tag in RAW:
                end = _RAW_END[tag].search(page, at)
                at = end.start() if end else len(page)
            elif tag in ("annotation", "annotation-xml"):
                if annotations is None:
                    annotations = annotation_ends(page)
                at = annotations.get(at, at)
            elif tag in BLOCKS or tag in UNREAD:
                end_line()
                if tag in BLOCKS and stack[-1][0] == "p":
                    close(len(stack) - 1)
                if tag in ENDED_BY:
                    ended, around = ENDED_BY[tag]
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in around:
                            break
                        if stack[i][0] in ended:
                            close(i)
                            break
                if tag == "hr" or found[3].endswith("/") and tag in UNREAD:
                    continue
                bits, names = _TAG_BIT.get(tag, 0), found[3]
                if names:
                    for own in _NAMES.findall(names):
                        for word in _WORD.findall(own[1] or own[2] or own[3]):
                            bits |= _WORD_BIT.get(word.lower(), 0)
                stack.append((tag, self._open(stack[-1][1], bits)))
                if not unread and (tag in UNREAD or names and is_hidden(names)):
                    unread = len(stack) - 1
            elif tag == "a":
                link = True
            elif tag in ("br", "td", "th", "text"):
                line.append(" ")
        end_line()
        close(0)

    def features(self) -> np.ndarray:
        """One row for each node."""
        n = len(self.parent)
        parent, last, depth = np.array(self.parent), np.array(self.last), np.array(self.depth)
        node, up = np.arange(n), np.where(parent < 0, np.arange(n), parent)
        root = np.maximum.accumulate(np.where(parent < 0, node, 0))
        leaf = np.array([t is not None for t in self.text])

        def within(own: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(own, dtype=np.float64)])
            return sums[last] - sums[node]

        before = np.concatenate([[0.0], np.cumsum([len(t or "") for t in self.text])])
        chars, linked, leaves = before[last] - before[node], within(np.array(self.linked)), within(leaf)
        words = within(np.array([t.count(" ") + 1 if t else 0 for t in self.text]))
        rights = within(np.array([("©" in t) if t else 0 for t in self.text]))
        marks = within(np.array([t.count(". ") + t.count(", ") + (t[-1] in ".!?:") if t else 0 for t in self.text]))
        order = np.lexsort((node, parent))
        same = parent[order[1:]] == parent[order[:-1]]
        previous, following, place = np.zeros(n), np.zeros(n), np.zeros(n)
        previous[order[1:][same]], following[order[:-1][same]] = chars[order[:-1][same]], chars[order[1:][same]]
        begins = np.flatnonzero(np.append(True, ~same)) if n else node
        place[order] = node - np.repeat(begins, np.diff(np.append(begins, n)))
        siblings = np.bincount(up, minlength=n)[up]
        bits = np.array([self.bits, self.inherited], np.int64)[:, :, None] >> np.arange(_BITS) & 1
        numbers = [
            np.log1p(chars), np.log1p(words), linked / np.maximum(chars, 1), chars / (last - node), marks / np.maximum(words, 1),
            words / np.maximum(leaves, 1), np.log1p(leaves), leaf, depth, np.log1p(place), np.log1p(siblings),
            chars / np.maximum(chars[up], 1), chars / np.maximum(chars[root], 1), (before[node] - before[root]) / np.maximum(chars[root], 1),
            np.log1p(previous), np.log1p(following), rights / np.maximum(leaves, 1), linked[up] / np.maximum(chars[up], 1), np.log1p(chars[up]),
        ]
        return np.column_stack([*numbers, bits[0], bits[1]]).astype(np.float32)


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees as arrays: a node goes left if its feature is at most the threshold; leaves lead to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The logarithm of the odds of each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 2 * total


def likeliest(odds: np.ndarray, parent: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which the parent of every chosen node is chosen, too."""
    chosen, dropped = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    sums = np.concatenate([[0.0], np.cumsum(dropped)])
    dropped = sums[last] - sums[:-1]
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1 if len(depth) else 0)]
    for level in levels[:0:-1]:
        np.add.at(chosen, parent[level], np.maximum(chosen[level], dropped[level]))
    keep = chosen > dropped
    for level in levels[1:]:
        keep[level] &= keep[parent[level]]
    return keep


def compose_page(rng: random.Random) -> str:
    """A made-up page, a few without an article; ``MARK`` stands before every piece of it."""
    chance = lambda p: rng.random() < p
    word = lambda: "".join(rng.choice("aeiou" if i % 2 else "bcdfglmnprst") for i in range(rng.randrange(1, 10)))

    def prose(low: int, high: int) -> str:
        out = [word() for _ in range(rng.randrange(low, high))]
        for i in range(rng.randrange(4, 14), len(out), rng.randrange(5, 16)):
            out[i] += rng.choice([".", ".", ",", "!"])
        return " ".join(out).capitalize() + rng.choice([".", ".", ".", "", "?"])

    def named(tags: str, group: int | None, inner: str, plain: float = 0.1) -> str:
        """``inner`` in an element that tells its purpose by its tag, by its names, or not at all."""
        tag, names = rng.choice(tags.split() + ["div"]), ""
        if group is not None and (tag == "div" and not chance(plain) or chance(0.3)):
            own = rng.choice(WORD_GROUPS[group].split())
            names = f' {rng.choice(["class", "class", "id"])}="{rng.choice([own, f"{own}-{word()}", f"{word()} {own}", f"{word()}_{own}"])}"'
        elif chance(0.3):
            names = f' class="{word()}"'
        return f"<{tag}{names}>{inner}</{tag}>"

    link = lambda low=1, high=5: f'<a href="/{word()}">{" ".join(word() for _ in range(rng.randrange(low, high)))}{rng.choice(["", "", "", ".", "!"])}</a>'

    def menu() -> str:
        links = [link() for _ in range(rng.randrange(3, 14))]
        return rng.choice([lambda: "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", lambda: " | ".join(links), lambda: "".join(f"<div>{x}</div>" for x in links)])()

    def form() -> str:
        return f"<form>{rng.choice(['', f'<label>{word()}</label>', f'<p>{prose(3, 12)}</p>'])}<input name=q><button>{word()}</button></form>"

    def box(low: int = 3, high: int = 30) -> str:
        text = prose(low, high)
        return rng.choice([text, f"<p>{text}</p>", f"<h3>{prose(1, 5)}</h3><p>{text}</p>", f"{text} {link()}", f"<p>{text}</p>{form()}"])

    def reader() -> str:
        one = lambda: named("li article", 8, f"<{rng.choice(['b', 'div', 'h4'])}>{word()}</b><p>{prose(3, 60)}</p>{link(1, 2) if chance(0.5) else ''}")
        return (f"<h3>{prose(1, 4)}</h3>" if chance(0.6) else "") + "".join(one() for _ in range(rng.randrange(1, 8))) + (form() if chance(0.5) else "")

    boilerplate = {
        "menu": lambda: named("nav nav nav", 1, menu(), 0.3),
        "header": lambda: named("header header", 2, rng.choice([f"<h1>{link()}</h1>", f"<p>{prose(1, 8)}</p>", link()]) + (menu() if chance(0.5) else "") + (form() if chance(0.3) else "")),
        "footer": lambda: named("footer footer footer", 3, rng.choice([f"&copy; {word()}.com &middot; {prose(2, 25)}", f"<p>&copy; {prose(2, 12)}</p>", menu(), f"{menu()}<p>{prose(2, 25)}</p>"])),
        "side": lambda: named("aside aside aside", 4, rng.choice([box, menu, lambda: f"<h3>{prose(1, 4)}</h3>{menu()}", lambda: "".join(f"<div>{link(3, 9)}<p>{prose(5, 25)}</p></div>" for _ in range(4))])(), 0),
        "advert": lambda: named("div aside", 5, box(), 0),
        "notice": lambda: named("div section", 6, box(5, 50), 0),
        "form": lambda: named("section div", 7, form()),
        "reader": lambda: named("section div", 8, reader(), 0),
        "share": lambda: named("div ul", 9, menu() if chance(0.5) else f"<p>{prose(1, 6)}</p>", 0),
    }

    def piece() -> str:
        text = lambda low, high: MARK + prose(low, high)
        size = rng.choice([(1, 4), (3, 20), (20, 90), (20, 90), (60, 250)])
        return rng.choice([
            *[lambda: f"<p>{text(*size)}</p>"] * 6,
            lambda: f"<p>{text(*size)} {link()} {prose(3, 30)}</p>",
            lambda: f"<p><b>{text(*size)}<br><p>{text(*size)}</p>",
            lambda: f"<p>{text(*size)}",
            lambda: f"<h{(h := rng.randrange(2, 5))}>{text(1, 9)}</h{h}>",
            lambda: "<ul>" + "".join(f"<li>{text(1, 25)}</li>" for _ in range(rng.randrange(2, 8))) + "</ul>",
            lambda: "<table>" + "".join(f"<tr><td>{text(1, 4)}<td>{prose(1, 4)}</tr>" for _ in range(rng.randrange(2, 6))) + "</table>",
            lambda: f"<blockquote>{text(*size)}</blockquote>",
            lambda: f"<figure><img src=x><figcaption>{text(2, 20)}</figcaption></figure>",
            lambda: f"<div>{text(*size)}</div>",
            lambda: f"<pre>{text(3, 40)}</pre>",
            lambda: f"<figure><svg><text x=1>{text(1, 4)}</text><text x=2>{prose(1, 3)}</text></svg></figure>",
            lambda: f"<details><summary>{text(1, 6)}</summary><p>{text(*size)}</p></details>",
            sources, sources,
        ])()

    def sources() -> str:
        """A list of links that belongs to the article, mostly under a heading."""
        listed = "".join(f'<li><a href="/{word()}">{MARK}{prose(2, 10)}</a>{rng.choice(["", " " + prose(1, 6)])}</li>' for _ in range(rng.randrange(1, 7)))
        return f"<h{(h := rng.randrange(2, 4))}>{MARK}{prose(1, 4)}</h{h}>" + rng.choice([f"<ul>{listed}</ul>", f"<ol>{listed}</ol>"])

    inner = [piece() for _ in range(rng.choice([1, 1, 2, 4, 8, 16, 30]))]
    if chance(0.1):
        inner.insert(0, f"<p>{MARK}{prose(500, 6000)}</p>")
    if chance(0.85):
        title = MARK + (word() if chance(0.2) else prose(1, 14))
        inner.insert(0, rng.choice([f"<h1>{title}</h1>"] * 4 + [f"<header><h1>{title}</h1></header>", f"<div>{title}</div>"]))
    for kind in ("advert", "share", "side", "notice"):
        if chance(0.15):
            inner.insert(rng.randrange(len(inner) + 1), boilerplate[kind]())
    article = "".join(inner)
    if chance(0.06):
        article = ""
    elif chance(0.25):
        # Nothing tells that this is the article but where it stands and how it reads.
        article = re.sub(r"<(/?)(?:p|h\d)>", r"<\1div>", article) if chance(0.4) else article
        article = rng.choice([article, f"<div>{article}</div>", f"<div class={word()}><div>{article}</div></div>", f"<main>{article}</main>"])
    elif chance(0.95):
        article = named("article article main section", 0, article, 0.3)
        article = named("main section", 0, article, 0.5) if chance(0.3) else article
    above = [boilerplate[k]() for k in ("header", "menu", "advert", "notice", "form", "side") if chance(0.5)]
    below = [boilerplate[k]() for k in ("reader", "side", "share", "advert", "form", "notice", "menu") if chance(0.3)]
    rng.shuffle(above)
    page = "".join([*above, article, *below, boilerplate["footer"]() if chance(0.8) else ""])
    for wrapper in ("<div>", "<div class=wrapper>", "<form method=post>"):
        page = f"{wrapper}{page}</{wrapper[1:].split()[0].rstrip('>')}>" if chance(0.12) else page
    return f"<!DOCTYPE html><html><head><title>{prose(1, 9)}</title></head><body>{page}</body></html>"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = PageTrees()
        for seed in batch.column("id").to_pylist():
            trees.add(compose_page(random.Random(seed)))
        held = np.concatenate([[0], np.cumsum([MARK in (t or "") for t in trees.text])])
        holds = held[np.array(trees.last)] > held[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(list(trees.features().astype(np.float64))), pa.array(holds.astype(np.float64))], ["features", "label"])


def train_extractor(spark: SparkSession, pages: int = TRAINING_PAGES, trees: int = TREES, depth: int = DEPTH) -> TreeModel:
    """Learn from ``pages`` composed pages; the same numbers give the same pages."""
    shared_root(spark)
    examples = spark.range(0, pages, 1, 8).mapInArrow(_examples, "features array<double>, label double")
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(examples.select(array_to_vector("features").alias("features"), "label"))
    path = work_dir(spark, "page-model")
    boosted.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    first = nodes.groupby("treeID")["id"].transform("size").groupby(nodes["treeID"]).first().cumsum().shift(fill_value=0)
    base, own = nodes["treeID"].map(first).to_numpy(), np.arange(len(nodes))
    inner = nodes["leftChild"].to_numpy() >= 0
    return TreeModel(
        feature=np.array([max(0, s["featureIndex"]) for s in nodes["split"]]),
        threshold=np.array([s["leftCategoriesOrThreshold"][0] if i else 0.0 for s, i in zip(nodes["split"], inner, strict=True)]),
        left=np.where(inner, base + nodes["leftChild"], own),
        right=np.where(inner, base + nodes["rightChild"], own),
        value=nodes["prediction"].to_numpy() * np.array(boosted.treeWeights)[nodes["treeID"]],
        roots=first.to_numpy(),
        depth=depth,
    )


def main_texts(pages: list[str | None], model: TreeModel) -> list[str]:
    """The article of each page, one line for each block."""
    trees, starts = PageTrees(), []
    for page in pages:
        starts.append(len(trees.parent))
        trees.add(page or "")
    keep = likeliest(model.odds(trees.features()), np.array(trees.parent), np.array(trees.last), np.array(trees.depth))
    return ["\n".join(t for t, k in zip(trees.text[a:b], keep[a:b], strict=True) if k and t) for a, b in zip(starts, [*starts[1:], len(keep)], strict=True)]


def extract_main_text(pages: DataFrame, model: TreeModel, html_column: str = "html") -> DataFrame:
    """Return ``row`` (the page's columns but the HTML), ``text`` and ``n_chars``, its number of characters.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms
    and reader comments. Character references are decoded. White space within a block becomes one
    space, blocks are joined by line feeds, and nothing is cut from an article, however long.
    A null or empty page, or one without an article, gives an empty text. Equal rows give equal
    rows, an empty table an empty one. Other columns pass through in ``row``, whatever their names.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    others = F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != html_column])
    rows = pages.select(others.alias("row"), pages[html_column].cast("string").alias("html"))
    return rows.mapInArrow(_extracted(shared), f"row {rows.schema['row'].dataType.simpleString()}, text string, n_chars long")


def _extracted(shared) -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "html"):
            found = main_texts(batch.column("html").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["row", "text", "n_chars"])

    return extract
