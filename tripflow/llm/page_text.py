"""Main text of web pages: blocks of the page are labelled by a linear-chain model.

A block is the text between two block-level tags. Its features are the elements around it,
what their names say, and the look of its text. The labels to learn come from pages whose
author marked the article with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import crf
from tripflow.llm.sharing import Shared
from tripflow.sources.tables import load

# Pages the model is fitted on, at most; all others are extracted alone.
SAMPLE = 1000
_SLOTS = 1 << 14
_WIDTH = 10
_STRUCTURE = 3

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
) | set(  # formulas
    "annotation annotation-xml math menclose merror mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no text of the page.
HIDDEN = set("annotation annotation-xml head iframe noscript object script select style svg template textarea".split())
# A start tag of these ends an open element of the same group.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
ARTICLE = {"article", "main"}
# Elements, and words in class, id and role names, that hold anything but the article.
CLUTTER_TAGS = set("aside button dialog footer form header menu nav".split())
CLUTTER_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright dialog discussion disqus footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Elements nested deeper are read as if beside each other, as browsers do at some depth.
MAX_DEPTH = 200
_OPENING = re.compile(r"<!--.*?(?:-->|\Z)|<(?:[!?]|(/?)([a-zA-Z][^\s/>]*))", re.DOTALL)
_STOP = re.compile(r"[>\"']")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class TagReader:
    """Finds the tags of a page in time linear in its length, however broken it is.

    A ``>`` inside quotes ends no tag. Once a tag has no end that way, some quote is open for
    good, and from there on quotes mean nothing.
    """

    def __init__(self, html: str):
        self.html, self.last, self.quotes = html, html.rfind(">"), True

    def _end(self, at: int) -> int:
        start = at
        while self.quotes:
            stop = _STOP.search(self.html, at)
            if stop and stop[0] == ">":
                return stop.start()
            at = self.html.find(stop[0], stop.end()) + 1 if stop else 0
            self.quotes = at > 0
        return self.html.find(">", start) if start <= self.last else -1

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """(start, end, slash, name, attributes) of the next tag; comments have no name."""
        while match := _OPENING.search(self.html, at):
            at = match.end()
            if match[0].startswith("<!--"):
                return match.start(), at, "", "", ""
            end = self._end(at)
            if end >= 0:
                return match.start(), end + 1, match[1] or "", (match[2] or "").lower(), self.html[at:end]
        return None


class Element:
    """An element, how it is marked as clutter, and how much text it holds.

    A ``loose`` mark comes from a part of a name or a form; either can be around a whole page.
    ``linked`` and ``hidden`` also hold for all elements inside: part of a link, part of clutter.
    """

    __slots__ = ("name", "clutter", "loose", "around", "parent", "linked", "hidden", "size")

    def __init__(self, name: str, clutter: bool, loose: bool, around: list[Element], parent: Element | None):
        self.name, self.clutter, self.loose, self.around, self.parent = name, clutter, loose, around, parent
        self.linked = name == "a" or (parent is not None and parent.linked)
        self.hidden, self.size = False, 0


class Block:
    """Text of one block, the elements around it, and how much of it is linked."""

    __slots__ = ("text", "tags", "clutter", "linked")

    def __init__(self, text: str, tags: list[str], clutter: bool, linked: int):
        self.text, self.tags, self.clutter, self.linked = text, tags, clutter, linked


def blocks_of(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; broken markup is read as browsers do.

    An element around a large article is no clutter, whatever its name says. If no text of an
    article is left, neither is a loosely marked element that holds most of the page.
    """
    blocks: list[Block] = []
    page = Element("", False, False, [], None)
    parents: list[Element] = []
    elements: list[Element] = []  # each after the one around it
    stack: list[Element] = []
    held: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(held))).strip()
        if text:
            parent = stack[-1] if stack else page
            same = parents and parents[-1] is parent
            blocks.append(Block(text, blocks[-1].tags if same else [e.name for e in stack], False, linked))
            parents.append(parent)
            parent.size += len(text)
        held.clear()
        linked = 0

    def close(names: set[str], within: set[str]) -> None:
        """Leave the innermost open element of ``names``, unless one of ``within`` is inside."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].name in names:
                del stack[i:]
                return
            if stack[i].name in within:
                return

    at = 0
    tags = TagReader(html)
    while True:
        tag = tags.next(at)
        piece = html[at : tag[0] if tag else len(html)]
        if piece:
            held.append(piece)
            if stack and stack[-1].linked:
                linked += len(piece)
        if not tag:
            break
        _, at, end, name, attributes = tag
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            held.append(" ")
        if end:
            close({name}, set() if name not in INLINE else ENDS_PARAGRAPH)
            continue
        empty = attributes.endswith("/")
        if name in HIDDEN and not (empty and name == "svg"):
            if name == "head":
                closing = re.compile(r"</head\s*>|(?=<body\b)", re.IGNORECASE).search(html, at)
            else:
                closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if name in ENDS_PARAGRAPH:
            close({"p"}, ENDS_PARAGRAPH - {"p"})
        if name in CLOSES:
            close(CLOSES[name], {"ul", "ol", "dl", "table"})
        if name not in VOID and not empty and len(stack) < MAX_DEPTH:
            names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
            root = name in ("html", "body") or name in ARTICLE
            whole = not root and not CLUTTER_WORDS.isdisjoint(names.split())
            part = not root and not CLUTTER_WORDS.isdisjoint(_WORDS.findall(names))
            inside = any(e.name in ARTICLE for e in stack)
            usual = name in CLUTTER_TAGS and not (name == "header" and inside)
            loose = not whole and (name == "form" or not usual)
            around = stack.copy() if name in ARTICLE else []
            stack.append(Element(name, usual or part, loose, around, stack[-1] if stack else page))
            elements.append(stack[-1])
    flush()
    for element in reversed(elements):
        element.parent.size += element.size
    articles = [e for e in elements if e.name in ARTICLE]
    largest = max((e.size for e in articles), default=0)
    for article in articles:
        if 2 * article.size > largest:
            for element in article.around:
                element.clutter = False
    for element in elements:
        element.hidden = element.parent.hidden or element.clutter
    for block, parent in zip(blocks, parents):
        block.clutter = parent.hidden
    if all(b.clutter or ARTICLE.isdisjoint(b.tags) for b in blocks):
        most = sum(len(b.text) for b in blocks) / 2
        for element in elements:
            element.hidden = element.parent.hidden or (element.clutter and not (element.loose and element.size > most))
        for block, parent in zip(blocks, parents):
            block.clutter = parent.hidden
    return blocks


def block_features(blocks: list[Block], article: bool | None = None, look: bool = True) -> np.ndarray:
    """Hashed features per block, first those of the elements around it.

    ``article`` overrides whether an article element is one of them; without ``look`` the
    block's own element and text are left out.
    """
    rows = np.zeros((len(blocks), _WIDTH), np.int64)
    for row, block in zip(rows, blocks):
        inside = not ARTICLE.isdisjoint(block.tags) if article is None else article
        text = block.text
        names = [
            "any", f"article {inside}", f"clutter {block.clutter}",
        ]
        names += [
            f"own {next((t for t in reversed(block.tags) if t not in INLINE), '')}",
            f"list {'li' in block.tags}",
            f"size {min(len(text), 2000).bit_length()}",
            f"links {min(4, 4 * block.linked // len(text))}",
            f"sentence {text[-1] in '.!?…。'}", f"rights {'©' in text}",
            f"words {min(text.count(' '), 31).bit_length()}",
        ]
        names = names if look else names[:_STRUCTURE]
        row[: len(names)] = [zlib.crc32(n.encode()) % (_SLOTS - 1) + 1 for n in names]
    return rows


def fit(pages: list[str]) -> crf.LinearChain:
    """Learn from the pages that mark their article.

    Each page is also seen without its article element, with all of it inside one, and by the
    elements around alone; each time its last paragraphs follow once more as clutter. So the
    model knows unmarked articles, and clutter that reads like an article.
    """
    features, first, labels = [], [], []
    for page in pages:
        blocks = blocks_of(page)
        truth = [not b.clutter and not ARTICLE.isdisjoint(b.tags) for b in blocks]
        if any(truth):
            again = [b for b, is_text in zip(blocks, truth) if is_text][-3:]
            blocks += [Block(b.text, b.tags, True, b.linked) for b in again]
            truth += [False] * len(again)
            for article, look in product((None, False, True), (True, False)):
                features.append(block_features(blocks, article, look))
                first += [True, *[False] * (len(blocks) - 1)]
                labels += truth
    if not labels:
        return crf.fit(np.zeros((0, _WIDTH), np.int64), np.zeros(0, bool), np.zeros(0, np.int64), _SLOTS)
    return crf.fit(np.concatenate(features), np.array(first), np.array(labels, np.int64), _SLOTS, rounds=100)


def main_text(model: crf.LinearChain, pages: list[str]) -> list[str]:
    """The article's blocks of each page, joined by newlines."""
    blocks = [blocks_of(p) for p in pages]
    flat = [b for own in blocks for b in own]
    if not flat:
        return [""] * len(pages)
    first = np.zeros(len(flat) + 1, bool)
    first[np.cumsum([0, *map(len, blocks)])] = True
    kept = iter(model.best_labels(block_features(flat), first[:-1]).tolist())
    return ["\n".join([b.text for b in own if next(kept)]) for own in blocks]


def extract(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of ``pages``.

    The model is fitted on up to ``sample`` pages with an article, picked by a hash of their id,
    and only those reach the driver. Null and empty pages, and those without an article, have
    an empty text. Rows are independent.
    """
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s/>]"))
    key = F.xxhash64("page_id", "html").alias("key")
    keys = marked.select(F.xxhash64("page_id").alias("order"), key).orderBy("order", "key").limit(sample)
    chosen = marked.select(key, "html").join(F.broadcast(keys.select("key").distinct()), "key", "left_semi")
    chosen = sorted(chosen.dropDuplicates(["key"]).collect())
    shared = Shared(pages.sparkSession, fit([r.html for r in chosen]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = main_text(shared.value, [h or "" for h in part.column("html").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(list(map(len, texts)), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        apply, f"page_id {kind}, url string, text string, n_chars bigint"
    )


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the landed web pages."""
    return extract(load(spark, data_dir, "pages"))
