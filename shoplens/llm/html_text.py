"""The main text of web pages by composite text density.

Menus, adverts and the like are little text in many tags, most of it links; an
article is much text in few tags.  Each node's density is its characters per
tag, lowered by its share of links.  The node whose children's densities have
the greatest sum holds the article.  The least density on the path from there
to the body is the threshold for what lies beside it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import rolling

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Start tags that end an open element of these names.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                    "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
SCOPES = {"article", "aside", "body", "div", "footer", "header", "main", "nav", "ol", "section", "table", "ul"}
ARTICLE = {"article", "main"}
#: Elements, and words in class, id or role, that are not part of an article.
BESIDE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|"
    r"sponsored|subscribe|widget)(?:$|[\s_-])", re.I)


class Tree:
    """The page's elements in page order, and the texts with their element."""

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.beside = ["html"], [-1], [False]
        self.texts: list[tuple[int, str]] = []
        self.stack = [0]
        at = 0
        for token in TOKEN.finditer(page):
            self.text(page[at:token.start()])
            at = token.end()
            if tag := token["tag"]:
                tag = tag.lower()
                if token["end"]:
                    self.close(tag)
                else:
                    self.open(tag, token["attributes"])
        self.text(page[at:])

    def text(self, raw: str) -> None:
        if raw:
            self.texts.append((self.stack[-1], html.unescape(raw) if "&" in raw else raw))

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and tag in (self.tags[i] for i in self.stack[1:]):
            return
        ends = {"p"} if tag in CLOSES_PARAGRAPH else ENDS.get(tag, ())
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.tags[self.stack[depth]]
            if name in ends:
                del self.stack[depth:]
                break
            if name in SCOPES:
                break
        parent = self.stack[-1]
        inside = any(self.tags[i] in ARTICLE for i in self.stack)
        words = " ".join("".join(m) for m in NAMED.findall(attributes)) if attributes else ""
        self.tags.append(tag)
        self.parents.append(parent)
        self.beside.append(self.beside[parent] or tag in BESIDE or tag == "header" and not inside
                           or bool(words) and tag not in ("body", *ARTICLE) and bool(BESIDE_WORDS.search(words)))
        if tag not in INLINE:
            self.texts.append((parent, " "))
        if tag not in VOID:
            self.stack.append(len(self.tags) - 1)

    def close(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.tags[self.stack[depth]]
            if name == tag:
                if tag not in INLINE:
                    self.texts.append((self.stack[depth], " "))
                del self.stack[depth:]
                return
            if name in SCOPES and tag not in SCOPES:
                return


def densities(tree: Tree) -> tuple[list[float], list[float]]:
    """Composite text density of every element, and its children's sum."""
    n = len(tree.tags)
    characters, tags, linked, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = tree.tags[i] == "a" or in_link[tree.parents[i]]
    for i, text in tree.texts:
        if not tree.beside[i]:
            size = len(text.strip())
            characters[i] += size
            linked[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        if not tree.beside[i]:
            characters[up] += characters[i]
            linked[up] += linked[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + (tree.tags[i] == "a")
    share = linked[0] / max(1, characters[0])
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if c := characters[i]:
            base = math.log(c / max(1, c - linked[i]) * linked[i] + share * c + math.e)
            density[i] = c / max(1, tags[i]) * math.log(
                1 + c / max(1, linked[i]) * max(1, tags[i]) / max(1, links[i])) / base
        if i:
            sums[tree.parents[i]] += density[i]
    return density, sums


def main_text(page: str) -> str:
    """The article's text with one space between words and blocks."""
    tree = Tree(page)
    density, sums = densities(tree)
    best = max(range(len(sums)), key=lambda i: (sums[i], -i))
    path = [best]
    while tree.parents[path[-1]] >= 0:
        path.append(tree.parents[path[-1]])
    threshold = min(density[i] for i in path)
    root = next((i for i in reversed(path) if tree.tags[i] in ARTICLE), None)
    chosen = [False] * len(tree.tags)
    for i in range(len(chosen)):
        up = tree.parents[i]
        # Beside the article's own element only what is as dense as the path.
        chosen[i] = not tree.beside[i] and (
            i == (best if root is None else root) or up >= 0 and chosen[up]
            or root is None and up in path and i not in path and density[i] >= threshold > 0)
    if not sums[best]:
        chosen = [not b for b in tree.beside]
    return " ".join("".join(text for i, text in tree.texts if chosen[i] or text == " ").split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, which needs
    these and ``html``.

    The text has its character references decoded and one space for any white
    space.  A null or empty page, or one without an article, has an empty
    text.  Markup that breaks off or is nested wrongly is read as far as it
    goes.  Repeated rows give repeated results."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.slices(batch, "html", 4 << 20):
                texts = [main_text(page.as_py() or "") for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(extract, "page_id long, url string, text string")
