"""The main text of web pages by composite text density.

A page's elements form a tree. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments are recognized by element
name, role, class or id and take no part. Headings, paragraphs and other text
elements are never judged by such names, and inside an article ids don't count. A
form, role, class or id doesn't exclude an element around an article or main element
or, on pages that have neither, around most of the text, since page wrappers have
such names too; there, density decides. An article that is itself named so, such as a reader comment,
doesn't count for this.

Every element that takes part gets a density: characters per tag, adjusted by the
share of characters and tags in links. The element whose children have the largest
sum of densities is the core of the text. It is often just the longest section, so
the text is the whole article element around it. Without one, the headings,
paragraphs, lists and sections beside the core and beside the elements around it
belong to it, unless they are mostly links. The smallest density on the path from
the core up to the body is the threshold that other parts of the page must reach to
count as text too.

Blocks are separated where a block-level element begins or ends. A null or
empty page, or one without such text, gives an empty text. Unclosed and
misplaced tags are tolerated. Equal sums go to the outer element.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import table_path

_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][^\s/>]*))", re.I)
_VALUE = re.compile(r"[^>=]*(>|=\s*[\"']?)")
_UNREAD = {name: re.compile(rf"</{name}\s*>", re.I)
           for name in "script style noscript template textarea svg iframe title".split()}
_HINTS = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
SKIPPED = frozenset("head nav footer aside button select menu dialog object canvas".split())
SKIPPED_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that say where such a part is or how it is built. Any other word makes the name one of a topic.
PLAIN_HINTS = frozenset(
    "area author bar block body bottom box button buttons center column container content fixed form global group "
    "header inner item items left link links list main mobile outer overlay page panel primary right secondary "
    "section site slot sticky text title top unit wrap wrapper".split())
NAMED = frozenset("div section article ul ol dl table form span ins details fieldset center header".split())
# What a text is made of, other than elements that lay out a page.
TEXT_PARTS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre section table ul".split())
# An opening tag ends these open elements, up to the nearest of the scopes.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_P_SCOPE = {"td", "th", "table", "button", "li", "div", "article", "section", "body"}


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes an element, lower-case name and attributes of
    every tag. Comments, declarations and elements that aren't text have no name.

    A quote opens a value only after an equals sign and only if it is closed
    again. Every character is read a bounded number of times."""
    at, last = 0, page.rfind(">")
    closed = {'"', "'"}  # quotes that still occur further on
    while (m := _TAG.search(page, at)) and m.start() < last:
        if m[3] is None:
            end = page.find("-->", m.end()) if m[1] else page.find(">", m.end())
            at = len(page) if end < 0 else end + (3 if m[1] else 1)
            yield m.start(), at, False, "", ""
            continue
        at = m.end()
        while (value := _VALUE.match(page, at)) and value[1] != ">":
            at, quote = value.end(), value[1][-1]
            if quote in closed:
                end = page.find(quote, at)
                if end < 0:
                    closed.remove(quote)
                else:
                    at = end + 1
            elif quote == "=":  # a bare value ends at a space and may hold more equals signs
                while at < len(page) and not page[at].isspace() and page[at] != ">":
                    at += 1
        end = value.end() if value else len(page)  # a tag that never ends takes the rest, as in browsers
        name, attributes, at = m[3].lower(), page[m.end():end - 1], end
        if name in _UNREAD and not m[2]:
            close = _UNREAD[name].search(page, end)
            name, at = "", close.end() if close else len(page)
        yield m.start(), at, bool(m[2]), name, attributes


def _marks_other_parts(name: str) -> bool:
    """Whether a class, id or role such as ``site-footer`` or ``adBox`` is that of a
    part beside the text. ``social-impact`` isn't: all its words must be known."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    return not SKIPPED_HINTS.isdisjoint(words) and all(w in SKIPPED_HINTS or w in PLAIN_HINTS for w in words)


class _Tree:
    """Elements in page order, so that a parent comes before its children."""

    def __init__(self, page: str):
        self.parent, self.name, self.skipped = [-1], ["html"], [False]
        self._named = [False]  # by a form, role, class or id that often marks other parts than the text
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text, self._text_node = [0], [], 0
        end = 0
        for start, after, closes, name, attributes in _tags(page):
            if start > end:
                self._add_text(page[end:start])
            end = after
            if name:
                if name in BLOCKS:
                    self._end_block()
                elif name == "br":
                    self._text.append(" ")
                if closes:
                    self._close({name}, set())
                else:
                    self._start(name, attributes)
        if end < len(page):
            self._add_text(page[end:])
        self._end_block()
        self._skip_named()

    def _add_text(self, text: str) -> None:
        if not self._text:
            self._text_node = self._open[-1]
        elif self._open[-1] < self._text_node:
            self._text_node = self._open[-1]
        self._text.append(html.unescape(text) if "&" in text else text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and not self.skipped[self._text_node]:
            self.blocks.append((self._text_node, text))
        self._text = []

    def _skip_named(self) -> None:
        """Skips named elements, except around an article or, on pages without one, most of the text."""
        n = len(self.parent)
        chars = [0] * n
        for k, text in self.blocks:
            chars[k] += len(text)
        article = [name in ("article", "main") and not named for name, named in zip(self.name, self._named)]
        for k in range(n - 1, 0, -1):
            if not self.skipped[k]:
                chars[self.parent[k]] += chars[k]
                article[self.parent[k]] |= article[k]
        for k in range(1, n):
            named = self._named[k] and self.name[k] not in ("article", "main")
            self.skipped[k] |= self.skipped[self.parent[k]] or (
                named and not article[k] and (article[0] or 2 * chars[k] <= chars[0]))
        self.blocks = [(k, text) for k, text in self.blocks if not self.skipped[k]]

    def _close(self, names: set[str], scopes: set[str]) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            name = self.name[self._open[k]]
            if name in names:
                del self._open[k:]
                return
            if name in scopes:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name in _ENDS:
            self._close(*_ENDS[name])
        elif name in BLOCKS:
            self._close({"p"}, _P_SCOPE)
        parent = self._open[-1]
        skipped = self.skipped[parent] or name in SKIPPED
        named = name == "form"
        if not skipped and (name == "header" or name in NAMED and attributes):
            in_article = any(self.name[k] in ("article", "main") for k in self._open)
            skipped = name == "header" and not in_article
            for m in _HINTS.finditer(attributes):
                # Inside an article, ids are often the titles of its sections.
                if not (in_article and m[1].lower() == "id"):
                    named = named or any(map(_marks_other_parts, (m[2] or m[3] or m[4] or "").split()))
        if name not in BLOCKS and name != "a" and skipped == self.skipped[parent] and not named:
            return  # phrases, such as bold words, belong to the block around them
        self.parent.append(parent)
        self.name.append(name)
        self.skipped.append(skipped)
        self._named.append(named)
        if name not in VOID:
            self._open.append(len(self.parent) - 1)


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Composite text density; counts of zero act as one in denominators."""
    if not chars:
        return 0.0
    base = math.log(chars / max(1, chars - link_chars) * link_chars + link_share * chars + math.e)
    ratio = chars / max(1, link_chars) * tags / max(1, link_tags)
    return chars / tags * max(0.0, math.log(ratio)) / max(1.0, math.log(base) if base > math.e else 1.0)


def _around(tree: _Tree, core: int, chars: list[int], link_chars: list[int]) -> tuple[set[int], set[int]]:
    """The elements that belong to the text around its core, and those of which only
    the text directly inside does."""
    path = [core]
    while path[-1] > 0 and tree.name[path[-1]] != "body":
        if tree.name[path[-1]] == "article":
            return {path[-1]}, set()
        path.append(tree.parent[path[-1]])
    path = set(path[:-1])
    # A wrapper around a single part, such as a div around a paragraph, is like that part.
    part = [name in TEXT_PARTS for name in tree.name]
    for k in range(len(part) - 1, 0, -1):
        p = tree.parent[k]
        part[p] = part[p] or part[k] and chars[k] == chars[p]
    return {core} | {k for k in range(1, len(part)) if tree.parent[k] in path and k not in path and part[k]
                     and 3 * link_chars[k] <= chars[k]}, path


def main_text(page: str | None) -> str:
    """The blocks of the page's main text, joined by an empty line."""
    tree = _Tree(page or "")
    if not tree.blocks:
        return ""
    n = len(tree.parent)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for k in range(1, n):
        in_link[k] = in_link[tree.parent[k]] or tree.name[k] == "a"
        tags[k] = not tree.skipped[k]
        link_tags[k] = tags[k] and tree.name[k] == "a"
    own = [0] * n
    for k, text in tree.blocks:
        own[k] += len(text)
        chars[k] += len(text)
        link_chars[k] += len(text) * in_link[k]
    for k in range(n - 1, 0, -1):
        p = tree.parent[k]
        chars[p] += chars[k]
        tags[p] += tags[k]
        link_chars[p] += link_chars[k]
        link_tags[p] += link_tags[k]
    share = link_chars[0] / chars[0]
    density = [_density(chars[k], max(1, tags[k]), link_chars[k], link_tags[k], share) for k in range(n)]
    total = [_density(own[k], 1, own[k] * in_link[k], in_link[k], share) for k in range(n)]
    for k in range(n - 1, 0, -1):
        total[tree.parent[k]] += density[k]
    best = max(range(n), key=lambda k: (total[k], -k))
    threshold, k = density[best], best
    while k > 0 and tree.name[k] != "body":
        threshold, k = min(threshold, density[k]), tree.parent[k]
    # The core of every dense part: the largest sum below each dense element.
    core = list(range(n))
    for k in range(n - 1, 0, -1):
        p = tree.parent[k]
        if total[core[k]] > total[core[p]]:
            core[p] = core[k]
    chosen = [False] * n
    for k in range(n):
        if chars[k] and density[k] >= threshold:
            chosen[core[k]] = True
    whole, direct = _around(tree, best, chars, link_chars)
    for k in range(n):
        chosen[k] = chosen[k] or k in whole or k > 0 and chosen[tree.parent[k]]
    return "\n\n".join(text for k, text in tree.blocks if chosen[k] or k in direct)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length
    ``n_chars`` in code points, one row per page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.selectExpr("cast(page_id AS long) page_id", "cast(url AS string) url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def main_text_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
