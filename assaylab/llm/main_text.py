"""Extract the main text of web pages by scoring the element tree.

Each block of text gives points for its length and its commas to the containers around it,
fewer the further up. A container's points are discounted by the share of its text that is
links. The best container is the article. Where the page marks it as such, siblings that score
well or read like prose belong to it; elsewhere all siblings do that are not mostly links. Menus, adverts, comments and the like are left out from the start.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body main article section div".split())
#: Elements that begin and end a block of text.
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote figure figcaption "
    "address details summary fieldset form nav header footer aside dialog menu head hr".split())
#: These end an open paragraph when they begin.
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LEFT_OUT = frozenset("head nav header footer aside form dialog menu".split())
#: Words in a class, id or role that name what surrounds an article.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login sidebar aside nav navigation navbar menu "
    "breadcrumb breadcrumbs header masthead footer share sharing social related recommended pagination pager toolbar widget "
    "disclaimer complementary contentinfo search".split())
#: Names of reader comments. They count as wholes: "commentary" or "responding" name a subject.
_COMMENTS = frozenset(
    "comment comments comment-list comments-list commentlist comment-body comment-content comment-form comment-respond comment-section "
    "comments-section comment-thread comments-area comments-wrapper reader-comments user-comments disqus disqus_thread disqus-thread respond".split())
#: What follows these words in a name describes the element or its subject, not what it is.
_DESCRIBES = frozenset("has with no without is category tag topic type format status".split())
_OWN_HEAD = re.compile(r"(article|entry|post|story)[^a-z]+(header|masthead)")


def _surrounds(name: str) -> bool:
    """Whether a class name, id or role is one of what surrounds an article."""
    if _OWN_HEAD.fullmatch(name):
        return False
    for word in re.split(r"[^a-z]+", name):
        if word in _DESCRIBES:
            return False
        if word in _AROUND:
            return True
    return False


def _is_around(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is left out for certain, and whether its names say that it surrounds the article."""
    if tag in _LEFT_OUT:
        return True, False
    if tag in ("html", "body") or "=" not in attributes:
        return False, False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    return not _COMMENTS.isdisjoint(names), tag not in ("article", "main") and any(map(_surrounds, names))


class _Tree:
    """Elements as parallel lists, and the blocks of text in page order."""

    def __init__(self, html: str):
        self.parent, self.tag, self.around, self.named, self._block = [-1], ["html"], [False], [False], [0]
        self._count = {"html": 1}  # open elements by tag
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self._open = [0]
        self._text: list[str] = []
        self._linked: list[str] = []
        self._links = 0
        at = 0
        for m in _TOKEN.finditer(html):
            if m.start() > at:
                self._add(html[at : m.start()])
            at = m.end()
            if m[3]:
                (self._end if m[2] else self._begin)(m[3].lower(), m[4])
        self._add(html[at:])
        self._close_block()

    def _add(self, text: str):
        self._text.append(text)
        if self._links:
            self._linked.append(text)

    def _close_block(self):
        """Blanks in a block become one space; references are decoded after the tags are gone."""
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text and not self.around[self._open[-1]]:
                linked = len(" ".join(unescape("".join(self._linked)).split()))
                self.blocks.append((self._block[self._open[-1]], text, linked))
            self._text, self._linked = [], []

    def _begin(self, tag: str, attributes: str):
        if tag == "br":
            self._add(" ")
        if tag in _BLOCKS:
            self._close_block()
            self._pop_to({"p"}, _BLOCKS - {"p"})
            if tag in _ENDS_ITSELF:
                self._pop_to(_ENDS_ITSELF[tag], {"ul", "ol", "dl", "table"})
        if tag in _VOID:
            return
        self.parent.append(self._open[-1])
        self.tag.append(tag)
        around, named = _is_around(tag, attributes)
        self.around.append(self.around[self._open[-1]] or around)
        self.named.append(named)
        self._block.append(len(self.tag) - 1 if tag in _BLOCKS else self._block[self._open[-1]])
        self._open.append(len(self.tag) - 1)
        self._count[tag] = self._count.get(tag, 0) + 1
        self._links += tag == "a"

    def _end(self, tag: str, _):
        if tag in _BLOCKS:
            self._close_block()
        self._pop_to({tag}, () if tag in _BLOCKS else _BLOCKS)

    def _pop_to(self, tags, stop):
        """Close the innermost open element named in ``tags``, unless one of ``stop`` is inside which it lies."""
        if not any(map(self._count.get, tags)):
            return
        for k in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[k]]
            if tag in tags:
                for e in self._open[k:]:
                    self._count[self.tag[e]] -= 1
                    self._links -= self.tag[e] == "a"
                del self._open[k:]
                return
            if tag in stop:
                return


    def inherited(self, value, own) -> list:
        """For each element ``own(e)``, or where that is None what its parent has; ``value`` for the root's parent."""
        out: list = []
        for e, parent in enumerate(self.parent):
            mine = own(e)
            out.append(mine if mine is not None else out[parent] if parent >= 0 else value)
        return out


def container_scores(tree: _Tree, blocks: list[tuple[int, str, int]]) -> tuple[dict[int, float], list[int]]:
    """Score of every container that holds text, and the characters of text in each element.

    A block's points go to its container in full and to each further one by half. Elements are
    numbered from the root down, so one pass from the last to the first adds up each element's share.
    """
    points, length, linked = ([0] * len(tree.tag) for _ in range(3))
    for element, text, in_links in blocks:
        points[element] += 1 + text.count(",") + len(text) / 100
        length[element] += len(text)
        linked[element] += in_links
    for e in range(len(tree.tag) - 1, 0, -1):
        parent = tree.parent[e]
        points[parent] += points[e] / 2 if tree.tag[e] in _CONTAINERS else points[e]
        length[parent] += length[e]
        linked[parent] += linked[e]
    return {e: points[e] * (1 - linked[e] / n) for e, n in enumerate(length) if n and tree.tag[e] in _CONTAINERS}, length


def _unnamed(tree: _Tree) -> list[tuple[int, str, int]]:
    """Blocks outside of what is named as surroundings.

    A name doesn't count on an element around the article itself: one that holds a main element, an article or a
    top heading, and text that outweighs all the rest of the page.
    """
    named = tree.inherited(False, lambda e: True if tree.named[e] else None)
    clear = [b for b in tree.blocks if not named[b[0]]]
    if len(clear) == len(tree.blocks):
        return clear
    score, _ = container_scores(tree, tree.blocks)
    best = max(score, key=lambda e: (score[e], -e))
    rest = max(container_scores(tree, clear)[0].values(), default=0)
    heads = [0] * len(tree.tag)
    for e in range(len(tree.tag) - 1, 0, -1):
        heads[e] += tree.tag[e] in ("article", "main", "h1")
        heads[tree.parent[e]] += heads[e]
    if named[best] and score[best] > 2 * rest:
        e = best
        while e > 0:
            tree.named[e] = tree.named[e] and bool(rest) and not heads[e]
            e = tree.parent[e]
        named = tree.inherited(False, lambda e: True if tree.named[e] else None)
    return [b for b in tree.blocks if not named[b[0]]]


def main_text(html: str) -> str:
    """Blocks of the main text, joined by two line breaks; empty if the page has none."""
    tree = _Tree(html)
    blocks = _unnamed(tree)
    if not blocks:
        return ""
    score, length = container_scores(tree, blocks)
    best = max(score, key=lambda e: (score[e], -e))
    e = best
    while e > 0:  # an article is one text, however it is divided
        e = tree.parent[e]
        if tree.tag[e] in ("article", "main"):
            best = e
    if tree.tag[best] not in ("article", "main"):
        return _with_siblings(tree, blocks, best, length)
    around = tree.parent[best]
    good = {best} | {e for e, s in score.items() if tree.parent[e] == around and s >= score[best] / 5}
    inside = tree.inherited(False, lambda e: True if e in good else None)

    def belongs(element: int, text: str, in_links: int) -> bool:
        if element == around or tree.parent[element] == around and element not in score:
            return tree.tag[element] in ("h1", "h2") or len(text) > 80 and in_links < len(text) / 4
        return inside[element]

    return "\n\n".join(text for element, text, in_links in blocks if belongs(element, text, in_links))


def _with_siblings(tree: _Tree, blocks: list[tuple[int, str, int]], best: int, length: list[int]) -> str:
    """Text of ``best`` and of all that stands beside it, of whatever size and element, but for what is mostly links."""
    around, size = tree.parent[best], length[best]
    while around > 0 and length[around] == size:  # it holds nothing else
        best, around = around, tree.parent[around]
    part_of = tree.inherited(None, lambda e: e if tree.parent[e] == around else None)
    parts: dict[int, list[tuple[str, int]]] = {}
    for k, (element, text, in_links) in enumerate(blocks):
        part = -1 - k if element == around else part_of[element]  # text that stands in no element of its own
        if part is not None:
            parts.setdefault(part, []).append((text, in_links))
    return "\n\n".join(text for part, found in parts.items() for text, _ in found
                       if part == best or 2 * sum(n for _, n in found) <= sum(len(t) for t, _ in found))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text) and ``n_chars`` (its code points) of every row.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty page,
    or one without an article, has an empty text. Repeated rows are extracted each.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read(spark, root, "pages"))
