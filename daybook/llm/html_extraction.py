"""Extract the main text of web pages by the text carried on each tag path.

A page becomes a list of text blocks, each with the path of block elements from the root to it. Inline
markup does not change the path, so the paragraphs of an article share one. Elements that by their name or
label hold no article text, such as menus, notices, forms or reader comments, are left out. For each path
the amounts of text and of punctuation per block are taken: long sentences mark content, short labels mark
menus. Both ratios are smoothed over neighbouring blocks and multiplied. The path with the most weight is
the article's; paths whose score comes near to it are content as well, and so is what stands in the same
section, such as headings and short paragraphs. An element declared to be the article is kept whole. Without
one, headings and lists between content, or directly before it, are kept too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from daybook.llm.arrow_text import with_results

#: A comment, a declaration or a tag. As in browsers, a quote opens a value only right after `=`, and a tag that never ends is dropped.
PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|
    <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.DOTALL | re.VERBOSE)
LABEL = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")
#: Elements whose content is not markup.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp")
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside their block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav footer aside form button select option menu dialog svg canvas object audio video head".split())
#: Names in class, id and role that mark such parts. Only whole names count: `with-sidebar` is no sidebar.
ASIDE_LABELS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply
    respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
    cookie-banner cookie-notice main-menu main-nav page-footer site-footer site-header""".split())
#: Words that mark such a part anywhere in a name, as in `sidebar-right`, unless one of NEUTRAL or STATES is in it as well.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    navbar navigation newsletter pagination popup promo sidebar sponsor sponsored""".split())
NEUTRAL = frozenset("body content free layout main open page text".split())
#: Such parts often hold articles of their own, and never the page's. Names that end so count as well, as in `user-comments`.
REMARKS = frozenset("comment comments disqus related replies reply respond".split())
#: Beginnings of names that tell of a part elsewhere.
STATES = frozenset("has hide is no non show with without".split())
SECTIONING = frozenset("article main".split())
#: Labels of these say nothing about their content.
UNLABELLED = SECTIONING | {"html", "body"}
HEADINGS, LISTS = frozenset("h1 h2 h3 h4 h5 h6".split()), frozenset("ul ol dl".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
SMOOTHING = np.array([0.25, 0.5, 0.25])
#: Score that a path needs, as a share of the leading path's.
LEAST_SHARE = 0.3
#: Text inside an element that is declared to be the article weighs more.
DECLARED_WEIGHT = 4

TEXT = StructType([StructField("text", StringType())])


class Paths:
    """The tag paths of a page, as numbers. Each is its parent's path and one more element, so deep pages take little memory."""

    def __init__(self) -> None:
        self.names, self.parents, self.in_list = [""], [0], [False]
        self._known: dict[tuple[int, str], int] = {}

    def below(self, parent: int, name: str, labels: list[list[str]]) -> int:
        key = parent, ".".join([name, *(w for n in labels for w in n)])
        if key not in self._known:
            self._known[key] = len(self.names)
            self.names.append(name)
            self.parents.append(parent)
            self.in_list.append(self.in_list[parent] or name in LISTS)
        return self._known[key]

    def inside(self, section: int) -> list[bool]:
        """For each path, whether it lies below `section`."""
        found = [False] * len(self.names)
        for path in range(1, len(found)):  # parents come first
            found[path] = self.parents[path] == section or found[self.parents[path]]
        return found


class Block(NamedTuple):
    path: int
    text: str
    #: Number of the declared article around the block, or else of the main element, below 0; 0 if there is none.
    article: int


class _Open(NamedTuple):
    name: str
    path: int
    aside: bool
    article: int
    #: Elements around, and this one, that are left out for their labels, as (position, the same for those further out); None if they
    #: cannot hold the article.
    marked: tuple | None


def _labels(attributes: str) -> list[list[str]]:
    """The names in an element's class, id and role, each as a list of its words."""
    if "=" not in attributes:
        return []
    names = []
    for kind, a, b, c in LABEL.findall(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1-\2", a or b or c).lower()
        names += [value] if kind.lower() == "aria-label" else value.split()
    return [words for n in names if (words := re.findall(r"[a-z]+", n))]


def _is_remark(label: list[str]) -> bool:
    return label[-1] in REMARKS and label[0] not in STATES


def _is_marked(name: str, labels: list[list[str]], inside_article: bool) -> bool:
    """Whether an element's labels say that it holds no article text."""
    if name in UNLABELLED:
        return False
    return any(_is_remark(n) or "-".join(n) in ASIDE_LABELS and not (inside_article and n == ["header"])
               or not ASIDE_WORDS.isdisjoint(n) and STATES.isdisjoint(n) and NEUTRAL.isdisjoint(n) for n in labels)


def _is_aside(name: str, inside_article: bool) -> bool:
    return name in ASIDE or name == "header" and not inside_article


def _marks_inline(name: str, attributes: str, inside_article: bool) -> bool:
    return _is_aside(name, inside_article) or _is_marked(name, _labels(attributes), inside_article)


def text_blocks(page: str, paths: Paths, around: set[int], trusted: Set[int] = frozenset()) -> Iterator[Block]:
    """Blocks of text outside of menus and the like, in page order. Unclosed tags are tolerated.

    Positions of elements that are left out for their labels, but have an article inside, are added to
    `around`. The labels of elements at the positions `trusted` are ignored.
    """
    stack = [_Open("", 0, False, 0, ())]
    opened: Counter[str] = Counter()
    endless: set[str] = set()  # inline elements that are not closed again
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text and not stack[-1].aside:
            yield Block(stack[-1].path, text, stack[-1].article)

    while at < len(page):
        piece = PIECE.search(page, at)
        if piece is None:
            parts.append(page[at:])
            break
        parts.append(page[at : piece.start()])
        at = piece.end()
        if piece[2] is None:
            continue
        name = piece[2].lower()
        if name in RAW:
            if not piece[1] and not piece[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif not piece[1] and name not in VOID and name not in endless and _marks_inline(name, piece[3], stack[-1].article != 0):
                # An inline notice is cut out up to its own end.
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                if end:
                    at = end.end()
                else:
                    endless.add(name)
            continue
        yield from block()
        if piece[1]:
            closed = not opened[name]
            while not closed:
                closed = stack[-1].name == name
                opened[stack.pop().name] -= 1
        elif name not in VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th") and stack[-1].name == name or stack[-1].name == "p":
                opened[stack.pop().name] -= 1
            top = stack[-1]
            article = top.article
            if name == "article" and article <= 0:
                article = at
            elif name == "main" and not article:
                article = -at
            labels = _labels(piece[3])
            aside, marked = _is_aside(name, top.article != 0), top.marked
            if marked is not None:
                if aside:
                    marked = None
                elif piece.start() not in trusted and _is_marked(name, labels, top.article != 0):
                    aside = True
                    marked = None if top.article or any(map(_is_remark, labels)) else (piece.start(), marked)
                elif name in SECTIONING:
                    outer = marked
                    while outer and outer[0] not in around:
                        around.add(outer[0])
                        outer = outer[1]
            opened[name] += 1
            stack.append(_Open(name, paths.below(top.path, name, labels), top.aside or aside, article, marked))
    yield from block()


def page_blocks(page: str, paths: Paths) -> list[Block]:
    """The page's text blocks; an element around the article is kept whatever its labels are."""
    around: set[int] = set()
    blocks = list(text_blocks(page, paths, around))
    if around and not any(b.article for b in blocks):
        whole = list(text_blocks(page, paths, set(), around))
        # Short teasers beside a longer text are not the article.
        if sum(len(b.text) for b in whole if b.article) > sum(len(b.text) for b in blocks):
            return whole
    return blocks


def content_blocks(blocks: list[Block], paths: Paths) -> list[Block]:
    """The blocks that hold the main text."""
    used, own = np.unique([b.path for b in blocks], return_inverse=True)
    count = np.bincount(own)
    fused = np.where([b.article != 0 for b in blocks], DECLARED_WEIGHT, 1).astype(float)
    for amounts in ([len(b.text) for b in blocks], [len(PUNCTUATION.findall(b.text)) for b in blocks]):
        ratio = 1 + (np.bincount(own, amounts) / count)[own]
        # A path needs text of its own, not only next to it.
        fused *= np.sqrt(ratio * np.convolve(np.pad(ratio, 1, mode="edge"), SMOOTHING, mode="valid"))
    weight = np.bincount(own, fused)
    lead = int(weight.argmax())
    score = weight / count
    section = paths.parents[used[lead]]
    near = paths.inside(section) if paths.names[section] not in ("", "html", "body") else [False] * len(paths.names)
    declared = {b.article for b in blocks if b.path == used[lead]} - {0}
    kept = [score[k] >= LEAST_SHARE * score[lead] or near[b.path] or b.article in declared for k, b in zip(own, blocks, strict=True)]

    def is_heading(block: Block) -> bool:
        return paths.names[block.path] in HEADINGS

    # Runs of headings and lists before content; a list that nothing of the text precedes may be a menu.
    start = 0
    for end in np.flatnonzero(kept).tolist():
        run = range(start, end)
        parts = [(is_heading(blocks[k]) or paths.in_list[blocks[k].path]) and (blocks[k].article or not declared) for k in run]
        first = max((k + 1 for k, part in zip(run, parts, strict=True) if not part), default=start)
        if first > start or not start:
            first = next((k for k in range(first, end) if is_heading(blocks[k])), end)
        kept[first:end] = [True] * (end - first)
        start = end + 1
    return [b for b, keep in zip(blocks, kept, strict=True) if keep]


def main_text(page: str | None) -> str:
    """The blocks of content, joined by line ends; empty if there are none."""
    paths = Paths()
    blocks = page_blocks(page or "", paths)
    return "\n".join(b.text for b in content_blocks(blocks, paths)) if blocks else ""


def extract_main_text(pages: DataFrame, html_column: str = "html", name: str = "main") -> DataFrame:
    """pages plus a struct column `name` with the page's main `text`.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by line ends. A NULL or empty page, and one without content, gives an empty text. Whole pages are
    read, of any length. Repeated rows get equal texts. `name` must be free in pages; all other columns
    pass through.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(t) for t in texts.to_pylist()], pa.string())]

    return with_results(pages, html_column, TEXT, name, compute)
