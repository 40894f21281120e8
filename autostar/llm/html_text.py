"""The main text of web pages by composite text density.

Every block element gets a density: characters per element below it, lowered by the share
of link text. Article text sits in an element whose children are dense, so the element with the largest
sum of child densities is where the text is (Sun, Song and Liao, "DOM based content
extraction via text density", SIGIR 2011). Parts that are marked as something else than article
text are left out before anything is counted, unless they are wrappers that hold the article themselves.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from autostar.llm.words import blocks

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside button datalist dialog footer head input label menu nav noscript object option select svg template".split()
)
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open element of the same group.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a class or id, or values of a role, that mark something other than article text.
MARKED = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])"
)
#: Those of them that mark text of another kind, of which a page can have more than of its article.
OTHER_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|modal|newsletter|notices?|popup|promo\w*|related|replies|respond|"
    r"sponsor\w*|subscribe)(?=$|[\s_-])"
)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)")
#: Up to this share of link text, what a parent adds to an element is taken for text of the same article.
LINKED = 1 / 3
#: A marked element with an article in it is a wrapper from this share of the page's unlinked text on.
WRAPPED = 1 / 4
#: From this many unlinked characters on, the text directly in an element is a paragraph.
PARAGRAPH = 40
#: Kinds of elements: judged by what they hold, see _drop_marked.
PLAIN, LAYOUT, OTHER = range(3)


class _Page:
    """The block elements of a page, in page order, and the text directly in each."""

    def __init__(self) -> None:
        self.name, self.parent, self.last, self.kind = ["#page"], [0], [0], [PLAIN]
        self.texts: list[tuple[int, str]] = []
        self.chars, self.linked, self.links = [0], [0], [0]
        self.dropped: list[bool] = []

    def add(self, name: str, parent: int, kind: int) -> int:
        for values, value in ((self.name, name), (self.parent, parent), (self.last, 0), (self.kind, kind), (self.chars, 0), (self.linked, 0), (self.links, 0)):
            values.append(value)
        return len(self.name) - 1


def _parse(source: str) -> _Page:
    page, at, end = _Page(), 0, len(source)
    # Open elements: (tag, block it belongs to, whether its text is left out).
    open_: list[tuple[str, int, bool]] = [("#page", 0, False)]
    link = False

    def text(piece: str) -> None:
        _, block, out = open_[-1]
        if not out and piece:
            piece = html.unescape(piece) if "&" in piece else piece
            page.texts.append((block, piece))
            size = len(piece) - piece.count(" ")
            page.chars[block] += size
            page.linked[block] += size * link

    while at < end:
        start = source.find("<", at)
        if start < 0:
            text(source[at:])
            break
        if start > at:
            text(source[at:start])
        if source.startswith("<!--", start):
            close = source.find("-->", start + 4)
            at = end if close < 0 else close + 3
            continue
        if source.startswith(("<!", "<?"), start):
            close = source.find(">", start)
            at = end if close < 0 else close + 1
            continue
        tag = TAG.match(source, start)
        if not tag:
            text("<")
            at = start + 1
            continue
        at = tag.end()
        closing, name, rest = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        name = name.lower()
        if closing:
            if name == "a":
                link = False
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
            if name in BLOCKS:
                link = False
                page.texts.append((open_[-1][1], " "))
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(source, at)
            at = close.start() if close else end
            close_end = source.find(">", at)
            at = end if close_end < 0 else close_end + 1
            continue
        if name in BLOCKS:
            link = False
            while open_[-1][0] == "p" or (len(open_) > 1 and open_[-1][0] not in BLOCKS and any(o[0] == "p" for o in open_[-4:])):
                open_.pop()
            for i in range(len(open_) - 1, 0, -1) if name in ENDS else ():
                if open_[i][0] in ENDS[name]:
                    del open_[i:]
                    break
                if open_[i][0] in ("ul", "ol", "dl", "table"):
                    break
        _, block, out = open_[-1]
        kind = LAYOUT if name == "form" else PLAIN
        if not out:
            out = name in LEFT_OUT or name == "header" and not any(o[0] == "article" for o in open_)
            if not out and rest and name not in ("html", "body", "article", "main"):
                marks = " ".join(filter(None, (x for m in NAMES.findall(rest) for x in m))).lower()
                out = bool(HIDDEN.search(rest))
                if marks and MARKED.search(marks):
                    kind = OTHER if OTHER_TEXT.search(marks) else LAYOUT
        if name in BLOCKS or name == "br":
            page.texts.append((block, " "))
        if name in EMPTY:
            continue
        if (name in BLOCKS or kind) and not out:
            block = page.add(name, block, kind)
        if name == "a":
            link = True
            page.links[block] += not out
        open_.append((name, block, out))
    return page


def _drop_marked(page: _Page) -> None:
    """Empty the marked elements and forms, with all below them, that are not wrappers of the article.

    A wrapper holds a main element or an article element with a good part of the page's unlinked text; or it holds most of
    that text and leaves none of it outside, neither an article nor a paragraph. So a sidebar or a form is left out even if
    it is longer than the article beside it. What is marked as text of another kind needs one of the first two. Articles
    in an article are comments.
    """
    n = len(page.name)
    if not any(page.kind):
        return
    free = [c - l for c, l in zip(page.chars, page.linked)]
    whole, main, article, inside = sum(free), [False] * n, [False] * n, [False] * n
    for i in range(1, n):
        inside[i] = inside[page.parent[i]] or page.name[page.parent[i]] == "article"
    marked, within = [k != PLAIN for k in page.kind], [False] * n
    for i in range(1, n):
        up = page.parent[i]
        marked[i] |= marked[up]
        within[i] = within[up] or page.name[up] in ("article", "main")
    plain = [i for i in range(1, n) if not marked[i]]
    paragraph = any(free[i] >= PARAGRAPH for i in plain)
    named = any(page.name[i] in ("article", "main") for i in plain)
    dropped = [False] * n
    for i in range(n - 1, 0, -1):
        if page.kind[i] == OTHER and not main[i] and not (article[i] and free[i] >= WRAPPED * whole):
            dropped[i], free[i] = True, 0
            continue
        up = page.parent[i]
        free[up] += free[i]
        main[up] |= main[i] or page.name[i] == "main"
        article[up] |= article[i] or page.name[i] == "article" and not inside[i]
    for i in range(1, n):
        wrapper = main[i] or article[i] and free[i] >= WRAPPED * free[0]
        wrapper = wrapper or 2 * free[i] > free[0] and not paragraph and (within[i] or not named)
        dropped[i] |= dropped[page.parent[i]] or page.kind[i] == LAYOUT and not wrapper
        if dropped[i]:
            page.chars[i] = page.linked[i] = page.links[i] = 0
    page.texts = [(i, t) for i, t in page.texts if t == " " or not dropped[i]]
    page.dropped = dropped


def _densities(page: _Page) -> tuple[list[float], list[int], list[int]]:
    """Density of every element, and its characters and link characters with all below it."""
    n = len(page.name)
    chars, linked, links, tags = list(page.chars), list(page.linked), list(page.links), [0] * n
    for i in range(n - 1, 0, -1):
        page.last[i] = max(page.last[i], i)
        up = page.parent[i]
        chars[up] += chars[i]
        linked[up] += linked[i]
        links[up] += links[i]
        tags[up] += tags[i] + (not page.dropped or not page.dropped[i])
        page.last[up] = max(page.last[up], page.last[i])
    share, out = linked[0] / max(1, chars[0]), []
    for c, l, k, t in zip(chars, linked, links, tags):
        if not c:
            out.append(0.0)
            continue
        t = max(1, t + k)
        base = math.log(c * l / max(1, c - l) + share * c + math.e)  # at least 1
        out.append(c / t * max(0.0, math.log(c / max(1, l) * t / max(1, k))) / math.log(base + math.e - 1))
    return out, chars, linked


def main_text(source: str | None) -> str:
    """The article text of a page: character references decoded, white space runs as one space.

    Null, empty and text-free pages give an empty text; text without markup is returned whole.
    """
    if not source:
        return ""
    page = _parse(source)
    _drop_marked(page)
    density, chars, linked = _densities(page)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parent[i]] += density[i]
    for i, own in enumerate(page.chars):
        sums[i] += own - page.linked[i]  # text directly in an element is as dense as text can be
    best = max(range(len(sums)), key=lambda i: (sums[i], -i))
    # Towards the body, take in what is mostly plain text: headings, further sections.
    while best and page.name[best] not in ("article", "main"):
        up = page.parent[best]
        if linked[up] - linked[best] > LINKED * (chars[up] - chars[best]):
            break
        best = up
    return " ".join("".join(t for i, t in page.texts if best <= i <= page.last[best]).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for each of ``pages`` (page_id, url, html).

    The text is that of :func:`main_text`. Repeated rows stay repeated, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            texts = [main_text(source.as_py()) for source in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
