"""Main text of web pages by tag-path ratios.

The blocks of a page are grouped by their path of tags from the root.  Paths whose blocks
have much text and punctuation on average are content; the element around most of that
content is the article, and its blocks, short ones included, are the page's text.  If it
stands in an element marked as article or main, all blocks of that element are; if not,
sections beside it that have content belong to the text too, however short they are.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read

#: Elements whose content is not markup, comments, tags and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>|<[!?][^>]*>""",
    re.I | re.S)
#: A comment or raw element that the page never ends.
UNCLOSED = re.compile(r"<!--(?!.*-->\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b(?!.*</\1\s*>\Z)", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr link meta input source track area col embed param base".split())
#: Elements that hold no article text.
NEVER = frozenset("nav footer aside form button select head menu dialog object audio video canvas".split())
#: Words in the class, id or role of such elements.
NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments commentlist "
                  "consent cookie cookies copyright disclaimer discussion disqus dropdown footer gdpr masthead menu modal nav "
                  "navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related reply "
                  "replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar "
                  "topbar widget widgets".split())
#: After these, a word in a name says what an element has or lacks, not what it is.
ABOUT = frozenset("has with no without is".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: An opening tag ends open elements of these kinds, up to the nearest element of the second kind.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


def _is_boilerplate(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in NEVER or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if HIDDEN.search(attributes):
        return True
    for match in NAMED.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
            if any(word in NAMES and (k == 0 or words[k - 1] not in ABOUT) for k, word in enumerate(words)):
                return True
    return False


class Page:
    """The elements and text blocks of a page, read in time that grows with its length only, however bad its markup.

    Elements are numbered in page order, so that an element comes after those around it; 0 is the root.  ``paths`` has
    a number for each path of tags, and ``blocks`` holds ``(element, text, linked)``, ``linked`` being the number of
    characters inside links.  Blocks in menus, forms and the like are left out.
    """

    def __init__(self, page: str) -> None:
        self.parents, self.tags, self.paths = [0], [""], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._hidden, self._marked = [False], [False]
        self._known_paths: dict[tuple[int, str], int] = {}
        self._open, self._places = [0], defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self._read(page)

    def _close_block(self) -> None:
        if self._parts:
            text = " ".join(html.unescape("".join(self._parts)).split())
            if text and not self._hidden[self._open[-1]]:
                self.blocks.append((self._open[-1], text, self._linked))
            self._parts, self._linked = [], 0

    def _close_down_to(self, size: int) -> None:
        while len(self._open) > size:
            self._places[self.tags[self._open.pop()]].pop()

    def _last(self, tag: str) -> int:
        """Where the innermost open element of a kind stands, 0 if there is none."""
        return self._places[tag][-1] if self._places[tag] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if self.tags[self._open[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            self._close_down_to(len(self._open) - 1)
        kinds, borders = ENDS.get(tag, ((), ()))
        border = max(map(self._last, borders), default=0)
        while (last := max(map(self._last, kinds), default=0)) > border:
            self._close_down_to(last)
        if attributes.endswith("/"):
            return
        parent, number = self._open[-1], len(self.tags)
        self._hidden.append(self._hidden[parent] or _is_boilerplate(tag, attributes, self._marked[parent]))
        self._marked.append(self._marked[parent] or tag in ("article", "main"))
        self.paths.append(self._known_paths.setdefault((self.paths[parent], tag), len(self._known_paths) + 1))
        self.parents.append(parent)
        self.tags.append(tag)
        self._places[tag].append(len(self._open))
        self._open.append(number)

    def _read(self, page: str) -> None:
        last, in_link, tail = 0, False, True
        # No tag ends behind the last '>', so no search for the end of one runs through the rest of the page in vain.
        size = page.rfind(">") + 1
        for match in MARKUP.finditer(page, 0, size):
            if match.start() > last:
                self._parts.append(page[last:match.start()])
                self._linked += in_link * (match.start() - last)
            last = match.end()
            tag = (match["tag"] or "").lower()
            if last == size and not tag:
                tail = not UNCLOSED.match(match[0])
            if tag == "a":
                in_link = not match["end"]
            if not tag or tag in INLINE:
                continue
            if tag in ("br", "hr"):
                self._parts.append(" ")
                continue
            self._close_block()
            if not match["end"]:
                self._start(tag, match["attributes"])
            elif self._last(tag):
                self._close_down_to(self._last(tag))
        if tail:
            self._parts.append(page[last:])
        self._close_block()

    def inside(self, element: int) -> list[bool]:
        """For every element whether it is ``element`` or stands in it."""
        found = [False] * len(self.tags)
        for k in range(element, len(found)):
            found[k] = k == element or found[self.parents[k]]
        return found

    def around(self, element: int) -> list[int]:
        """``element`` and all around it, from the inside out."""
        found = [element]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty for a null or empty page."""
    read = Page(page or "")
    found, parents, paths = read.blocks, read.parents, read.paths
    if not found:
        return ""
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for element, text, linked in found:
        for k, x in enumerate((1, max(0, len(text) - 2 * linked), len(PUNCTUATION.findall(text)))):
            sums[paths[element]][k] += x
    # Text and punctuation for each block of a path, fused by their product on a logarithmic scale.
    ratios = {path: math.log1p(size / n) * math.log1p(marks / n) for path, (n, size, marks) in sums.items()}
    raw = [ratios[paths[element]] for element, _, _ in found]
    smooth = [sum(raw[max(0, k - 1):k + 2]) / len(raw[max(0, k - 1):k + 2]) for k in range(len(raw))]
    threshold = 0.5 * sum(smooth) / len(smooth)
    content = set()
    own = [0] * len(parents)
    for (element, text, _), value in zip(found, smooth):
        if value >= threshold and ratios[paths[element]] >= threshold:
            content.add(element)
            own[parents[element]] += len(text)
    if not content:
        return " ".join(text for _, text, _ in found)
    weight = own.copy()
    for k in range(len(parents) - 1, 0, -1):
        weight[parents[k]] += weight[k]
    # From the element with most content of its own, up as long as more content comes in.
    article = max(range(len(own)), key=lambda k: (own[k], -k))
    for holder in read.around(article):
        if weight[holder] > 1.05 * weight[article]:
            article = holder
    above = read.around(article)
    for mark in ("article", "main"):
        marked = next((element for element in above if read.tags[element] == mark), None)
        if marked is not None:
            inside = read.inside(marked)
            return " ".join(text for element, text, _ in found if inside[element])
    # Sections beside the article, or beside an element around it, that have content.
    inside, above = read.inside(article), set(above)
    section = list(range(len(parents)))
    for k in range(1, len(parents)):
        if k not in above and parents[k] not in above:
            section[k] = section[parents[k]]
    sections = {section[element] for element in content if element not in above}
    return " ".join(text for element, text, linked in found
                    if inside[element] or read.tags[element] == "h1" and parents[element] in above
                    or 2 * linked <= len(text) and section[element] in sections or element in content)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the html replaced by its main ``text``; other columns and repeated rows stay as they are."""
    kept = [c for c in pages.columns if c not in (html_column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(x.as_py()) for x in batch.column(len(kept))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, html_column).mapInArrow(run, schema)


def html_text_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    found = extract_text(read(spark, root, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
