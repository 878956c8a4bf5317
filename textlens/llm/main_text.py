"""Extract the main text of web pages by the density of text in their elements."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textlens.llm.common import map_texts

#: Elements that begin and end a block of text; all others run on in their line.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of the listed elements begins.
ENDED_BY = {
    "p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "head": {"body", *BLOCKS}}
UNFINISHED = re.compile("<[a-zA-Z/!?]")
#: An end tag inside a table cell closes nothing outside that cell.
CELLS = {"td", "th"}

#: Elements whose content is never part of a page's text.
UNSEEN = frozenset("""
    audio canvas head iframe math noframes noscript object script style svg template title video""".split())
#: Elements and ARIA roles for what surrounds an article.
AROUND = frozenset("aside button datalist dialog footer form header menu nav output select textarea".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and identifiers that mark what surrounds an article.
NAMES = frozenset("""
    ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promoted promotion related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar""".split())
#: Names that mark only as a whole, since articles have headers of their own.
WHOLE_NAMES = frozenset(["header", "page-header", "site-header", "site-info"])
#: Words that turn a name around: ``with-sidebar`` is the page beside the sidebar.
TURNED = frozenset(["has", "no", "with", "without"])


@lru_cache(maxsize=10_000)
def _marks(names: str) -> bool:
    """Whether class names or an identifier say that an element surrounds an article."""
    for name in names.lower().split():
        words = set(re.split("[^a-z]+", name))
        if name in WHOLE_NAMES or (words & NAMES and not words & TURNED):
            return True
    return False


def _surrounds(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in AROUND or attrs.get("role") in ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return tag not in ("html", "body", "main") and any(_marks(attrs.get(k) or "") for k in ("class", "id"))


class _Elements(HTMLParser):
    """The block elements of a page in the order of their start tags, and its pieces of text.

    ``parents``, ``names`` and ``tags`` (how many tags an element has of its
    own) describe the elements; ``pieces`` are [element, text, characters in
    links], one for each stretch of text between two block tags.
    """

    def __init__(self, html: str, whole: bool):
        super().__init__(convert_charrefs=True)
        self.whole = whole          # keep what surrounds the article
        self.parents, self.names, self.tags = [-1], ["html"], [1]
        self.pieces: list[list] = [[0, [], 0]]
        self.open = [("html", 0, True)]     # name, block element, whether its text counts
        self.link = 0                       # number of open elements at the start of the open link
        end = html.rfind(">") + 1
        cut_off = UNFINISHED.search(html, end)      # a tag without an end is no text
        self.feed(html[:cut_off.start()] if cut_off else html)
        if not self.rawdata.startswith("<!--"):     # a comment without an end hides the rest
            self.close()

    def handle_starttag(self, tag, attrs):
        while tag in ENDED_BY.get(self.open[-1][0], ()):
            self._end(len(self.open) - 1)
        _, block, counts = self.open[-1]
        if tag == "br":
            self.handle_data("\n")
            return
        self.tags[block] += tag not in BLOCKS
        if tag == "a":
            self.link = len(self.open)
        attrs = dict(attrs)
        kept = counts and tag not in UNSEEN and (self.whole or not _surrounds(tag, attrs))
        if tag == "header" and counts and any(name == "article" for name, _, _ in self.open):
            kept = True                     # its headings count, see handle_data
        if tag in BLOCKS:
            self.parents.append(block)
            self.names.append(tag)
            self.tags.append(1)
            block = len(self.names) - 1
            self.pieces.append([block if tag not in VOID else self.open[-1][1], [], 0])
        if tag not in VOID and (tag in BLOCKS or not kept):
            self.open.append((tag, block, kept))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)    # "<div/>" is a start tag in HTML

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = 0
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                self._end(i)
                return
            if (name in CELLS and tag not in ("table", "tr", "tbody", "thead", "tfoot")) or (
                    name in BLOCKS and tag not in BLOCKS):
                return

    def _end(self, i: int):
        del self.open[i:]
        if self.link > i:
            self.link = 0
        self.pieces.append([self.open[-1][1], [], 0])

    def handle_data(self, data):
        name, _, counts = self.open[-1]
        if not counts or (not self.whole and name not in HEADINGS and any(n == "header" for n, _, _ in self.open)):
            return
        piece = self.pieces[-1]
        piece[1].append(data)
        if self.link:
            piece[2] += len(data)


def _content(page: _Elements) -> list[str]:
    """The pieces of text in the densest part of a page."""
    n = len(page.names)
    texts = [" ".join("".join(parts).split()) for _, parts, _ in page.pieces]
    own = [0] * n
    for (element, _, linked), text in zip(page.pieces, texts, strict=True):
        own[element] += max(len(text) - linked, 0)
    chars, tags = own.copy(), page.tags.copy()
    sums = [c / t for c, t in zip(own, page.tags, strict=True)]
    for i in range(n - 1, 0, -1):           # children come after their parent
        up = page.parents[i]
        chars[up] += chars[i]
        tags[up] += tags[i]
        sums[up] += chars[i] / tags[i]
    density = [c / t for c, t in zip(chars, tags, strict=True)]
    best = sums.index(max(sums))            # the outermost of equals
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    articles = [i for i in path if page.names[i] == "article"]
    if articles:
        path = path[path.index(articles[-1]):]
    least = min(density[i] for i in path if i or len(path) == 1)
    # Besides the densest element, what stands beside its path to the body and is no thinner than that path.
    kept, above = [False] * n, set(path[1:])
    for i in range(n):
        kept[i] = i == path[0] or (i > 0 and kept[page.parents[i]]) or (
            i not in above and page.parents[i] in above and density[i] >= least
            and (not articles or page.names[i] == "article"))
    found: list[str] = []
    follows = False
    for (element, _, linked), text in zip(reversed(page.pieces), reversed(texts), strict=True):
        if not text:
            continue
        inside = kept[element] or (not articles and (
            (page.names[element] in HEADINGS and page.parents[element] in above and follows)
            or (element in above and len(text) - linked >= least)))
        if inside:
            found.append(text)
        follows = inside
    return found[::-1]


def main_text(html: str) -> str:
    """The article of a page without what surrounds it, one line for each block.

    Every element has a density: its characters outside links for each of its
    tags.  The element whose children's densities have the greatest sum holds
    the article.  Elements beside its path up to the body belong to it if they
    are as dense as the thinnest element of that path; so do headings right
    above such text.  An ``article`` element around the densest element is
    taken whole.  Menus, headers, footers, sidebars, notices, adverts, forms
    and readers' comments are known by their tags, roles and names and left
    out beforehand; where they would leave nothing, only the densities decide.
    """
    return "\n".join(_content(_Elements(html, whole=False)) or _content(_Elements(html, whole=True)))


def extract_main_text(pages: DataFrame, carry=("page_id", "url")) -> DataFrame:
    """The ``carry`` columns of ``pages``, the main ``text`` of each whole ``html`` and its length ``n_chars``.

    Null and empty pages, and pages without text, have an empty text; text
    without any markup is an article.  Pages of any length are read whole.
    Repeated rows stay, a carried column ``text`` or ``n_chars`` is replaced,
    and an empty table gives an empty one.
    """
    def compute(pages: list[bytes]):
        texts = [main_text(page.decode()) for page in pages]
        return texts, [len(text) for text in texts]

    return map_texts(pages, [("text", T.StringType(), pa.string()), ("n_chars", T.LongType(), pa.int64())],
                     compute, carry, column="html")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all crawled web pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
