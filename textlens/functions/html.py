"""HTML extraction as Arrow-batched pandas UDFs.

Pages are not well-formed XML (unclosed ``<p>``, markup inside ``<script>``),
so a tolerant parser is needed: the standard library's ``html.parser``, which
treats script and style content as text, not markup, and decodes entities.
Each UDF parses one page per row; Spark sends pages to Python in Arrow
batches and runs the batches in parallel across tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.session import ship_package


class _FirstBlockLinks(HTMLParser):
    """Collect ``href`` of every ``a`` inside the first matching block."""

    def __init__(self, tag: str, css_class: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.css_class = tag, css_class
        self.depth = 0          # open ``tag`` elements inside the block
        self.done = False
        self.links: list[str] = []

    def _enters(self, tag, attrs) -> bool:
        if tag != self.tag:
            return False
        classes = next((v for k, v in attrs if k == "class"), None) or ""
        return self.css_class in classes.split()

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.depth == 0:
            if self._enters(tag, attrs):
                self.depth = 1
            return
        if tag == self.tag:
            self.depth += 1
        elif tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            if href is not None or any(k == "href" for k, _ in attrs):
                self.links.append(href if href is not None else "")

    def handle_startendtag(self, tag, attrs):
        if self.done:
            return
        if self.depth == 0:
            if self._enters(tag, attrs):
                self.done = True  # an empty block holds no links
            return
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.depth and tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True


#: Elements whose content is program or style text, not page text.
NON_TEXT_TAGS = ("script", "style", "template")


class _FirstElementText(HTMLParser):
    """Concatenate all text inside the first ``tag`` element, leaving out
    the content of script, style and template elements."""

    def __init__(self, tag: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.depth = 0
        self.found = False
        self.done = False
        self.hidden = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in NON_TEXT_TAGS and self.depth:
            self.hidden += 1
            return
        if tag != self.tag:
            return
        self.found = True
        self.depth += 1

    def handle_startendtag(self, tag, attrs):
        if not self.done and not self.found and tag == self.tag:
            self.found = True
            self.done = True

    def handle_endtag(self, tag):
        if tag in NON_TEXT_TAGS and self.hidden:
            self.hidden -= 1
        elif self.depth and tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.depth and not self.done and not self.hidden:
            self.parts.append(data)


def first_block_links_py(html: str | None, tag: str = "div",
                         css_class: str = "plain-list") -> list[str] | None:
    """Hrefs of ``a`` elements, in order, inside the first ``tag`` whose class
    list holds ``css_class``; NULL html gives NULL."""
    if html is None:
        return None
    p = _FirstBlockLinks(tag, css_class)
    p.feed(html)
    p.close()
    return p.links


def first_element_text_py(html: str | None, tag: str = "blockquote") -> str | None:
    """All text of the first ``tag`` element, pieces joined with no separator;
    NULL when the page has none."""
    if html is None:
        return None
    p = _FirstElementText(tag)
    p.feed(html)
    p.close()
    return "".join(p.parts) if p.found else None


def first_block_links(html: Column | str, tag: str = "div",
                      css_class: str = "plain-list") -> Column:
    """Column form of :func:`first_block_links_py`: ``array<string>``."""

    ship_package(SparkSession.active())

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _links(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: first_block_links_py(h, tag, css_class))

    return _links(F.col(html) if isinstance(html, str) else html)


def first_element_text(html: Column | str, tag: str = "blockquote") -> Column:
    """Column form of :func:`first_element_text_py`: ``string``."""

    ship_package(SparkSession.active())

    @F.pandas_udf(T.StringType())
    def _text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: first_element_text_py(h, tag))

    return _text(F.col(html) if isinstance(html, str) else html)
