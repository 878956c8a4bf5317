"""HTML extraction against a tree walk over generated, well-formed pages."""

from __future__ import annotations

import html
import xml.etree.ElementTree as ET

from hypothesis import given, settings
from hypothesis import strategies as st

from textlens.functions.html import first_block_links_py, first_element_text_py

TEXT = st.text(alphabet=st.sampled_from(list("ab &<>\"'—ż")), max_size=6)
CLASSES = st.lists(st.sampled_from(["plain-list", "wide", "compact", "plain"]), max_size=3)


def _element(children):
    return st.one_of(
        st.builds(lambda c, kids: ("div", {"class": " ".join(c)} if c else {}, kids),
                  CLASSES, children),
        st.builds(lambda h, kids: ("a", {"href": h} if h is not None else {}, kids),
                  st.one_of(st.none(), TEXT), children),
        st.builds(lambda kids: ("blockquote", {}, kids), children),
        st.builds(lambda kids: ("b", {}, kids), children),
    )


NODES = st.recursive(TEXT, lambda inner: _element(st.lists(inner, max_size=3)), max_leaves=12)


def _render(node) -> str:
    if isinstance(node, str):
        return html.escape(node, quote=False)
    tag, attrs, kids = node
    a = "".join(f' {k}="{html.escape(v, quote=True)}"' for k, v in attrs.items())
    return f"<{tag}{a}>{''.join(_render(k) for k in kids)}</{tag}>"


def _first(root, pred):
    for el in root.iter():
        if pred(el):
            return el
    return None


@settings(max_examples=200, deadline=None)
@given(st.lists(NODES, max_size=4))
def test_links_and_text_match_a_tree_walk(nodes):
    page = "".join(_render(n) for n in nodes)
    root = ET.fromstring(f"<root>{page}</root>")
    block = _first(root, lambda e: e.tag == "div" and "plain-list" in e.get("class", "").split())
    want_links = [] if block is None else [
        a.get("href") for a in block.iter("a") if a is not block and "href" in a.attrib]
    assert first_block_links_py(page) == want_links
    quote = _first(root, lambda e: e.tag == "blockquote")
    want_text = None if quote is None else "".join(quote.itertext())
    assert first_element_text_py(page) == want_text
