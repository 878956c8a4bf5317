"""Main text of pages whose article is known; all pages are made up for the tests."""

import random

import pytest

from textlens.llm.main_text import extract_main_text, main_text

WORDS = "the river house stone über naïve señal light of a & < 42 don't".split()


def prose(rng, least=1, most=90):
    return " ".join(rng.choices(WORDS, k=rng.randint(least, most)))


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace("é", "&eacute;")


LAYOUTS = {
    "article": """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
        <nav><ul>{links}</ul></nav><!-- <p>ad</p> --><div class="ad">Buy now</div><article>{blocks}<aside>More</aside>
        <script>var t = "</p>";</script></article><footer>&copy; us</footer></body></html>""",
    "plain elements": """<body class="has-sidebar"><div id="site-header">Site name</div><div id="menu"><ul>{links}</ul></div>
        <div class="page"><div class="post">{blocks}</div><div class="comments"><h3>Replies</h3><p>{noise}</p><p>{noise}</p></div>
        </div><div class="left sidebar"><p>{noise}</p></div><div role="alert">{noise}</div></body>""",
    "one form": """<html><body><form action="/"><input type="hidden" name="s"><ul>{links}</ul><div>{blocks}</div></form></body></html>""",
    "unnamed": "<table><tr><td><ul>{links}</ul><td><div>{blocks}</div></table>",
    "article with a header": """<main><article class="post with-comments"><header><h1>Title here</h1><p>By someone</p></header>
        {blocks}<footer>Tags</footer></article><section id="comments"><article><p>{noise}</p></article></section></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_whole(layout):
    rng = random.Random(layout)
    for _ in range(40):
        blocks = [prose(rng, 30), *[prose(rng) for _ in range(rng.randint(2, 12))]]
        end = rng.choice(["</p>", ""])      # paragraphs may lack an end tag
        page = LAYOUTS[layout].format(
            links="".join(f'<li><a href="/{i}">{prose(rng, 1, 3)}</a></li>' for i in range(rng.randint(4, 9))),
            blocks="".join(f"<p><b>{escaped(b)}</b>\n{end}" for b in blocks), noise=escaped(prose(rng, 40)))
        title = ["Title here"] if "<h1>Title" in page else []
        assert main_text(page) == "\n".join(title + blocks)


def test_parts_beside_the_densest():
    """Sections share an article though one of them is the densest; their headings stay with them."""
    rng = random.Random(1)
    sections = [[f"Part {i}", *[prose(rng, 60) for _ in range(n)]] for i, n in enumerate((2, 7, 3))]
    page = "<body><ul>" + "<li><a href='/'>x</a></li>" * 20 + "</ul><div>" + "".join(
        f"<h2>{s[0]}</h2><div>" + "".join(f"<p>{escaped(p)}</p>" for p in s[1:]) + "</div>" for s in sections) + "</div>"
    assert main_text(page) == "\n".join(line for s in sections for line in s)


def test_white_space_and_references():
    page = "<article><p>one\n\t two&nbsp;three<br>four &lt;b&gt; &#233;&eacute</p>  <p> </p><div>five<p>six</p>seven</div></article>"
    assert main_text(page) == "one two three four <b> éé\nfive\nsix\nseven"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("  \n", ""), ("no markup at all", "no markup at all"), ("<p>open", "open"), ("</div></p>text", "text"),
    ("<script>only()", ""), ("<nav>only a menu</nav>", "only a menu"), ("<a href='/'>a link</a>", "a link"),
    ("<", "<"), ("<!-- open", ""), ("<!-- <p>open", ""), ("a < b <a href='", "a < b"),
    ("text" + "<a " * 100_000, "text"), ("<p>a<td>b</table></td>c", "a\nb\nc")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + "<p>deep</p>" + "</div>" * 50_000) == "deep"
    paragraph = " ".join(WORDS[:9] * 10)
    assert main_text(f"<article><p>{paragraph}</p></article>".replace("<p>", "<p>" + "word " * 400_000)).count("word") == 400_000


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>one &amp; two</p>", "x", 9), (1, "u", "<p>one &amp; two</p>", "x", 9), (None, None, None, None, None),
            (2, None, "", "", 0)]
    schema = "page_id long, url string, html string, text string, n_chars int"
    found = extract_main_text(spark.createDataFrame(rows, schema), carry=["page_id", "url", "text"])
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", "one & two", 9), (1, "u", "one & two", 9), (None, None, "", 0), (2, None, "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
