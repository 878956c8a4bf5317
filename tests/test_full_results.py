"""Full results of document and crawl jobs, rows counted, against plain Python."""

from __future__ import annotations

import collections

from tests import plain_python as pp
from textlens.plans import corpus as C
from textlens.plans import crawl


def _key(d: dict) -> tuple:
    return d["corpus"], d["origin"], d["source_id"], d["path"]


def _rows(df) -> collections.Counter:
    return collections.Counter(map(tuple, df.collect()))


def test_lines_and_words_of_each_document(spark, tiny_dir):
    docs = pp.documents(tiny_dir)
    assert docs and _rows(C.nonempty_lines(spark, tiny_dir)) == collections.Counter(
        (*_key(d), i, line) for d in docs for i, line in enumerate(pp.lines(d["text"]), 1) if line)
    assert _rows(C.document_word_counts(spark, tiny_dir)) == collections.Counter(
        (*_key(d), len(d["text"].split())) for d in docs)
    assert _rows(C.document_frequencies(spark, tiny_dir)) == collections.Counter(
        (*_key(d), w, n) for d in docs for w, n in collections.Counter(d["text"].lower().split()).items())
    assert _rows(C.document_statistics(spark, tiny_dir)) == collections.Counter(
        (*_key(d), len(pp.lines(d["text"])), len(pp.tokens(d["text"])), len(d["text"].split()),
         len(pp.words(d["text"]))) for d in docs)
    assert _rows(C.header_stripped_text(spark, tiny_dir)) == collections.Counter(
        (*_key(d), pp.strip_header(d["text"])) for d in docs)


def test_top_words_by_language_and_characters(spark, tiny_dir):
    words, chars = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for d in pp.documents(tiny_dir):
        words[d["lang"]].update(pp.words(d["text"]))
        chars[d["corpus"]].update(pp.chars(d["text"]))
    assert _rows(C.top_words_by_language(spark, tiny_dir)) == collections.Counter(
        (lang, i, w, n) for lang, c in words.items() for i, (w, n) in enumerate(pp.ranked(c)[:10], 1))
    assert _rows(C.char_frequencies(spark, tiny_dir)) == collections.Counter(
        (name, ch, n) for name, c in chars.items() for ch, n in c.items())
    assert _rows(C.top_chars(spark, tiny_dir)) == collections.Counter(
        (name, i, ch, n) for name, c in chars.items() for i, (ch, n) in enumerate(pp.ranked(c)[:6], 1))


def test_books_and_pages_of_a_crawl(spark, small_dir):
    pages, responses = pp.latest(pp.table(small_dir, "web_pages")), pp.latest(pp.table(small_dir, "http_responses"))
    followed, status, texts = [], collections.defaultdict(collections.Counter), {}
    for request in pp.table(small_dir, "crawl_requests"):
        rid, links = request["request_id"], pp._Links()
        links.feed(pages.get(request["catalog_url"], {"html": ""})["html"])
        status[rid]["links"] = len(links.links)
        for no, href in enumerate(links.links, 1):
            url = f"https://lib.example.org/texts/plain/{href.split('/')[-2]}.txt" if "/" in href else None
            answer = responses.get(url)
            state = ("unfetched" if answer is None else "failed" if answer["status"] is None
                     else "ok" if answer["status"] == 200 else "not_ok")
            status[rid][state] += 1
            if state == "ok":
                text = (answer["content"] or b"").decode("utf-8", "replace").split("-----")[0].replace("—", "")
                followed.append((rid, no, url, len(text.split())))
                texts[url] = (min(rid, texts.get(url, (rid,))[0]), text, len(text.split()))
    assert followed and _rows(crawl.followed_books(spark, small_dir)) == collections.Counter(followed)
    assert _rows(crawl.crawled_book_texts(spark, small_dir)) == collections.Counter(
        (url, *rest) for url, rest in texts.items())
    assert _rows(crawl.crawl_link_status(spark, small_dir)) == collections.Counter(
        (rid, *[c[k] for k in ("links", "ok", "not_ok", "failed", "unfetched")]) for rid, c in status.items())

    quotes = []
    for url in {url for _, _, url in pp.manifest(small_dir)} & pages.keys():
        quote = pp._Quote()
        quote.feed(pages[url]["html"])
        text = "".join(quote.parts) if quote.found else None
        quotes.append((url, text, len((text or "").split())))
    assert quotes and _rows(crawl.page_texts(spark, small_dir)) == collections.Counter(quotes)
