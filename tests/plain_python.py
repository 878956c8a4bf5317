"""Brute-force versions of the jobs in plain Python, used as test oracles.

They read the same Parquet tables with pyarrow and compute each answer the
obvious way, one document or record at a time, with Python's own string,
regex, zip, html and json rules.  They are slow and single-process on purpose.
"""

from __future__ import annotations

import collections
import io
import json
import re
import zipfile
from datetime import datetime, timezone
from html.parser import HTMLParser

import pyarrow.parquet as pq

WORD_RE = re.compile(r"[^\W]+")
EOL_RE = re.compile(r"\r\n|\r|\n")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _top_level(name: str) -> bool:
    return name.endswith(".txt") and "/" not in name and not name.startswith(".")


def documents(data_dir: str) -> list[dict]:
    corpora = {c["corpus"]: c for c in table(data_dir, "corpora")}
    docs = []
    for f in table(data_dir, "book_files"):
        c = corpora.get(f["corpus"])
        if c is None or c["folder"] is None or not f["path"].startswith(c["folder"]):
            continue
        if not _top_level(f["path"][len(c["folder"]):]):
            continue
        raw = f["content"] or b""
        docs.append(dict(corpus=f["corpus"], lang=c["lang"], origin="folder",
                         source_id=f["file_id"], path=f["path"], raw=raw,
                         text=raw.decode("utf-8", "replace")))
    for a in table(data_dir, "archives"):
        c = corpora.get(a["corpus"])
        if c is None:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(a["content"]))
            members = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            continue
        for name, raw in members:
            if _top_level(name):
                docs.append(dict(corpus=a["corpus"], lang=c["lang"], origin="archive",
                                 source_id=a["archive_id"], path=name, raw=raw,
                                 text=raw.decode("utf-8", "replace")))
    return docs


def unreadable(data_dir: str) -> set[int]:
    out = set()
    for a in table(data_dir, "archives"):
        try:
            zipfile.ZipFile(io.BytesIO(a["content"])).infolist()
        except Exception:
            out.add(a["archive_id"])
    return out


def words(text: str) -> list[str]:
    # Python's \w less nothing: letters, digits, underscore (Unicode aware).
    return [w.lower() for w in WORD_RE.findall(text)]


def tokens(text: str) -> list[str]:
    lines = EOL_RE.split(text + "\n")[:-1]
    return [t for line in lines for t in line.split(" ")]


def chars(text: str) -> list[str]:
    return [c.lower() for c in text if c not in " \r\n"]


def lines(text: str) -> list[str]:
    if text == "":
        return []
    parts = EOL_RE.split(text)
    return parts[:-1] if parts[-1] == "" else parts


def strip_header(text: str, n: int = 8) -> str:
    return "".join(EOL_RE.split(text)[n:])


def length_class(t: str) -> str:
    n = len(t)
    return "Tiny" if n == 1 else "Small" if n <= 4 else "Medium" if n <= 9 else "Big"


def ranked(counter: dict) -> list[tuple[str, int]]:
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))


def word_frequencies(docs: list[dict]) -> dict[str, list[tuple[str, int]]]:
    per = collections.defaultdict(collections.Counter)
    for d in docs:
        per[d["corpus"]].update(words(d["text"]))
    return {c: ranked(cnt) for c, cnt in per.items()}


def lexicon_nouns(data_dir: str, rule: str) -> set[tuple[str, str]]:
    out = set()
    for r in table(data_dir, "lexicon"):
        noun = r["pos"] == "noun"
        head = r["head"] == r["word"]
        first = r["sense_rank"] == 1
        ok = {"any_sense": noun and head, "first_sense": first and noun and head,
              "first_pos": first and noun}[rule]
        if ok:
            out.add((r["lang"], r["word"]))
    return out


def language_nouns(data_dir: str) -> set[tuple[str, str]]:
    en = {p for p in lexicon_nouns(data_dir, "first_sense") if p[0] == "EN"}
    pl = {p for p in lexicon_nouns(data_dir, "first_pos") if p[0] == "PL"}
    return en | pl


def corpus_statistics(data_dir: str) -> dict[str, tuple]:
    docs = documents(data_dir)
    freqs = word_frequencies(docs)
    nouns = language_nouns(data_dir)
    out = {}
    for c in table(data_dir, "corpora"):
        name, lang = c["corpus"], c["lang"]
        mine = [d for d in docs if d["corpus"] == name]
        total = sum(len(tokens(d["text"])) for d in mine)
        ranks = freqs.get(name, [])
        top_words = [w for w, _ in ranks[:10]]
        top_nouns = [(w, n) for w, n in ranks[:100] if (lang, w) in nouns][:3]
        out[name] = (total, top_words, top_nouns)
    return out


def corpus_profile_extra(data_dir: str) -> dict[str, tuple]:
    docs = documents(data_dir)
    out = {}
    for c in table(data_dir, "corpora"):
        name = c["corpus"]
        classes = collections.Counter()
        chs = collections.Counter()
        for d in docs:
            if d["corpus"] == name:
                toks = tokens(d["text"])
                classes.update(length_class(t) for t in toks)
                chs.update(c2 for t in toks for c2 in chs_of(t))
        order = ["Tiny", "Small", "Medium", "Big"]
        class_list = [(k, classes[k]) for k in order if classes[k]]
        top6 = [ch for ch, _ in ranked(chs)[:6]]
        pl = sum(1 for ch in top6 if ch in "iaeozn" and len(ch) == 1)
        en = sum(1 for ch in top6 if ch in "etaoin" and len(ch) == 1)
        out[name] = (class_list, top6, pl, en, "Polish" if pl > en else "English")
    return out


def chs_of(token: str) -> list[str]:
    return [c.lower() for c in token]


# ---------------------------------------------------------------- crawl


class _Links(HTMLParser):
    def __init__(self):
        super().__init__()
        self.depth, self.done, self.links = 0, False, []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.done:
            return
        if self.depth == 0:
            if tag == "div" and "plain-list" in (a.get("class") or "").split():
                self.depth = 1
        elif tag == "div":
            self.depth += 1
        elif tag == "a" and "href" in a:
            self.links.append(a["href"] or "")

    def handle_endtag(self, tag):
        if self.depth and tag == "div":
            self.depth -= 1
            self.done = self.depth == 0


class _Quote(HTMLParser):
    def __init__(self):
        super().__init__()
        self.depth, self.done, self.found, self.parts = 0, False, False, []

    def handle_starttag(self, tag, attrs):
        if tag == "blockquote" and not self.done:
            self.found = True
            self.depth += 1

    def handle_endtag(self, tag):
        if tag == "blockquote" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0

    def handle_data(self, data):
        if self.depth and not self.done:
            self.parts.append(data)


def latest(rows: list[dict]) -> dict[str, dict]:
    out = {}
    for r in rows:
        if r["url"] not in out or r["fetched_at"] > out[r["url"]]["fetched_at"]:
            out[r["url"]] = r
    return out


def manifest(data_dir: str) -> list[tuple[int, int, str]]:
    out = []
    for r in table(data_dir, "page_ranges"):
        for no in range(r["first_no"], r["first_no"] + max(r["page_count"], 0)):
            out.append((r["request_id"], no, r["template"] % no))
    return out


def crawl_word_count(data_dir: str) -> dict[int, tuple]:
    pages = latest(table(data_dir, "web_pages"))
    resp = latest(table(data_dir, "http_responses"))
    page_words = {}
    for _, _, url in manifest(data_dir):
        if url in pages and url not in page_words:
            q = _Quote()
            q.feed(pages[url]["html"])
            page_words[url] = len("".join(q.parts).split()) if q.found else 0
    out = {}
    for req in table(data_dir, "crawl_requests"):
        book = 0
        page = pages.get(req["catalog_url"])
        if page is not None:
            p = _Links()
            p.feed(page["html"])
            for href in p.links:
                slug = href.split("/")[-2] if "/" in href else None
                if slug is None:
                    continue
                r = resp.get(f"https://lib.example.org/texts/plain/{slug}.txt")
                if r is not None and r["status"] == 200:
                    text = (r["content"] or b"").decode("utf-8", "replace")
                    book += len(text.split("-----")[0].replace("—", "").split())
        pw = sum(page_words.get(url, 0) for rid, _, url in manifest(data_dir)
                 if rid == req["request_id"])
        out[req["request_id"]] = (req["corpus"], book, pw, book + pw)
    return out


# ---------------------------------------------------------------- feed


def feed_records(data_dir: str) -> list[dict]:
    seen, out = set(), []
    for s in table(data_dir, "feed_snapshots"):
        if s["snapshot_id"] in seen:
            continue
        seen.add(s["snapshot_id"])
        try:
            body = json.loads(s["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for e in body["data"]:
            e = e if isinstance(e, dict) else {}
            ld = e.get("latest_data") if isinstance(e.get("latest_data"), dict) else {}
            calc = ld.get("calculated") if isinstance(ld.get("calculated"), dict) else {}
            rate = calc.get("cases_per_million_population")
            upd = e.get("updated_at")
            out.append(dict(
                snapshot_id=s["snapshot_id"], name=e.get("name"), population=e.get("population"),
                cases_per_million=None if rate is None else float(rate),
                updated_at=None if upd is None else datetime.strptime(
                    upd, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)))
    return out
