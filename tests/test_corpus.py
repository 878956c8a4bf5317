"""Corpus jobs against brute-force Python versions on real and odd tables."""

from __future__ import annotations

import collections

import pytest

from tests import plain_python as pp
from textlens.plans import corpus as C
from textlens.sources import documents as D

DIRS = ["tiny_dir", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _key(r):
    return (r["origin"], r["source_id"], r["path"])


def test_corpus_documents(spark, data_dir):
    got = {(r.origin, r.source_id, r.path): (r.corpus, r.lang, r.text)
           for r in D.corpus_documents(spark, data_dir).collect()}
    want = {_key(d): (d["corpus"], d["lang"], d["text"]) for d in pp.documents(data_dir)}
    assert got == want


def test_unreadable_archives(spark, data_dir):
    got = {r.archive_id for r in D.unreadable_archives(spark, data_dir).collect()}
    assert got == pp.unreadable(data_dir)


def test_word_frequencies_and_top_words(spark, data_dir):
    want = pp.word_frequencies(pp.documents(data_dir))
    got = collections.defaultdict(list)
    for r in C.word_frequencies(spark, data_dir).collect():
        got[r.corpus].append((r.rank, r.word, r.n))
    for corpus, rows in got.items():
        rows.sort()
        assert [(w, n) for _, w, n in rows] == want[corpus]
        assert [rk for rk, _, _ in rows] == list(range(1, len(rows) + 1))
    assert set(got) == {c for c, v in want.items() if v}
    top = collections.defaultdict(list)
    for r in C.top_words_by_corpus(spark, data_dir).collect():
        top[r.corpus].append((r.rank, r.word, r.n))
    for corpus, rows in top.items():
        assert [(w, n) for _, w, n in sorted(rows)] == want[corpus][:10]


def test_top_words_pooled(spark, data_dir):
    pooled = collections.Counter()
    for ranks in pp.word_frequencies(pp.documents(data_dir)).values():
        pooled.update(dict(ranks))
    got = [(r.word, r.n) for r in sorted(C.top_words(spark, data_dir).collect())]
    assert got == pp.ranked(pooled)[:10]


def test_corpus_statistics(spark, data_dir):
    want = pp.corpus_statistics(data_dir)
    rows = C.corpus_statistics(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        total, top_words, top_nouns = want[r.corpus]
        assert r.total_tokens == total
        assert r.top_words == top_words
        assert [(x.word, x.n) for x in r.top_nouns] == top_nouns


def test_corpus_profile(spark, data_dir):
    stats = pp.corpus_statistics(data_dir)
    extra = pp.corpus_profile_extra(data_dir)
    rows = C.corpus_profile(spark, data_dir).collect()
    assert len(rows) == len(stats)
    for r in rows:
        classes, top6, pl, en, language = extra[r.corpus]
        assert r.total_tokens == stats[r.corpus][0]
        assert [(x["class"], x.n) for x in r.length_classes] == classes
        assert sum(x.n for x in r.length_classes) == r.total_tokens
        assert r.top_chars == top6
        assert (r.polish_score, r.english_score, r.language) == (pl, en, language)


def test_token_totals_and_histogram(spark, data_dir):
    docs = pp.documents(data_dir)
    totals = {r.corpus: (r.documents, r.tokens) for r in C.token_totals(spark, data_dir).collect()}
    hist = collections.defaultdict(dict)
    for r in C.length_histogram(spark, data_dir).collect():
        hist[r.corpus][r["class"]] = r.n
    for corpus, (ndocs, ntok) in totals.items():
        mine = [d for d in docs if d["corpus"] == corpus]
        assert ndocs == len(mine)
        assert ntok == sum(len(pp.tokens(d["text"])) for d in mine)
        assert sum(hist.get(corpus, {}).values()) == ntok


def test_document_jobs(spark, data_dir):
    docs = {_key(d): d for d in pp.documents(data_dir)}
    for r in C.document_statistics(spark, data_dir).collect():
        t = docs[(r.origin, r.source_id, r.path)]["text"]
        assert (r.lines, r.tokens, r.whitespace_words, r.words) == (
            len(pp.lines(t)), len(pp.tokens(t)), len(t.split()), len(pp.words(t)))
    for r in C.header_stripped_text(spark, data_dir).collect():
        assert r.text == pp.strip_header(docs[(r.origin, r.source_id, r.path)]["text"])
    lines = collections.defaultdict(list)
    for r in C.document_lines(spark, data_dir).collect():
        lines[(r.origin, r.source_id, r.path)].append((r.line_no, r.line))
    for k, d in docs.items():
        assert [x for _, x in sorted(lines.get(k, []))] == pp.lines(d["text"])


def test_merged_frequencies(spark, data_dir):
    want = collections.defaultdict(collections.Counter)
    for d in pp.documents(data_dir):
        want[d["corpus"]].update(pp.strip_header(d["text"]).lower().split())
    got = collections.defaultdict(dict)
    for r in C.merged_frequencies(spark, data_dir).collect():
        got[r.corpus][r.word] = r.n
    assert {c: dict(v) for c, v in want.items() if v} == dict(got)


def test_noun_rules(spark, tiny_dir):
    freqs = pp.word_frequencies(pp.documents(tiny_dir))
    langs = {c["corpus"]: c["lang"] for c in pp.table(tiny_dir, "corpora")}
    for job, rule, pool in [(C.nouns_any_sense, "any_sense", 200),
                            (C.nouns_first_sense, "first_sense", 100),
                            (C.nouns_first_pos, "first_pos", 100)]:
        nouns = pp.lexicon_nouns(tiny_dir, rule)
        got = collections.defaultdict(list)
        for r in job(spark, tiny_dir).collect():
            got[r.corpus].append((r.rank, r.word, r.n))
        for corpus, ranks in freqs.items():
            want = [(w, n) for w, n in ranks[:pool] if (langs[corpus], w) in nouns][:3]
            assert [(w, n) for _, w, n in sorted(got.get(corpus, []))] == want, (rule, corpus)


def test_noun_frequencies(spark, tiny_dir):
    freqs = pp.word_frequencies(pp.documents(tiny_dir))
    langs = {c["corpus"]: c["lang"] for c in pp.table(tiny_dir, "corpora")}
    nouns = pp.language_nouns(tiny_dir)
    got = collections.defaultdict(list)
    for r in C.noun_frequencies(spark, tiny_dir).collect():
        got[r.corpus].append((r.noun_rank, r.word, r.n))
    for corpus, ranks in freqs.items():
        want = [(w, n) for w, n in ranks if (langs[corpus], w) in nouns]
        rows = sorted(got.get(corpus, []))
        assert [(w, n) for _, w, n in rows] == want
        assert [rk for rk, _, _ in rows] == list(range(1, len(rows) + 1))


def test_vocabulary_report(spark, tiny_dir):
    docs = pp.documents(tiny_dir)
    langs = {c["corpus"]: c["lang"] for c in pp.table(tiny_dir, "corpora")}
    nouns = pp.lexicon_nouns(tiny_dir, "any_sense")
    for r in C.vocabulary_report(spark, tiny_dir).collect():
        cnt = collections.Counter()
        for d in docs:
            if d["corpus"] == r.corpus:
                cnt.update(pp.strip_header(d["text"]).lower().split())
        ranks = pp.ranked(cnt)
        assert [(x.word, x.n) for x in r.top_words] == ranks[:10]
        assert r.top_nouns == [w for w, _ in ranks[:200] if (langs[r.corpus], w) in nouns][:3]


def test_document_language_guess(spark, tiny_dir):
    docs = {_key(d): d for d in pp.documents(tiny_dir)}
    rows = C.document_language_guess(spark, tiny_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        cnt = collections.Counter(pp.chars(docs[(r.origin, r.source_id, r.path)]["text"]))
        top6 = [c for c, _ in pp.ranked(cnt)[:6]]
        assert r.top_chars == top6


def test_language_scores_and_check(spark, tiny_dir):
    extra = pp.corpus_profile_extra(tiny_dir)
    scores = {(r.corpus, r.language): r.score for r in C.language_scores(spark, tiny_dir).collect()}
    for corpus, (_, _, pl, en, language) in extra.items():
        assert scores[(corpus, "Polish")] == pl and scores[(corpus, "English")] == en
    guess = {r.corpus: r.language for r in C.language_guess(spark, tiny_dir).collect()}
    assert guess == {c: v[4] for c, v in extra.items()}
    langs = {c["corpus"]: c["lang"] for c in pp.table(tiny_dir, "corpora")}
    want = {c for c, g in guess.items()
            if (langs[c] == "EN" and g != "English") or (langs[c] == "PL" and g != "Polish")}
    assert {r.corpus for r in C.language_check(spark, tiny_dir).collect()} == want


def test_duplicate_documents(spark, odd_dir):
    import hashlib

    groups = collections.defaultdict(list)
    for d in pp.documents(odd_dir):
        groups[(d["corpus"], hashlib.sha256(d["raw"]).hexdigest())].append(_key(d))
    want = {k: (digest, len(v)) for (c, digest), v in groups.items() if len(v) > 1 for k in v}
    got = {(r.origin, r.source_id, r.path): (r.digest, r.copies)
           for r in C.duplicate_documents(spark, odd_dir).collect()}
    assert got == want and want


def test_corpus_growth(spark, odd_dir):
    import datetime
    corpora = {c["corpus"]: c for c in pp.table(odd_dir, "corpora")}
    want = collections.Counter()
    tokens = collections.Counter()
    for f in pp.table(odd_dir, "book_files"):
        c = corpora.get(f["corpus"])
        if c is None or not f["path"].startswith(c["folder"]):
            continue
        if not pp._top_level(f["path"][len(c["folder"]):]):
            continue
        m = f["modified_at"].astimezone(datetime.timezone.utc)
        key = (f["corpus"], f"{m.year:04d}-{m.month:02d}")
        want[key] += 1
        tokens[key] += len(pp.tokens((f["content"] or b"").decode("utf-8", "replace")))
    got = {(r.corpus, r.month): (r.documents, r.tokens)
           for r in C.corpus_growth(spark, odd_dir).collect()}
    assert got == {k: (want[k], tokens[k]) for k in want}


def test_noun_share(spark, tiny_dir):
    freqs = pp.word_frequencies(pp.documents(tiny_dir))
    langs = {c["corpus"]: c["lang"] for c in pp.table(tiny_dir, "corpora")}
    nouns = pp.language_nouns(tiny_dir)
    got = {r.corpus: (r.words, r.noun_words) for r in C.noun_share(spark, tiny_dir).collect()}
    want = {}
    for corpus, ranks in freqs.items():
        if ranks:
            want[corpus] = (sum(n for _, n in ranks),
                            sum(n for w, n in ranks if (langs[corpus], w) in nouns))
    assert got == want
