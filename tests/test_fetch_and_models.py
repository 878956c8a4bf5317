"""Fetching with a stand-in transport, and the learned language models."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from textlens.operators import topics
from textlens.plans import languages
from textlens.sources import fetch
from textlens.sources.documents import corpus_documents


def _fake_transport():
    # Made-up responses for the test; nested so that it is shipped by value.
    def transport(url: str, timeout: float):
        if url.endswith("0.htm") or url.endswith("2.htm"):
            return 200, f"<blockquote>{url}</blockquote>".encode(), None
        if url.endswith("4.htm"):
            return 404, b"missing", None
        return None, None, "TimeoutError: timed out"
    return transport


def test_fetch_each_url_once(spark, small_dir, scratch):
    fake_transport = _fake_transport()
    urls = fetch.crawl_urls(spark, small_dir)
    out = f"{scratch}/log"
    fetch.save_responses(fetch.fetch(urls, transport=fake_transport, concurrency=3), out)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == urls.distinct().count()
    for r in rows:
        status, body, error = fake_transport(r.url, 1.0)
        assert (r.status, r.error) == (status, error)
        assert (bytes(r.content) if r.content is not None else None) == body


def test_fetches_keep_to_their_limits(spark):
    urls = spark.range(400).select(F.concat(
        F.lit("http://host"), (F.col("id") % 4).cast("string"), F.lit("/"), F.col("id").cast("string")).alias("url"))
    urls = urls.unionByName(spark.createDataFrame([("no url at all",), (None,)], "url string"))
    rows = fetch.fetch(urls, _fake_transport(), concurrency=2, at_once=12, per_host=4).select(
        "url", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 401 and len({r.task for r in rows}) <= 12 // 2
    for host in range(4):
        assert len({r.task for r in rows if r.url.startswith(f"http://host{host}/")}) <= 4 // 2


def test_a_repeated_run_asks_only_for_what_is_missing(spark, scratch, monkeypatch):
    monkeypatch.setattr(fetch, "RESPONSES_A_ROUND", 4)
    urls = spark.createDataFrame([(f"http://host/{i}.htm",) for i in [*range(10), 0]] + [(None,)], "url string")
    asked = []

    def fetcher(fails_at):
        def run(table):
            asked.append(sorted(r.url for r in table.collect()))
            if len(asked) == fails_at:
                raise ConnectionError("made up: the run is lost")
            return fetch.fetch(table, _fake_transport())
        return run

    with pytest.raises(ConnectionError):
        fetch.fetch_missing(urls, scratch, fetcher=fetcher(3))
    assert len({u for part in asked for u in part}) == sum(map(len, asked)) == 10
    saved = {u for part in asked[:2] for u in part}
    answered = {f"http://host/{i}.htm" for i in (0, 2, 4)}      # all others time out
    asked.clear()
    log = fetch.fetch_missing(urls, scratch, fetcher=fetcher(None))
    assert {u for part in asked for u in part} == {r.url for r in urls.collect() if r.url} - (saved & answered)
    assert {r.url for r in log.where("status is not null").collect()} == answered
    assert log.where("status is not null").count() == 3


def test_long_bodies_are_not_kept():
    body = b"x" * 200_000
    assert fetch.read_body(io.BytesIO(body), 200_000) == body
    with pytest.raises(fetch.BodyTooLong):
        fetch.read_body(io.BytesIO(body), 199_999)
    # "data:" addresses are answered without any connection
    assert fetch.http_get("data:text/plain,12345", 1.0, most=4) == (None, None, f"{fetch.TOO_LONG}: more than 4 bytes")


def test_topics_part_documents_by_theme(spark):
    # Made-up texts of two themes that share a few words.
    themes = ["harbour sailor anchor voyage captain", "meadow orchard harvest plough farmer"]
    rows = [(i, " ".join([themes[i % 2]] * 8 + ["morning"])) for i in range(40)] + [(40, None), (41, "")]
    found = topics.find_topics(spark.createDataFrame(rows, "id int, text string"), k=2, iterations=40,
                               common=0.6).collect()
    assert len(found) == 2 * len(rows)
    main = {r.id: r for r in found if r.share > 0.5}
    assert set(main) == set(range(40))
    assert {main[i].topic for i in range(0, 40, 2)} != {main[i].topic for i in range(1, 40, 2)}
    for i in (0, 1):
        assert {main[j].topic for j in range(i, 40, 2)} == {main[i].topic}
        assert set(themes[i].split()) <= set(main[i].words[:5])
    assert all(r.share == 0 for r in found if r.id >= 40)


def test_topics_find_their_words_without_keeping_all_texts(spark, monkeypatch):
    # Made-up texts: "common" stands in 6 of 20 documents, "frequent" in 7, "single" in one.
    rows = [(i, " ".join(w for w, n in (("common", 6), ("frequent", 7), ("single", 1)) if i < n)) for i in range(20)]
    learned = []

    class Recorded(topics.CountVectorizer):
        def fit(self, dataset):
            learned.append((self.getMaxDF(), super().fit(dataset)))
            return learned[-1][1]

    monkeypatch.setattr(topics, "CountVectorizer", Recorded)
    topics.find_topics(spark.createDataFrame(rows, "id int, text string"), k=2, iterations=2, common=0.3)
    (most, model), = learned
    assert model.vocabulary == ["common"]
    assert most == 6    # a number of documents; for a share, Spark would first store every word


def test_language_classifier_accuracy(spark, small_dir):
    pred = languages.language_classifier(spark, small_dir)
    docs = corpus_documents(spark, small_dir).select("origin", "source_id", "path", "lang")
    scored = pred.join(docs, ["origin", "source_id", "path"]).where(
        F.col("lang").isin(*languages.LANGUAGE_CODES))
    total = scored.count()
    right = scored.where(F.col("lang") == F.col("predicted")).count()
    assert total > 0 and right >= 0.97 * total
    assert pred.where(~F.col("predicted").isin(*languages.LANGUAGE_CODES)).count() == 0


def test_letter_clusters_follow_languages(spark, small_dir):
    rows = languages.letter_profile_clusters(spark, small_dir).where(
        F.col("lang").isNotNull()).groupBy("lang", "cluster").count().collect()
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r.lang, []).append(r["count"])
    # each configured language falls almost entirely into one cluster
    for counts in by_lang.values():
        assert max(counts) >= 0.9 * sum(counts)


def test_profiles_count_every_script_and_keep_every_document(spark):
    from textlens.operators import classify

    # made-up texts: many Latin documents, one Greek, one without letters, one null
    rows = [(i, "abc def " * 40) for i in range(5)] + [(99, "αβγ δεζ " * 40), (100, "12 34"), (101, None)]
    docs = spark.createDataFrame(rows, "doc long, text string")
    prof = classify.letter_profiles(docs, ["doc"], min_letters=0)
    got = {r.doc: r.features.toArray() for r in prof.collect()}
    assert set(got) == {0, 1, 2, 3, 4, 99, 100, 101}
    assert abs(got[99].sum() - 1) < 1e-9 and abs(got[0].sum() - 1) < 1e-9
    assert got[100].sum() == 0 and got[101].sum() == 0 and abs(got[0] - got[99]).sum() > 1


def test_profiles_count_letters_once_in_either_case(spark):
    from textlens.operators import classify

    # made-up texts; the lower case of the first letter has a mark that is no letter
    docs = spark.createDataFrame([(1, "İZ, 3 ß Ǆ 𝒳\n"), (2, " - "), (3, None)], "doc long, text string")
    got = classify.letter_profiles(docs, ["doc"], min_letters=0).collect()
    assert {r.doc: r.n_letters for r in got} == {1: 5, 2: 0, 3: 0}
    assert [r.doc for r in classify.letter_profiles(docs, ["doc"], min_letters=5).collect()] == [1]


def test_profiles_hold_only_the_grams_of_a_document(spark, monkeypatch):
    from pyspark.ml.linalg import SparseVector

    from textlens.operators import classify

    # made-up texts; rows that are equal in all keys are one document
    texts = {1: "Żółw, 2 ŻABY i żuk", 2: "ab" * 50 + "\n𝒳y", 3: "c"}
    docs = spark.createDataFrame([*texts.items(), (3, "c")], "doc long, text string")
    got = {r.doc: r for r in classify.letter_profiles(docs, ["doc"], min_letters=0).collect()}
    assert len(got) == 3 and all(isinstance(r.features, SparseVector) for r in got.values())
    for doc, text in texts.items():
        low = text.lower()
        grams = [c for c in low if c.isalpha()] + [a + b for a, b in zip(low, low[1:]) if (a + b).isalpha()]
        places = spark.createDataFrame([(g,) for g in grams], "g string").selectExpr(
            f"cast(pmod(xxhash64(g), {classify.WIDTH}) as int) as place").groupBy("place").count().collect()
        assert {r.place: r["count"] / len(grams) for r in places} == dict(
            zip(got[doc].features.indices.tolist(), got[doc].features.values.tolist()))
    whole = classify.gram_counts("ala ma kota " * 9)
    monkeypatch.setattr(classify, "STRETCH", 5)
    assert classify.gram_counts("ala ma kota " * 9) == whole


def test_catalog_archives_download_and_unpack(spark):
    import io
    import zipfile

    from textlens.sources.documents import archive_members_from

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.txt", "ala ma kota")
        zf.writestr("sub/b.txt", "skip")
    payload = buf.getvalue()

    def make_transport(data):
        # Made-up archive server for the test; nested so it is shipped by value.
        def transport(url, timeout):
            return (200, data, None) if url.endswith("good.zip") else (404, b"", None)
        return transport

    corpora = spark.createDataFrame(
        [("p", "u/good.zip"), ("q", "u/gone.zip"), ("r", None)], "corpus string, archive_url string")
    archives = fetch.fetch_catalog_archives(corpora, lambda urls: fetch.fetch(urls, make_transport(payload)))
    rows = archive_members_from(archives).collect()
    assert [(r.corpus, r.member, r.text) for r in rows] == [("p", "a.txt", "ala ma kota")]


def test_http_get_reports_errors_without_raising():
    status, body, error = fetch.http_get("http://invalid.invalid/x", 2.0)
    assert status is None and body is None and error
