"""Inputs that are stored, damaged or typed in unusual ways.  All of them are made up."""

import io
import os
import zipfile

import pytest

from textlens.operators.classify import MIN_LETTERS
from textlens.plans import feed as rates
from textlens.plans import incremental, languages
from textlens.sources.archives import archive_entries
from textlens.sources.documents import corpus_documents
from textlens.sources.feed import quarantine_from, records_from
from textlens.sources.files import scan_corpus_files
from textlens.streaming import jobs

STREAMS = [jobs.streaming_token_totals, jobs.streaming_latest_rates, jobs.streaming_rate_extremes,
           jobs.streaming_word_frequencies, jobs.streaming_crawl_word_count]


@pytest.fixture(scope="module")
def folder_tables(spark, tiny_dir, tmp_path_factory):
    """The smallest tables, each written by Spark as a folder of part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(tiny_dir):
        if name.split(".")[0] in ("corpora", "book_files", "archives", "crawl_requests", "page_ranges",
                                  "web_pages", "http_responses", "feed_snapshots"):
            spark.read.parquet(f"{tiny_dir}/{name}").repartition(2).write.parquet(f"{root}/{name}")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_tables_of_part_files(spark, tiny_dir, folder_tables, job):
    rows = sorted(map(str, job(spark, folder_tables).collect()))
    assert rows and rows == sorted(map(str, job(spark, tiny_dir).collect()))


def snapshots(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "snapshot_id long, body string").selectExpr(
        "snapshot_id", "timestamp'2026-01-01' as fetched_at", "'u' as source_url", "body")


def test_feed_fields_of_the_wrong_type_are_null(spark):
    rate = '"latest_data": {"calculated": {"cases_per_million_population": %s}}'
    body = '{"data": [{"name": 123, "code": {"a": 1}, "population": 5, "updated_at": 2020, ' + rate % '"NaN"' + \
        '}, {"name": "B", "name": "C", "population": "7", "updated_at": "2026-01-02T00:00:00.000Z", ' + rate % 2.5 + '}, 5]}'
    first, second, *rest = records_from(snapshots(spark, body)).collect()
    assert (first.name, first.code, first.population, first.updated_at, first.cases_per_million) == (None, None, 5, None, None)
    assert (second.name in "BC", second.population, second.cases_per_million) == (True, None, 2.5)
    assert second.updated_at is not None and all(row.name is None for row in rest)


def test_feed_bodies_are_judged_by_their_json_alone(spark):
    table = snapshots(spark, '{"data": [], "data": []}', '{"data": "[1]"}', '{"data": [1', '{"data": []} ] x', "1, 2", "")
    assert {row.snapshot_id: row.reason for row in quarantine_from(table).collect()} == {
        1: "no_data", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}


def test_archives_with_a_damaged_member_give_no_partial_documents(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a.txt", "first words")
        archive.writestr("b.txt", "second words")
    good = buffer.getvalue()
    table = spark.createDataFrame(
        [(1, "p", "u", bytearray(good)), (2, "p", "v", bytearray(good.replace(b"second", b"sXcond")))],
        "archive_id long, corpus string, url string, content binary")
    rows = {(r.archive_id, r.readable, r.member) for r in archive_entries(table).collect()}
    assert rows == {(1, True, "a.txt"), (1, True, "b.txt"), (2, False, None)}


def test_storage_scan_accepts_folders_without_a_slash(spark, tmp_path):
    (tmp_path / "p").mkdir()
    (tmp_path / "p" / "a.txt").write_text("words")
    corpora = spark.createDataFrame([("p", "PL", "p", None)], "corpus string, lang string, folder string, archive_name string")
    assert [r.path for r in scan_corpus_files(spark, str(tmp_path), corpora).collect()] == ["p/a.txt"]


def test_every_document_gets_a_cluster(spark, tiny_dir):
    assert MIN_LETTERS > 0
    assert languages.letter_profile_clusters(spark, tiny_dir).count() == corpus_documents(spark, tiny_dir).count()


def test_overlapping_runs_do_not_replace_one_another(spark, scratch, monkeypatch):
    corpora = spark.createDataFrame([("p", "PL", "p/", None)], "corpus string, lang string, folder string, archive_name string")
    files = spark.createDataFrame([(1, "p", "p/a.txt", bytearray(b"one two"))],
                                  "file_id long, corpus string, path string, content binary")
    incremental.update_word_counts(spark, scratch, corpora, files)
    monkeypatch.setattr(incremental, "current_version", lambda *_: None)  # as a run that began earlier saw it
    with pytest.raises(Exception, match="(?i)exist"):
        incremental.update_word_counts(spark, scratch, corpora, files)
    monkeypatch.undo()
    assert {(r.word, r.n) for r in incremental.stored_counts(spark, scratch).collect()} == {("one", 1), ("two", 1)}


def test_highest_rate_ignores_text_rates(spark, tmp_path):
    rate = '{"name": "%s", "population": 1, "latest_data": {"calculated": {"cases_per_million_population": %s}}}'
    body = '{"data": [' + rate % ("A", '"NaN"') + ", " + rate % ("B", 3.5) + "]}"
    snapshots(spark, body).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    assert [row.name for row in rates.highest_rate(spark, str(tmp_path)).collect()] == ["B"]
