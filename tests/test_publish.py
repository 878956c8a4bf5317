"""Published tables hold exactly the rows of the lazy jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from textlens.plans import corpus, feed, publish
from textlens.sources import documents
from textlens.sources.versions import VersionedTable


def _rows(df):
    return sorted(map(str, df.collect()))


def test_documents_written_partitioned_by_corpus(spark, odd_dir, scratch):
    out = f"{scratch}/docs"
    written = publish.corpus_documents_table(spark, odd_dir, out)
    assert _rows(written) == _rows(documents.corpus_documents(spark, odd_dir))
    folders = {n for n in os.listdir(out) if n.startswith("corpus=")}
    assert folders == {f"corpus={r.corpus}" for r in written.select("corpus").distinct().collect()}


def test_reports_and_rates_written(spark, tiny_dir, scratch):
    assert _rows(publish.corpus_profile_table(spark, tiny_dir, f"{scratch}/p")) == \
        _rows(corpus.corpus_profile(spark, tiny_dir))
    rates = publish.feed_records_table(spark, tiny_dir, f"{scratch}/r", f"{scratch}/q")
    from textlens.sources.feed import feed_records
    assert _rows(rates) == _rows(feed_records(spark, tiny_dir))
    assert _rows(publish.country_rates_table(spark, tiny_dir, f"{scratch}/c")) == \
        _rows(feed.country_rates(spark, tiny_dir))


def test_archive_members_and_unreadable_archives_written(spark, odd_dir, scratch):
    members = publish.archive_members_table(spark, odd_dir, f"{scratch}/m", f"{scratch}/u")
    assert _rows(members) == _rows(documents.archive_members(spark, odd_dir))
    unreadable = spark.read.parquet(f"{scratch}/u")
    assert _rows(unreadable) == _rows(documents.unreadable_archives(spark, odd_dir))
    assert {n for n in os.listdir(f"{scratch}/m") if n.startswith("corpus=")}


def test_readers_see_the_old_or_the_new_version(spark, tiny_dir, scratch):
    table = VersionedTable(f"{scratch}/rates")
    assert table.versions(spark) == []
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    first = publish.country_rates_table(spark, tiny_dir, table)
    wanted = _rows(feed.country_rates(spark, tiny_dir))
    assert _rows(first) == _rows(table.read(spark)) == wanted

    broken = first.withColumn("name", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(broken)
    assert _rows(table.read(spark)) == wanted and table.versions(spark) == [1]

    table.replace(table.read(spark).limit(1))
    assert table.read(spark).count() == 1 and table.versions(spark) == [1, 3]
    assert _rows(first) == wanted  # a reader that began earlier can go on


def test_versions_of_a_partitioned_table(spark, odd_dir, scratch):
    table = VersionedTable(f"{scratch}/versions")
    written = publish.corpus_documents_table(spark, odd_dir, table)
    assert _rows(written) == _rows(documents.corpus_documents(spark, odd_dir))
    assert {n for n in os.listdir(f"{scratch}/versions/version=1") if n.startswith("corpus=")}
