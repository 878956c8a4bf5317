"""Stages that turn raw documents into training data, on small tables with odd rows."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, drop_poor_documents, mix_documents, redact_personal_data
from textlens.llm.simhash import near_duplicates


def test_one_row_of_each_group_of_near_copies_stays(spark, docs, no_docs, texts):
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = {row.component_id for row in near_duplicates(docs).collect()}
    assert Counter(row.doc_id for row in kept.collect()) == Counter(wanted)
    assert drop_near_copies(spark, no_docs, "").count() == 0


def test_near_copies_without_or_with_shared_identifiers(spark):
    # Made-up texts; rows differ in identifier, source or not at all.
    one, two, three = ("one small boat went out", "two old trees stood there", "three birds sang all night")
    rows = [(None, one, "a"), (None, one, "a"), (None, one, "b"), (7, two, "a"), (7, two, "b"), (7, two, "b"),
            (None, two, "a"), (7, three, "a"), (9, three, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = [(row.doc_id, row.text) for row in drop_near_copies(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (7, two), (7, three)], key=str)


def test_stages_return_documents(spark, docs, no_docs, texts):
    for stage in (drop_poor_documents, redact_personal_data, mix_documents):
        result = stage(spark, docs, "")
        assert result.columns == docs.columns and stage(spark, no_docs, "").count() == 0
        assert {row.doc_id for row in result.select("doc_id").collect()} <= set(texts)
    clean = redact_personal_data(spark, docs, "").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert {row.doc_id: row.text for row in clean.collect()} == {i: text or "" for i, text in texts.items()}
