"""Language jobs with learned models: a classifier trained on the configured
corpus languages, unsupervised letter-profile clusters, and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import classify, topics
from textlens.session import materialize, new_work_path
from textlens.sources.documents import DOCUMENT_KEY, corpus_documents

#: Configured language codes the classifier learns.
LANGUAGE_CODES = ("EN", "PL", "DE", "CS")
#: Number of letter-profile clusters (one per expected language group).
CLUSTERS = 4
#: Number of topics looked for in all corpora together.
TOPICS = 12


def _profiles(spark: SparkSession, data_dir: str, min_letters: int) -> DataFrame:
    """Letter profiles of every document with so many letters, stored once for
    the model's iterations and the scoring pass."""
    docs = corpus_documents(spark, data_dir)
    return materialize(classify.letter_profiles(docs, ["corpus", "lang", *DOCUMENT_KEY],
                                                min_letters=min_letters))


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents of corpora configured as EN, PL, DE or CS, save the
    model to the work folder and label every document with at least 200
    letters.  Columns: corpus, origin, source_id, path, predicted."""
    profiles = _profiles(spark, data_dir, classify.MIN_LETTERS)
    model = classify.fit_language_classifier(
        profiles.where(F.col("lang").isin(*LANGUAGE_CODES)))
    model.write().overwrite().save(new_work_path(spark, "language_classifier") + "/model")
    return model.transform(profiles).select("corpus", *DOCUMENT_KEY, "predicted")


def letter_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into clusters of similar
    letter profiles, without labels.
    Columns: corpus, lang, origin, source_id, path, cluster."""
    profiles = _profiles(spark, data_dir, 0)
    model = classify.fit_letter_clusters(profiles, CLUSTERS)
    return model.transform(profiles).select("corpus", "lang", *DOCUMENT_KEY,
                                            F.col("cluster").cast("int").alias("cluster"))


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The themes of all corpora and how much of each every document holds.
    Columns: corpus, origin, source_id, path, topic, share, words."""
    docs = corpus_documents(spark, data_dir).select("corpus", *DOCUMENT_KEY, "text")
    return topics.find_topics(docs, TOPICS)
