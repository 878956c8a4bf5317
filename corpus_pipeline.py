"""Turn raw documents into encoded training data, stage by stage.

Every stage gets the documents that the one before kept and returns documents
again; the last returns their tokens.  Results are written as Parquet between
stages, so a stage that fails can be run again from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.common import small
from textlens.llm.encoding import encode_documents
from textlens.llm.mixing import cyclic_weights, mixing_rules, repeat_documents
from textlens.llm.privacy import find_personal_data, redact
from textlens.llm.quality import judge_documents
from textlens.llm.simhash import near_duplicates
from textlens.llm.vocabularies import tokenizer_file
from textlens.session import materialize, new_work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_documents(docs, tokenizer_file("piece_bpe_32k.model"),
                             tokenizer_file("byte_bpe_multi_50k.tiktoken"), carry=docs.columns)
    return judged.where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest identifier, of every group of near copies.

    Missing identifiers come last.  Rows that share an identifier are told
    apart by their content, and of wholly equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    first = materialize(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count())
    once, repeated = first.where("count = 1"), first.where("count > 1")
    named = docs.withColumn("_row", row)
    return (named.join(once, "_row", "left_semi").select(docs.columns)
            .unionByName(named.join(small(repeated), "_row", "left_semi").select(docs.columns).dropDuplicates()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    found = find_personal_data(docs)
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the weights of the sources ask for."""
    return repeat_documents(docs, mixing_rules(docs, cyclic_weights(docs)))


def encode_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token identifiers of every document in the mix."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), carry=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_documents),
    ("encoding", encode_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the stored result of the last."""
    folder = new_work_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
