"""Topics of a collection of documents, with Spark ML's latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions import text as text_functions
from textlens.session import materialize

#: Words that a model knows at most, the most frequent ones; the largest share
#: of documents that a word may occur in, since words found everywhere tell no
#: topic; and the letters that it has at least.
VOCABULARY, COMMON, LETTERS = 20_000, 0.3, 4


def find_topics(docs: DataFrame, k: int, text_col: str = "text", listed: int = 10,
                iterations: int = 30, common: float = COMMON, seed: int = 7) -> DataFrame:
    """Learn ``k`` topics from ``docs`` and say how much of each a document holds.

    Returns a row for every document and topic: the columns of ``docs`` but
    the text, ``topic`` (from 0), ``share`` and ``words``, the ``listed``
    words most typical of the topic.  Words in more than the share ``common``
    of all documents are left out.  The shares of a document add up to 1; one
    without any known word has a share of 0 in all.
    """
    words = F.filter(text_functions.words(F.lower(text_col)), lambda w: F.char_length(w) >= LETTERS)
    bags = docs.select(
        F.struct(*[c for c in docs.columns if c != text_col]).alias("row"),
        F.coalesce(words, F.array().cast("array<string>")).alias("bag"))
    # Given a share, the vectorizer would keep the words of all documents to count
    # the documents first.  A limit below the two that a word needs stays a share.
    most = common * docs.count()
    vectorizer = CountVectorizer(inputCol="bag", outputCol="features", vocabSize=VOCABULARY,
                                 minDF=2, maxDF=most if most >= 2 else common).fit(bags)
    counted = materialize(vectorizer.transform(bags).select("row", "features"))
    model = LDA(k=k, maxIter=iterations, seed=seed, subsamplingRate=0.2).fit(counted)
    vocabulary = vectorizer.vocabulary
    typical = F.array(*[F.array(*[F.lit(vocabulary[i]) for i in topic.termIndices])
                        for topic in model.describeTopics(listed).orderBy("topic").collect()])
    shares = model.transform(counted).select(
        "row", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    return shares.select("row.*", "topic", "share", F.get(typical, F.col("topic")).alias("words"))
