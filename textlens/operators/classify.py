"""Language models from letter frequencies, with Spark ML.

A document's profile is the share of each letter gram (lower-cased Unicode
letters and adjacent letter pairs that do not cross a non-letter) among its
grams.  Grams are hashed to a fixed number of places, so those of rare scripts
count like any other and no vocabulary has to be found first.  A document's grams are
counted where it is read, so only its few hundred different ones are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.session import ship_package

#: Letters a document needs before it is classified.
MIN_LETTERS = 200
#: Places of a profile to which letter grams are hashed.
WIDTH = 1024
#: Characters of a text that are counted at once, and profiles that are built at once.
STRETCH, PROFILES = 1 << 20, 1000


def gram_counts(letters: str) -> Counter[str]:
    """How often each letter and each pair of adjacent letters occurs; spaces part the runs of letters."""
    counts: Counter[str] = Counter()
    for start in range(0, len(letters), STRETCH):
        codes = np.frombuffer(letters[start:start + STRETCH + 1].encode("utf-32-le"), np.uint32).astype(np.int64)
        solid = codes != ord(" ")
        pairs = (codes[:-1] << 21 | codes[1:])[solid[:-1] & solid[1:]]
        found, times = np.unique(np.concatenate([codes[:STRETCH][solid[:STRETCH]], pairs]), return_counts=True)
        grams = [chr(g >> 21) + chr(g & 0x1FFFFF) if g >> 21 else chr(g) for g in found.tolist()]
        counts.update(dict(zip(grams, times.tolist(), strict=True)))
    return counts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [gram_counts(text.as_py() or "") for text in batch.column("letters")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array([list(c) for c in counts], pa.list_(pa.string())),
             pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], names=["row", "grams", "times"])


def _shares(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, PROFILES):
            batch = whole.slice(start, PROFILES)
            profiles = np.zeros((batch.num_rows, width))
            for profile, places, times in zip(profiles, batch.column("places"), batch.column("times"), strict=True):
                counts = np.bincount(places.values.to_numpy(), times.values.to_numpy(), width)
                profile[:] = counts / max(counts.sum(), 1)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(ends, pa.array(profiles.ravel()))], names=["row", "shares"])


def letter_profiles(docs: DataFrame, keys: Sequence[str], text_col: str = "text",
                    width: int = WIDTH, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``keys`` plus ``n_letters`` and ``features`` (a vector of gram shares)
    for every document with at least ``min_letters`` letters.  A document
    without letters has a profile of zeros."""
    ship_package(docs.sparkSession)
    runs = docs.select(*keys, F.regexp_replace(F.lower(text_col), r"\P{L}+", " ").alias("letters"))
    n_letters = F.coalesce(F.char_length(F.replace("letters", F.lit(" "), F.lit(""))), F.lit(0))
    rows = runs.select(F.struct(*keys, n_letters.alias("n_letters")).alias("row"), "letters")
    row = T.StructField("row", rows.schema["row"].dataType)
    counted = rows.mapInArrow(_count_grams, T.StructType([
        row, T.StructField("grams", T.ArrayType(T.StringType())), T.StructField("times", T.ArrayType(T.LongType()))]))
    places = F.transform("grams", lambda g: F.pmod(F.xxhash64(g), F.lit(width)).cast("int"))
    # Rows with equal keys are one document.
    per_doc = (counted.where(F.col("row.n_letters") >= min_letters)
               .select("row.*", places.alias("places"), "times").groupBy(*keys, "n_letters")
               .agg(F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("times")).alias("times")))
    shares = per_doc.select(F.struct(*keys, "n_letters").alias("row"), "places", "times").mapInArrow(
        lambda batches: _shares(batches, width), T.StructType([row, T.StructField("shares", T.ArrayType(T.DoubleType()))]))
    dense = shares.select("row.*", array_to_vector("shares").alias("shares"))
    # With the size given, the assembler need not read a row first.  It stores
    # vectors that are mostly zeros as sparse ones.
    sized = VectorSizeHint(inputCol="shares", size=width, handleInvalid="optimistic").transform(dense)
    return VectorAssembler(inputCols=["shares"], outputCol="features").transform(sized).drop("shares")


def fit_language_classifier(profiles: DataFrame, label_col: str = "lang") -> PipelineModel:
    """Multinomial logistic regression from profiles to ``label_col``; the
    fitted model adds ``predicted`` (the label value)."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                            regParam=1e-3, family="multinomial")
    model = Pipeline(stages=[indexer, lr]).fit(profiles)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted",
                            labels=model.stages[0].labels)
    return PipelineModel(stages=model.stages[1:] + [to_code])


def fit_letter_clusters(profiles: DataFrame, k: int, seeds: Sequence[int] = (1, 7, 42)):
    """k-means with ``k`` clusters over profiles, restarted from several
    seeds; the fit with the lowest within-cluster cost is kept (a single
    start can settle in a poor local optimum).  The model adds ``cluster``."""
    best = None
    for seed in seeds:
        model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed,
                       maxIter=50).fit(profiles)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    return best
