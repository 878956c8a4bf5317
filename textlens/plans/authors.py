"""What sets an author's texts apart: words, phrases and how nouns are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import frequency as fq
from textlens.operators.ranking import top_k
from textlens.plans.corpus import corpus_statistics
from textlens.session import materialize, store
from textlens.sources.documents import DOCUMENT_KEY, corpus_documents, raw_documents

TOP_DISTINCTIVE = 10
TOP_PHRASES = 10
#: Words shown on each side of a noun.
CONTEXT_WORDS = 5

LEGACY_ENCODING = "windows-1250"
#: Characters of the legacy code page's bytes 0x80 to 0xFF; undefined ones are U+FFFD.
LEGACY_CHARACTERS = bytes(range(0x80, 0x100)).decode(LEGACY_ENCODING, "replace")


def _surprise(observed: Column, expected: Column) -> Column:
    """A cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


# --------------------------------------------------------------------------
# distinctive words
# --------------------------------------------------------------------------

def distinctive_words_from(docs: DataFrame, k: int = TOP_DISTINCTIVE) -> DataFrame:
    """Per corpus, the ``k`` words that its author uses more than the other
    authors of the same language, by log-likelihood ratio.

    ``docs`` has ``corpus``, ``lang`` (null is a language of its own) and ``text``.
    """
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    counts = materialize(fq.word_counts(docs.withColumn("language", language), ["corpus", "language"]))
    everyone = counts.groupBy("language", "word").agg(F.sum("n").alias("word_total"))
    sizes = counts.groupBy("language", "corpus").agg(F.sum("n").alias("size"))
    totals = sizes.groupBy("language").agg(F.sum("size").alias("total"))
    table = (counts.join(everyone, ["language", "word"])
             .join(sizes.join(totals, "language"), ["language", "corpus"])
             .withColumn("others", F.col("word_total") - F.col("n"))
             .withColumn("others_size", F.col("total") - F.col("size"))
             .where(F.col("others_size") > 0)
             .where(F.col("n") / F.col("size") > F.col("others") / F.col("others_size")))
    share = F.col("word_total") / F.col("total")
    score = 2 * (_surprise(F.col("n"), F.col("size") * share)
                 + _surprise(F.col("others"), F.col("others_size") * share))
    scored = table.select("corpus", "word", "n", score.alias("score"))
    return (top_k(scored, ["corpus"], [F.desc(F.round("score", 3)), F.asc("word")], k)
            .select("corpus", "rank", "word", "n", "score"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the ten words that set its author apart.
    Columns: corpus, rank, word, n, score."""
    return distinctive_words_from(corpus_documents(spark, data_dir))


# --------------------------------------------------------------------------
# documents in a legacy code page
# --------------------------------------------------------------------------

def repair_documents(raw: DataFrame) -> DataFrame:
    """Decode ``content`` as UTF-8, or as Windows-1250 where it is no UTF-8.

    Bytes that are not well-formed UTF-8 throughout still count as UTF-8 if at
    least half of those from 0x80 up belong to well-formed sequences.  A
    leading byte-order mark is removed.  Adds ``encoding`` and ``text``.
    """
    content = F.coalesce("content", F.lit(b""))
    decoded = tx.decode_utf8(content)
    single = F.decode(content, "ISO-8859-1")  # one character for each byte
    high = F.regexp_count(single, F.lit(r"[\x{80}-\x{ff}]"))
    replaced = 3 * tx.utf8_bad_sequences(content)
    formed = F.octet_length(F.regexp_replace(decoded, r"[\x00-\x7f]+", "")) - replaced
    utf8 = tx.is_wellformed_utf8(content) | (2 * formed >= high)
    latin = "".join(map(chr, range(0x80, 0x100)))
    return (raw.withColumn("encoding", F.when(utf8, "utf-8").otherwise(LEGACY_ENCODING))
            .withColumn("text", F.when(F.col("encoding") == "utf-8", F.regexp_replace(decoded, r"\A\x{feff}", ""))
                        .otherwise(F.translate(single, latin, LEGACY_CHARACTERS))))


def repaired_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its letters right, whichever code page it was saved in.
    Columns: corpus, origin, source_id, path, encoding, text."""
    return repair_documents(raw_documents(spark, data_dir)).select("corpus", *DOCUMENT_KEY, "encoding", "text")


# --------------------------------------------------------------------------
# set phrases
# --------------------------------------------------------------------------

def _phrase_score(n: Column, r: Column, c: Column, total: Column) -> Column:
    """Log-likelihood ratio of a pair found ``n`` times, its words ``r`` and ``c`` times, among ``total`` pairs."""
    return 2 * (_surprise(n, r * (c / total)) + _surprise(r - n, r * ((total - c) / total))
                + _surprise(c - n, c * ((total - r) / total))
                + _surprise(total - r - c + n, (total - r) * ((total - c) / total)))


def set_phrases_from(docs: DataFrame, k: int = TOP_PHRASES, tried: int = 1000) -> DataFrame:
    """Per corpus, the ``k`` pairs of neighbouring words that occur together
    far more often than chance, by log-likelihood ratio.

    Pairs are counted with partial aggregation; the totals of first and second
    words come from the distinct pairs.  A pair's score is highest if its words
    occur nowhere else, so its count alone tells the most that it can reach.
    The ``tried`` most frequent pairs are scored first, and then only those
    that can still reach the ``k`` best of them.
    """
    words = docs.select("corpus", tx.words("text").alias("w")).where(F.size("w") > 1)
    pairs = words.select("corpus", F.explode(F.arrays_zip(
        F.expr("slice(w, 1, size(w) - 1)").alias("first"), F.expr("slice(w, 2, size(w) - 1)").alias("second"))).alias("p"))
    counts = store(pairs.groupBy("corpus", F.lower("p.first").alias("first_word"),
                                 F.lower("p.second").alias("second_word"))
                   .agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    firsts = store(counts.groupBy("corpus", "first_word").agg(F.sum("n").alias("r")), "first_words")
    seconds = store(counts.groupBy("corpus", "second_word").agg(F.sum("n").alias("c")), "second_words")
    totals = store(firsts.groupBy("corpus").agg(F.sum("r").alias("total")), "pair_totals")
    n, r, c, total = map(F.col, ["n", "r", "c", "total"])
    order = [F.desc(F.round("score", 3)), F.asc("first_word"), F.asc("second_word")]

    def best(some: DataFrame) -> DataFrame:
        table = (some.join(firsts, ["corpus", "first_word"]).join(seconds, ["corpus", "second_word"])
                 .join(totals, "corpus").where(n / r > c / total))
        scored = table.select("corpus", "first_word", "second_word", "n", _phrase_score(n, r, c, total).alias("score"))
        return top_k(scored, ["corpus"], order, k)

    frequent = top_k(counts, ["corpus"], [F.desc("n"), F.asc("first_word"), F.asc("second_word")], tried)
    # Scores are compared rounded, hence the margin.
    needed = (best(frequent.drop("rank")).where(F.col("rank") == k)
              .select("corpus", (F.col("score") - 0.01).alias("needed")))
    able = (counts.join(store(totals.join(needed, "corpus", "left"), "pair_limits"), "corpus")
            .where(F.col("needed").isNull() | (_phrase_score(n, n, n, total) >= F.col("needed"))))
    return best(able.select(counts.columns)).select("corpus", "rank", "first_word", "second_word", "n", "score")


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, its ten set phrases; title headers are left out.
    Columns: corpus, rank, first_word, second_word, n, score."""
    docs = repaired_documents(spark, data_dir)
    return set_phrases_from(docs.select("corpus", tx.strip_header("text", sep="\n").alias("text")))


# --------------------------------------------------------------------------
# concordance
# --------------------------------------------------------------------------

def concordance(docs: DataFrame, nouns: DataFrame, context: int = CONTEXT_WORDS) -> DataFrame:
    """Every occurrence of a corpus's ``nouns`` (an array column, a few for each
    ``corpus``) in ``docs`` with the words around it."""
    words = (docs.join(nouns, "corpus").where(F.size("nouns") > 0)
             .select("corpus", *DOCUMENT_KEY, "nouns", tx.words("text").alias("w")).where(F.size("w") > 0))

    def row(i: Column) -> Column:
        return F.struct(
            (i + 1).alias("word_no"), F.lower(F.get("w", i)).alias("noun"),
            F.array_join(F.slice("w", F.greatest(i - context, F.lit(0)) + 1, F.least(i, F.lit(context))), " ")
            .alias("before"),
            F.array_join(F.slice("w", i + 2, F.lit(context)), " ").alias("after"))

    places = F.filter(F.sequence(F.lit(0), F.size("w") - 1),
                      lambda i: F.array_contains("nouns", F.lower(F.get("w", i))))
    return words.select("corpus", *DOCUMENT_KEY, F.inline(F.transform(places, row)))


def noun_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of each author's top nouns in its context.
    Columns: corpus, origin, source_id, path, word_no, noun, before, after."""
    nouns = corpus_statistics(spark, data_dir).select("corpus", F.col("top_nouns.word").alias("nouns"))
    return concordance(corpus_documents(spark, data_dir), nouns)
