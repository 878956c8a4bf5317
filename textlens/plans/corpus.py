"""Corpus jobs: frequencies, rankings, noun lists, length classes, language.

Every job is a function of ``(spark, data_dir)`` that reads the corpus catalog,
folder files and archives under ``data_dir`` and returns a DataFrame; nothing
is collected to the driver.  Per-corpus reports have one row per catalog row,
so a corpus without documents still gets a row (zeros and empty lists).

Words are runs of letters, numbers and ``_``, lower-cased; ranks order by
count descending and then by the term in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import frequency as fq
from textlens.operators import language as lg
from textlens.operators import lexicon as lx
from textlens.operators.ranking import full_rank, ranked_list, top_k
from textlens.sources.documents import DOCUMENT_KEY, corpus_documents, folder_files, raw_documents
from textlens.session import materialize
from textlens.sources.tables import read_table, spread

TOP_WORDS = 10
NOUN_POOL = 100
NOUN_POOL_ANY_SENSE = 200
TOP_NOUNS = 3

NOUN_LIST_TYPE = "array<struct<word:string,n:bigint>>"
CLASS_LIST_TYPE = "array<struct<class:string,n:bigint>>"


def by_count() -> list:
    """Rank order of frequency tables: count descending, then word."""
    return [F.desc("n"), F.asc("word")]


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpora")


# --------------------------------------------------------------------------
# word frequencies and top words
# --------------------------------------------------------------------------

def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the full ranked table of lower-cased word counts.

    Columns: corpus, word, n, rank.
    """
    counts = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    return full_rank(counts, ["corpus"], by_count(), few_groups=True).select(
        "corpus", "word", "n", "rank")


def top_words_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the ten most frequent words.  Columns: corpus, rank, word, n."""
    counts = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    return top_k(counts, ["corpus"], by_count(), TOP_WORDS).select("corpus", "rank", "word", "n")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words over all corpora together.
    Columns: rank, word, n."""
    counts = fq.word_counts(corpus_documents(spark, data_dir), [])
    return top_k(counts, [], by_count(), TOP_WORDS).select("rank", "word", "n")


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured language code (NULL is one group), the ten most frequent
    words over all corpora of that language.  Columns: lang, rank, word, n."""
    counts = fq.word_counts(corpus_documents(spark, data_dir), ["lang"])
    return top_k(counts, ["lang"], by_count(), TOP_WORDS).select("lang", "rank", "word", "n")


# --------------------------------------------------------------------------
# nouns
# --------------------------------------------------------------------------

def _top_nouns(words: DataFrame, corpora: DataFrame, nouns: DataFrame, pool: int | None,
               k: int = TOP_NOUNS) -> DataFrame:
    """``corpus, rank, word, n``: the first ``k`` nouns among each corpus's
    first ``pool`` words (all words when ``pool`` is None), in rank order.

    ``words`` has ``corpus, word, n``; ``corpora`` maps corpus to the ``lang``
    whose lexicon rows apply.
    """
    langs = corpora.select("corpus", "lang").where(F.col("lang").isNotNull())
    if pool is not None:
        cands = top_k(words, ["corpus"], by_count(), pool, rank_col="pos_in_pool")
        cands = cands.join(langs, "corpus", "inner")
        kept = lx.keep_nouns(cands, nouns, bounded=True)
    else:
        cands = words.join(langs, "corpus", "inner")
        kept = lx.keep_nouns(cands, nouns)
    return top_k(kept, ["corpus"], by_count(), k).select("corpus", "rank", "word", "n")


def _nouns_by_rule(spark: SparkSession, data_dir: str, rule: str, pool: int) -> DataFrame:
    corpora = _catalog(spark, data_dir)
    words = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    nouns = lx.noun_words(read_table(spark, data_dir, "lexicon"), rule)
    return _top_nouns(words, corpora, nouns, pool)


def nouns_any_sense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the three most frequent nouns among its top 200 words, a
    noun being a word with any noun sense headed by itself.
    Columns: corpus, rank, word, n."""
    return _nouns_by_rule(spark, data_dir, lx.ANY_SENSE, NOUN_POOL_ANY_SENSE)


def nouns_first_sense(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`nouns_any_sense` over the top 100 words, testing only the
    first sense and its head."""
    return _nouns_by_rule(spark, data_dir, lx.FIRST_SENSE, NOUN_POOL)


def nouns_first_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`nouns_any_sense` over the top 100 words, the first entry's
    part of speech deciding and the head ignored."""
    return _nouns_by_rule(spark, data_dir, lx.FIRST_POS, NOUN_POOL)


def noun_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, every noun by its language's rule, searched over all words.

    Columns: corpus, word, n, noun_rank.
    """
    corpora = _catalog(spark, data_dir)
    words = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    nouns = lx.language_rule_nouns(read_table(spark, data_dir, "lexicon"))
    langs = corpora.select("corpus", "lang").where(F.col("lang").isNotNull())
    kept = lx.keep_nouns(words.join(langs, "corpus", "inner"), nouns)
    ranked = full_rank(kept.select("corpus", "word", "n"), ["corpus"], by_count(),
                       rank_col="noun_rank", few_groups=True)
    return ranked.select("corpus", "word", "n", "noun_rank")


# --------------------------------------------------------------------------
# corpus reports
# --------------------------------------------------------------------------

def _empty(type_name: str):
    return F.array().cast(type_name)


def _ranked_pick(kind: str, max_rank: int, order: Column, item: Column) -> Column:
    """Aggregate: the ``item`` of rows of ``kind`` with rank up to
    ``max_rank``, as an array sorted by ``order`` (at most ``max_rank``
    entries per group, so the collected list is bounded)."""
    hit = (F.col("kind") == kind) & (F.col("rank") <= max_rank)
    picked = F.sort_array(F.collect_list(F.when(hit, F.struct(order.alias("o"), item.alias("v")))))
    return F.transform(picked, lambda e: e["v"])


def _statistics_parts(docs: DataFrame, corpora: DataFrame, nouns: DataFrame,
                      kinds: list[str], profile: bool = False) -> DataFrame:
    """One scan of the documents, reported per catalog row: corpus,
    total_tokens, top_words, top_nouns and, with ``profile``, length_classes
    and top_chars.

    Only the head of the term table is kept: a top-k per corpus and kind,
    limited in each task before the shuffle, is checkpointed once (a few
    hundred rows per corpus, however large the vocabulary).  All lists but
    the nouns come from one aggregation of that head per corpus; the nouns
    join the word pool with the lexicon."""
    counts = fq.term_counts(docs, ["corpus"], kinds)
    terms = materialize(top_k(counts, ["corpus", "kind"], [F.desc("n"), F.asc("term")],
                              NOUN_POOL))
    lists = [F.max(F.when(F.col("kind") == fq.TOKENS, F.col("n"))).alias("total_tokens"),
             _ranked_pick(fq.WORD, TOP_WORDS, F.col("rank"), F.col("term")).alias("top_words")]
    if profile:
        class_order = F.array_position(F.array(*[F.lit(c) for c in tx.LENGTH_CLASSES]),
                                       F.col("term"))
        lists += [
            _ranked_pick(fq.CLASS, len(tx.LENGTH_CLASSES), class_order,
                         F.struct(F.col("term").alias("class"), F.col("n"))).alias("length_classes"),
            _ranked_pick(fq.CHAR, lg.TOP_CHARS, F.col("rank"), F.col("term")).alias("top_chars")]
    per_corpus = terms.groupBy("corpus").agg(*lists)
    pool = (terms.where(F.col("kind") == fq.WORD)
            .select("corpus", F.col("term").alias("word"), "n", "rank"))
    langs = corpora.select("corpus", "lang").where(F.col("lang").isNotNull())
    kept = lx.keep_nouns(pool.join(langs, "corpus", "inner"), nouns, bounded=True)
    top3 = top_k(kept, ["corpus"], by_count(), TOP_NOUNS, rank_col="noun_rank")
    noun_lists = ranked_list(top3, ["corpus"], "noun_rank",
                             F.struct(F.col("word"), F.col("n")), "top_nouns")
    report = (corpora.select("corpus")
              .join(per_corpus, "corpus", "left")
              .join(noun_lists, "corpus", "left"))
    cols = [F.col("corpus"),
            F.coalesce("total_tokens", F.lit(0)).cast("long").alias("total_tokens"),
            F.coalesce("top_words", _empty("array<string>")).alias("top_words"),
            F.coalesce("top_nouns", _empty(NOUN_LIST_TYPE)).alias("top_nouns")]
    if profile:
        cols += [F.coalesce("length_classes", _empty(CLASS_LIST_TYPE)).alias("length_classes"),
                 F.coalesce("top_chars", _empty("array<string>")).alias("top_chars")]
    return report.select(*cols)


def statistics_from(docs: DataFrame, corpora: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The statistics report over any document table (``corpus``, ``text``)."""
    nouns = lx.language_rule_nouns(lexicon)
    return _statistics_parts(docs, corpora, nouns, [fq.TOKENS, fq.WORD])


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: total single-space tokens, the ten most frequent words and
    the three most frequent nouns among the top hundred (language rule).

    Columns: corpus, total_tokens, top_words, top_nouns.
    """
    return statistics_from(corpus_documents(spark, data_dir), _catalog(spark, data_dir),
                           read_table(spark, data_dir, "lexicon"))


def author_statistics(spark: SparkSession, data_dir: str, corpus: str,
                      lang_code: str) -> DataFrame:
    """The statistics report of one named corpus, with the noun rule chosen
    by ``lang_code`` instead of the catalog ('EN' and 'PL' have rules; any
    other code finds no nouns).  One row when the catalog holds ``corpus``.

    Columns: corpus, total_tokens, top_words, top_nouns, lang_code.
    """
    corpora = (_catalog(spark, data_dir).where(F.col("corpus") == corpus)
               .select("corpus", F.lit(lang_code).alias("lang")))
    docs = corpus_documents(spark, data_dir, corpus).withColumn("lang", F.lit(lang_code))
    nouns = lx.language_rule_nouns(read_table(spark, data_dir, "lexicon"))
    report = _statistics_parts(docs, corpora, nouns, [fq.TOKENS, fq.WORD])
    return report.withColumn("lang_code", F.lit(lang_code))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: the statistics report plus word-length classes, the six
    most frequent characters, the two profile scores and the language guess.

    Words, characters, length classes and the token total all come from one
    scan and one shuffle of the documents.

    Columns: corpus, total_tokens, top_words, top_nouns, length_classes,
    top_chars, polish_score, english_score, language.
    """
    return profile_from(corpus_documents(spark, data_dir), _catalog(spark, data_dir),
                        read_table(spark, data_dir, "lexicon"))


def profile_from(docs: DataFrame, corpora: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The profile report over any document table (``corpus``, ``text``)."""
    nouns = lx.language_rule_nouns(lexicon)
    out = _statistics_parts(docs, corpora, nouns, [fq.TOKENS, fq.WORD, fq.CLASS, fq.CHAR],
                            profile=True)
    out = (out.withColumn("polish_score", lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS))
           .withColumn("english_score", lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)))
    return out.withColumn("language", lg.guess(F.col("polish_score"), F.col("english_score")))


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, after dropping each file's 8-line header (remaining lines
    glued with no separator): the ten most frequent lower-cased whitespace
    words with counts, and the first three nouns (any noun sense headed by
    the word, in the corpus's language) among the top 200.

    Columns: corpus, top_words array<struct<word,n>>, top_nouns array<string>.
    """
    corpora = _catalog(spark, data_dir)
    docs = corpus_documents(spark, data_dir).select(
        "corpus", tx.strip_header("text").alias("text"))
    counts = fq.whitespace_word_counts(docs, ["corpus"])
    nouns = lx.noun_words(read_table(spark, data_dir, "lexicon"), lx.ANY_SENSE)
    pool = materialize(top_k(counts, ["corpus"], by_count(), NOUN_POOL_ANY_SENSE))
    top10 = ranked_list(pool.where(F.col("rank") <= TOP_WORDS), ["corpus"], "rank",
                        F.struct("word", "n"), "top_words")
    langs = corpora.select("corpus", "lang").where(F.col("lang").isNotNull())
    kept = lx.keep_nouns(pool.join(langs, "corpus", "inner"), nouns, bounded=True)
    top3 = top_k(kept, ["corpus"], by_count(), TOP_NOUNS, rank_col="noun_rank")
    noun_lists = ranked_list(top3, ["corpus"], "noun_rank", F.col("word"), "top_nouns")
    return (corpora.select("corpus").join(top10, "corpus", "left")
            .join(noun_lists, "corpus", "left")
            .select("corpus",
                    F.coalesce("top_words", _empty(NOUN_LIST_TYPE)).alias("top_words"),
                    F.coalesce("top_nouns", _empty("array<string>")).alias("top_nouns")))


# --------------------------------------------------------------------------
# tokens, classes, characters, language
# --------------------------------------------------------------------------

def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, its number of documents and of single-space tokens (empty
    pieces count).  Columns: corpus, documents, tokens."""
    docs = corpus_documents(spark, data_dir)
    per = docs.groupBy("corpus").agg(F.count(F.lit(1)).alias("documents"),
                                     F.sum(tx.token_count("text")).alias("tokens"))
    return (_catalog(spark, data_dir).select("corpus").join(per, "corpus", "left")
            .select("corpus", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
                    F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and non-empty length class, its number of single-space
    tokens.  Columns: corpus, class, n."""
    return fq.length_class_counts(corpus_documents(spark, data_dir), ["corpus"])


def char_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, how often each lower-cased character occurs.
    Columns: corpus, ch, n."""
    return fq.char_counts(corpus_documents(spark, data_dir), ["corpus"])


def _top_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    chars = fq.char_counts(corpus_documents(spark, data_dir), ["corpus"])
    return top_k(chars, ["corpus"], [F.desc("n"), F.asc("ch")], lg.TOP_CHARS)


def top_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the six most frequent characters.  Columns: corpus, rank, ch, n."""
    return _top_chars(spark, data_dir).select("corpus", "rank", "ch", "n")


def _char_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = ranked_list(_top_chars(spark, data_dir), ["corpus"], "rank", F.col("ch"), "top_chars")
    return (_catalog(spark, data_dir).select("corpus", "lang").join(lists, "corpus", "left")
            .withColumn("top_chars", F.coalesce("top_chars", _empty("array<string>"))))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and language profile, how many of the corpus's six most
    frequent characters the profile holds.
    Columns: corpus, language, letters, score."""
    lists = _char_lists(spark, data_dir)
    per_profile = F.array(*[
        F.struct(F.lit(name).alias("language"), F.lit(letters).alias("letters"),
                 lg.profile_score(F.col("top_chars"), letters).alias("score"))
        for name, letters in lg.PROFILES])
    return lists.select("corpus", F.inline(per_profile))


def language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, 'Polish' or 'English' from its six most frequent characters.
    Columns: corpus, language."""
    lists = _char_lists(spark, data_dir)
    return lists.select("corpus", lg.guess(
        lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS),
        lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)).alias("language"))


#: Language a configured code expects from the guess.
EXPECTED_LANGUAGE = {"EN": "English", "PL": "Polish"}


def language_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpora configured as 'EN' or 'PL' whose guessed language disagrees.
    Columns: corpus, lang, language."""
    lists = _char_lists(spark, data_dir)
    guessed = lists.select("corpus", "lang", lg.guess(
        lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS),
        lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)).alias("language"))
    expected = F.create_map(*[F.lit(x) for kv in EXPECTED_LANGUAGE.items() for x in kv])
    return (guessed.where(F.col("lang").isin(*EXPECTED_LANGUAGE))
            .where(expected[F.col("lang")] != F.col("language"))
            .select("corpus", "lang", "language"))


# --------------------------------------------------------------------------
# per-document jobs
# --------------------------------------------------------------------------

def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every document, blank lines included.
    Columns: corpus, origin, source_id, path, line_no, line."""
    docs = corpus_documents(spark, data_dir)
    ex = docs.select("corpus", *DOCUMENT_KEY, F.posexplode(tx.lines("text")).alias("p", "line"))
    return ex.select("corpus", *DOCUMENT_KEY, (F.col("p") + 1).cast("int").alias("line_no"),
                     "line")


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines with at least one character (whitespace-only lines kept)."""
    return document_lines(spark, data_dir).where(F.length("line") > 0)


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated words per document.
    Columns: corpus, origin, source_id, path, words."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY, tx.whitespace_word_count("text").alias("words"))


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, single-space tokens, whitespace words and
    letter-number words.  Columns: corpus, origin, source_id, path, lines,
    tokens, whitespace_words, words."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY,
                       tx.line_count("text").alias("lines"),
                       tx.token_count("text").alias("tokens"),
                       tx.whitespace_word_count("text").alias("whitespace_words"),
                       tx.word_count("text").alias("words"))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, each lower-cased whitespace word with its count.
    Columns: corpus, origin, source_id, path, word, n."""
    docs = corpus_documents(spark, data_dir)
    return fq.whitespace_word_counts(docs, ["corpus", *DOCUMENT_KEY])


def header_stripped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its 8-line header, the other lines glued with no
    separator.  Columns: corpus, origin, source_id, path, text."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY, tx.strip_header("text").alias("text"))


def merged_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the whitespace-word counts of header-stripped documents,
    merged by adding per-document counts.  Columns: corpus, word, n.

    Adding counts is associative, so the merge is one aggregation on corpus
    and word: each task's partial aggregate is the merged table of the
    documents it read, and the final aggregate adds those tables - one
    shuffle instead of a per-document table followed by a second one.
    """
    return fq.whitespace_word_counts(header_stripped_text(spark, data_dir), ["corpus"])


def document_language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character-profile language guess applied to each document alone.

    Characters are counted inside each document's row, so nothing is shuffled.
    Columns: corpus, origin, source_id, path, top_chars, polish_score,
    english_score, language."""
    docs = corpus_documents(spark, data_dir)
    by_count = F.array_sort(F.transform(tx.character_counts("text"), lambda c: F.struct((-c["n"]).alias("n"), c["ch"].alias("ch"))))
    out = docs.select("corpus", *DOCUMENT_KEY, F.slice(by_count, 1, lg.TOP_CHARS)["ch"].alias("top_chars"))
    out = (out.withColumn("polish_score", lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS))
           .withColumn("english_score", lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)))
    return out.withColumn("language", lg.guess(F.col("polish_score"), F.col("english_score")))


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, after dropping each file's 8-line header (remaining lines
    glued with no separator): the ten most frequent lower-cased whitespace
    words with counts, and the first three nouns (any noun sense headed by
    the word, in the corpus's language) among the top 200.

    Columns: corpus, top_words array<struct<word,n>>, top_nouns array<string>.
    """
    corpora = _catalog(spark, data_dir)
    docs = corpus_documents(spark, data_dir).select(
        "corpus", tx.strip_header("text").alias("text"))
    counts = fq.whitespace_word_counts(docs, ["corpus"])
    nouns = lx.noun_words(read_table(spark, data_dir, "lexicon"), lx.ANY_SENSE)
    pool = materialize(top_k(counts, ["corpus"], by_count(), NOUN_POOL_ANY_SENSE))
    top10 = ranked_list(pool.where(F.col("rank") <= TOP_WORDS), ["corpus"], "rank",
                        F.struct("word", "n"), "top_words")
    langs = corpora.select("corpus", "lang").where(F.col("lang").isNotNull())
    kept = lx.keep_nouns(pool.join(langs, "corpus", "inner"), nouns, bounded=True)
    top3 = top_k(kept, ["corpus"], by_count(), TOP_NOUNS, rank_col="noun_rank")
    noun_lists = ranked_list(top3, ["corpus"], "noun_rank", F.col("word"), "top_nouns")
    return (corpora.select("corpus").join(top10, "corpus", "left")
            .join(noun_lists, "corpus", "left")
            .select("corpus",
                    F.coalesce("top_words", _empty(NOUN_LIST_TYPE)).alias("top_words"),
                    F.coalesce("top_nouns", _empty("array<string>")).alias("top_nouns")))


# --------------------------------------------------------------------------
# tokens, classes, characters, language
# --------------------------------------------------------------------------

def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, its number of documents and of single-space tokens (empty
    pieces count).  Columns: corpus, documents, tokens."""
    docs = corpus_documents(spark, data_dir)
    per = docs.groupBy("corpus").agg(F.count(F.lit(1)).alias("documents"),
                                     F.sum(tx.token_count("text")).alias("tokens"))
    return (_catalog(spark, data_dir).select("corpus").join(per, "corpus", "left")
            .select("corpus", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
                    F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and non-empty length class, its number of single-space
    tokens.  Columns: corpus, class, n."""
    return fq.length_class_counts(corpus_documents(spark, data_dir), ["corpus"])


def char_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, how often each lower-cased character occurs.
    Columns: corpus, ch, n."""
    return fq.char_counts(corpus_documents(spark, data_dir), ["corpus"])


def _top_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    chars = fq.char_counts(corpus_documents(spark, data_dir), ["corpus"])
    return top_k(chars, ["corpus"], [F.desc("n"), F.asc("ch")], lg.TOP_CHARS)


def top_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the six most frequent characters.  Columns: corpus, rank, ch, n."""
    return _top_chars(spark, data_dir).select("corpus", "rank", "ch", "n")


def _char_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = ranked_list(_top_chars(spark, data_dir), ["corpus"], "rank", F.col("ch"), "top_chars")
    return (_catalog(spark, data_dir).select("corpus", "lang").join(lists, "corpus", "left")
            .withColumn("top_chars", F.coalesce("top_chars", _empty("array<string>"))))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and language profile, how many of the corpus's six most
    frequent characters the profile holds.
    Columns: corpus, language, letters, score."""
    lists = _char_lists(spark, data_dir)
    per_profile = F.array(*[
        F.struct(F.lit(name).alias("language"), F.lit(letters).alias("letters"),
                 lg.profile_score(F.col("top_chars"), letters).alias("score"))
        for name, letters in lg.PROFILES])
    return lists.select("corpus", F.inline(per_profile))


def language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, 'Polish' or 'English' from its six most frequent characters.
    Columns: corpus, language."""
    lists = _char_lists(spark, data_dir)
    return lists.select("corpus", lg.guess(
        lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS),
        lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)).alias("language"))


#: Language a configured code expects from the guess.
EXPECTED_LANGUAGE = {"EN": "English", "PL": "Polish"}


def language_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpora configured as 'EN' or 'PL' whose guessed language disagrees.
    Columns: corpus, lang, language."""
    lists = _char_lists(spark, data_dir)
    guessed = lists.select("corpus", "lang", lg.guess(
        lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS),
        lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)).alias("language"))
    expected = F.create_map(*[F.lit(x) for kv in EXPECTED_LANGUAGE.items() for x in kv])
    return (guessed.where(F.col("lang").isin(*EXPECTED_LANGUAGE))
            .where(expected[F.col("lang")] != F.col("language"))
            .select("corpus", "lang", "language"))


# --------------------------------------------------------------------------
# per-document jobs
# --------------------------------------------------------------------------

def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every document, blank lines included.
    Columns: corpus, origin, source_id, path, line_no, line."""
    docs = corpus_documents(spark, data_dir)
    ex = docs.select("corpus", *DOCUMENT_KEY, F.posexplode(tx.lines("text")).alias("p", "line"))
    return ex.select("corpus", *DOCUMENT_KEY, (F.col("p") + 1).cast("int").alias("line_no"),
                     "line")


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines with at least one character (whitespace-only lines kept)."""
    return document_lines(spark, data_dir).where(F.length("line") > 0)


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated words per document.
    Columns: corpus, origin, source_id, path, words."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY, tx.whitespace_word_count("text").alias("words"))


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, single-space tokens, whitespace words and
    letter-number words.  Columns: corpus, origin, source_id, path, lines,
    tokens, whitespace_words, words."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY,
                       tx.line_count("text").alias("lines"),
                       tx.token_count("text").alias("tokens"),
                       tx.whitespace_word_count("text").alias("whitespace_words"),
                       tx.word_count("text").alias("words"))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, each lower-cased whitespace word with its count.
    Columns: corpus, origin, source_id, path, word, n."""
    docs = corpus_documents(spark, data_dir)
    return fq.whitespace_word_counts(docs, ["corpus", *DOCUMENT_KEY])


def header_stripped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its 8-line header, the other lines glued with no
    separator.  Columns: corpus, origin, source_id, path, text."""
    docs = corpus_documents(spark, data_dir)
    return docs.select("corpus", *DOCUMENT_KEY, tx.strip_header("text").alias("text"))


def merged_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the whitespace-word counts of header-stripped documents,
    merged by adding per-document counts.  Columns: corpus, word, n.

    Adding counts is associative, so the merge is one aggregation on corpus
    and word: each task's partial aggregate is the merged table of the
    documents it read, and the final aggregate adds those tables - one
    shuffle instead of a per-document table followed by a second one.
    """
    return fq.whitespace_word_counts(header_stripped_text(spark, data_dir), ["corpus"])


def document_language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character-profile language guess applied to each document alone.

    Characters are counted inside each document's row, so nothing is shuffled.
    Columns: corpus, origin, source_id, path, top_chars, polish_score,
    english_score, language."""
    docs = corpus_documents(spark, data_dir)
    keys = ["corpus", *DOCUMENT_KEY]
    # A NULL marker per document keeps documents without characters in the
    # same single aggregate, instead of a second scan and a join; it sorts
    # after every real character and is dropped from the list.
    lines = docs.select(*keys, F.explode(F.split("text", tx.EOL, -1)).alias("line"))
    marked = lines.select(*keys, F.explode(F.concat(
        tx.characters("line"), F.array(F.lit(None).cast("string")))).alias("c"))
    chars = marked.groupBy(*keys, F.lower("c").alias("ch")).agg(F.count(F.lit(1)).alias("n"))
    top = top_k(chars, keys, [F.col("ch").isNull(), F.desc("n"), F.asc("ch")], lg.TOP_CHARS + 1)
    lists = ranked_list(top, keys, "rank", F.col("ch"), "top_chars")
    out = lists.withColumn("top_chars", F.slice(F.array_compact("top_chars"), 1, lg.TOP_CHARS))
    out = (out.withColumn("polish_score", lg.profile_score(F.col("top_chars"), lg.POLISH_LETTERS))
           .withColumn("english_score", lg.profile_score(F.col("top_chars"), lg.ENGLISH_LETTERS)))
    return out.withColumn("language", lg.guess(F.col("polish_score"), F.col("english_score")))


def invalid_utf8_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose raw bytes are not well-formed UTF-8 (a leading
    byte-order mark, NULL and empty content are well-formed), with the number
    of maximal ill-formed subsequences, each of which decodes to one U+FFFD.
    Columns: corpus, origin, source_id, path, bad_sequences."""
    raw = raw_documents(spark, data_dir)
    return (raw.where(~tx.is_wellformed_utf8("content"))
            .select("corpus", *DOCUMENT_KEY,
                    tx.utf8_bad_sequences("content").alias("bad_sequences")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose raw bytes equal those of another document of the same
    corpus (copied files, or a file also delivered in an archive), with the
    SHA-256 digest and the number of copies.

    Copies are counted per (corpus, digest) with partial aggregation, and the
    small table of repeated digests is joined back to the documents, so a
    group of copies, however large, is never gathered into one task.

    Columns: corpus, origin, source_id, path, digest, copies.
    """
    raw = raw_documents(spark, data_dir).withColumn(
        "digest", F.sha2(F.coalesce(F.col("content"), F.lit(b"")), 256))
    counts = (raw.groupBy("corpus", "digest").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return raw.join(counts, ["corpus", "digest"], "inner").select(
        "corpus", *DOCUMENT_KEY, "digest", F.col("copies").cast("long").alias("copies"))


def corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and calendar month (UTC, as ``yyyy-MM``) of the files'
    modification time, how many folder documents arrived and how many
    single-space tokens they hold, to see when a corpus grew.
    Columns: corpus, month, documents, tokens."""
    files = folder_files(read_table(spark, data_dir, "corpora"),
                         spread(read_table(spark, data_dir, "book_files")))
    text = tx.decode_utf8("content")
    # the month of the UTC wall clock, whatever the session time zone
    month = F.date_format(F.to_utc_timestamp("modified_at", F.current_timezone()), "yyyy-MM")
    return (files.groupBy("corpus", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("documents"), F.sum(tx.token_count(text)).alias("tokens")))


def noun_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus with words, the share of its word occurrences that are
    nouns by the corpus language's lexicon rule (0 for languages without a
    rule), to compare how nominal authors' styles are.

    Word counts are joined with the distinct noun set (adaptive execution
    picks the join); both sums are then one aggregation per corpus.

    Columns: corpus, words, noun_words, share.
    """
    corpora = _catalog(spark, data_dir)
    counts = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    nouns = (lx.language_rule_nouns(read_table(spark, data_dir, "lexicon"))
             .withColumn("is_noun", F.lit(True)))
    tagged = (counts.join(corpora.select("corpus", "lang"), "corpus", "inner")
              .join(nouns, ["lang", "word"], "left"))
    per = tagged.groupBy("corpus").agg(
        F.sum("n").alias("words"),
        F.coalesce(F.sum(F.when(F.col("is_noun"), F.col("n"))), F.lit(0)).cast("long")
        .alias("noun_words"))
    return per.select("corpus", "words", "noun_words",
                      (F.col("noun_words") / F.col("words")).alias("share"))
