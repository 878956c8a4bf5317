"""Frequency tables: words, characters, length classes and token totals.

Words, characters and length classes are all properties of single-space
tokens.  The tokens are therefore counted first, with partial (map-side)
aggregation, and everything else is derived from the distinct ones, weighted
by their counts.  No document is ever cut into single characters, and a
frequent token of a hot corpus costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions import text as tx

WORD = "word"        # lower-cased letter/number/underscore words
CHAR = "char"        # lower-cased characters (each lower-cased on its own)
CLASS = "class"      # length classes of single-space tokens
TOKENS = "tokens"    # total single-space tokens (term '')


def _pieces(docs: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """``keys + [piece]``: texts, very long ones line by line (see :func:`tx.pieces`)."""
    return docs.select(*keys, F.explode(tx.pieces(text)).alias("piece"))


def token_counts(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys + [token, n]``: single-space tokens, empty ones included."""
    keys = list(keys)
    tokens = _pieces(docs, keys, F.col(text_col)).select(*keys, F.explode(tx.tokens("piece")).alias("token"))
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def _terms_of(token: Column, kind: str) -> Column:
    """The terms of one kind that a token holds."""
    return {WORD: lambda: tx.words(token), CHAR: lambda: tx.characters(token),
            CLASS: lambda: F.array(tx.length_class(token)), TOKENS: lambda: F.array(F.lit(""))}[kind]()


def term_counts(docs: DataFrame, keys: Sequence[str], kinds: Sequence[str],
                text_col: str = "text") -> DataFrame:
    """Count terms of several kinds per ``keys`` in one pass over the documents.

    Returns ``keys + [kind, term, n]``; words and characters are lower-cased.
    """
    keys = list(keys)
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), _terms_of(F.col("token"), kind).alias("terms"))
                      for kind in kinds])
    by_kind = token_counts(docs, keys, text_col).select(*keys, "n", F.explode(parts).alias("k"))
    terms = by_kind.select(*keys, "n", F.col("k.kind").alias("kind"), F.explode("k.terms").alias("raw"))
    term = F.when(F.col("kind").isin(WORD, CHAR), F.lower("raw")).otherwise(F.col("raw"))
    return terms.groupBy(*keys, "kind", term.alias("term")).agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys + [word, n]``: lower-cased word occurrences (punctuation stripped)."""
    keys = list(keys)
    ex = _pieces(docs, keys, F.col(text_col)).select(*keys, F.explode(tx.words("piece")).alias("w"))
    return ex.groupBy(*keys, F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def whitespace_word_counts(docs: DataFrame, keys: Sequence[str],
                           text_col: str = "text") -> DataFrame:
    """``keys + [word, n]``: the text is lower-cased, then split on whitespace;
    punctuation stays attached ('king,' and 'king' differ)."""
    keys = list(keys)
    ex = (_pieces(docs, keys, F.lower(F.col(text_col)))
          .select(*keys, F.explode(tx.whitespace_words("piece")).alias("word")))
    return ex.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def char_counts(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys + [ch, n]``: every code point but space, CR and LF, each
    lower-cased on its own (full mapping; the result may be two code points)."""
    return term_counts(docs, keys, [CHAR], text_col).select(*keys, F.col("term").alias("ch"), "n")


def length_class_counts(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys + [class, n]``: single-space tokens by length class; classes
    without tokens have no row."""
    return term_counts(docs, keys, [CLASS], text_col).select(*keys, F.col("term").alias("class"), "n")


def merge_counts(*tables: DataFrame, keys: Sequence[str], term: str = "word") -> DataFrame:
    """Merge frequency tables by adding counts (UNION ALL, then sum)."""
    keys = list(keys)
    u = tables[0]
    for t in tables[1:]:
        u = u.unionByName(t)
    return u.groupBy(*keys, term).agg(F.sum("n").alias("n"))
