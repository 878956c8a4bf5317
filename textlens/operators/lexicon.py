"""Noun tests as joins against a lexicon of word senses.

The lexicon holds ``(word, lang, sense_rank, head, pos)`` rows keyed by
surface form; ``head`` is the head word of the sense (often the word itself).
Three rules decide whether a word is a noun, and they give different answers:

* ``any_sense``   - some sense is a noun whose head is the word itself.
* ``first_sense`` - the first sense (``sense_rank = 1``) is a noun whose head
  is the word itself.
* ``first_pos``   - the first entry's part of speech is noun; the head is
  ignored.

The language rule of the corpus reports uses ``first_sense`` for ``EN``,
``first_pos`` for ``PL`` and finds no nouns for any other code.
Duplicate lexicon rows change nothing: each rule yields distinct
``(lang, word)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY_SENSE, FIRST_SENSE, FIRST_POS = "any_sense", "first_sense", "first_pos"

#: Lexicon rule per language code in the corpus reports.
LANGUAGE_RULES = {"EN": FIRST_SENSE, "PL": FIRST_POS}


def noun_words(lexicon: DataFrame, rule: str) -> DataFrame:
    """Distinct ``(lang, word)`` pairs that are nouns under ``rule``."""
    is_noun = F.col("pos") == "noun"
    heads_itself = F.col("head") == F.col("word")
    first = F.col("sense_rank") == 1
    cond = {ANY_SENSE: is_noun & heads_itself,
            FIRST_SENSE: first & is_noun & heads_itself,
            FIRST_POS: first & is_noun}[rule]
    return lexicon.where(cond).select("lang", "word").distinct()


def language_rule_nouns(lexicon: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Distinct ``(lang, word)`` nouns where each language uses its own rule;
    languages without a rule have no nouns."""
    rules = LANGUAGE_RULES if rules is None else rules
    parts = [noun_words(lexicon.where(F.col("lang") == code), rule)
             for code, rule in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_nouns(candidates: DataFrame, nouns: DataFrame, bounded: bool = False) -> DataFrame:
    """Rows of ``candidates`` (with ``lang`` and ``word``) whose pair is in
    ``nouns``.

    With ``bounded`` the candidates are a top-k pool whose size is bounded by
    k times the number of groups, so the pool is the broadcast side and the
    lexicon streams past it.  Otherwise it is a semi join and adaptive
    execution picks broadcast or sort-merge from measured sizes.
    """
    if bounded:
        return nouns.join(F.broadcast(candidates), ["lang", "word"], "inner")
    return candidates.join(nouns, ["lang", "word"], "left_semi")
