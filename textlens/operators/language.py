"""Language guess from the most frequent characters.

A profile is a set of letters typical of a language.  A text's score for a
profile is how many of its six most frequent characters are in the profile,
order ignored.  The guess is Polish when the Polish score is greater than the
English one and English otherwise - ties and empty texts included - so it is
Polish exactly when 'z' is among the top six and 't' is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Language profiles: name and its typical letters, as given by the method.
PROFILES = (("Polish", "iaeozn"), ("English", "etaoin"))
POLISH_LETTERS = "iaeozn"
ENGLISH_LETTERS = "etaoin"
#: How many top characters are compared with the profiles.
TOP_CHARS = 6


def profile_score(top_chars: Column, letters: str) -> Column:
    """How many entries of ``top_chars`` are among ``letters``."""
    letter_array = F.array(*[F.lit(c) for c in letters])
    return F.coalesce(F.size(F.array_intersect(top_chars, letter_array)), F.lit(0)).cast("int")


def guess(polish_score: Column, english_score: Column) -> Column:
    return F.when(polish_score > english_score, "Polish").otherwise("English")
