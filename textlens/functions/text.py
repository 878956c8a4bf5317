"""Text expressions: ``Column -> Column`` building blocks, all JVM-side.

The patterns below are Java regular expressions passed through the DataFrame
API, so they run inside whole-stage code generation with no Python worker.

Tokenizers:

* words       - maximal runs of Unicode letters, numbers and ``_``
  (``o'er`` is two words, ``x_1`` one; a combining mark splits a word).
* whitespace  - maximal runs of non-whitespace, whitespace being Unicode
  ``Z*`` characters, U+0009..U+000D, U+001C..U+001F and U+0085.
* tokens      - single-space tokens: every text gets one ``\\n`` appended, is
  cut into lines at ``\\r\\n``, ``\\r`` or ``\\n`` and each line at every
  U+0020; empty pieces are tokens.
* characters  - every code point except U+0020, ``\\r`` and ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line break: CR LF is one break, a lone CR or LF is one break.
EOL = r"\r\n|\r|\n"
# A line break at the very end of the text.
FINAL_EOL = r"(?:\r\n|\r|\n)\z"
# Run of non-whitespace (the complement of Python's str.split() separators).
NONSPACE = r"[^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+"
# Word: run of letters, numbers and underscore.
WORD = r"[\p{L}\p{N}_]+"
# Delimiters of single-space tokens: a line break or one U+0020.
TOKEN_DELIM = r"\r\n|[\r\n ]"
# One counted character: any code point but space, CR and LF.
CHAR = r"[^ \r\n]"
# Footer marker of fetched book texts.
FOOTER_MARKER = "-----"
# Em dash, deleted from fetched book texts.
EM_DASH = "—"
# Texts of more code points than this are tokenized line by line.
PIECE_CHARS = 65_536
# Number of title-header lines at the top of each corpus file.
HEADER_LINES = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal ill-formed subsequence becomes one
    U+FFFD, a byte-order mark stays as U+FEFF and NULL gives ''."""
    return F.coalesce(F.make_valid_utf8(_col(content).cast("string")), F.lit(""))


def is_wellformed_utf8(content: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL and empty are)."""
    c = _col(content)
    return F.coalesce(F.is_valid_utf8(c.cast("string")), F.lit(True))


def count_substring(text: Column | str, needle: str) -> Column:
    """Non-overlapping occurrences of a literal string."""
    t = _col(text)
    return F.regexp_count(t, F.lit(_quote(needle))).cast("long")


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def utf8_bad_sequences(content: Column | str) -> Column:
    """Number of U+FFFD that :func:`decode_utf8` introduces.

    U+FFFD characters already present as well-formed ``EF BF BD`` in the bytes
    are subtracted; they are found on the hex form, stepping whole bytes from
    the previous match (``\\G``) so that a match never straddles a byte.
    """
    c = _col(content)
    decoded = decode_utf8(c)
    replaced = count_substring(decoded, "�")
    present = F.regexp_count(F.hex(c), F.lit(r"\G(?:[0-9A-F]{2})*?EFBFBD"))
    return (replaced - F.coalesce(present, F.lit(0))).cast("long")


def lines(text: Column | str) -> Column:
    """Array of lines: split at CR LF, CR or LF; a final break does not start
    another line, '' has no lines, blank lines are kept."""
    t = _col(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(t, FINAL_EOL, ""), EOL, -1))


def line_count(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t == "", F.lit(0)).otherwise(
        F.regexp_count(F.regexp_replace(t, FINAL_EOL, ""), F.lit(EOL)) + 1).cast("long")


def strip_header(text: Column | str, n: int = HEADER_LINES, sep: str = "") -> Column:
    """Drop the first ``n`` lines and join the rest with ``sep``; ``n`` or
    fewer lines give ''.  With ``sep=''`` a line's last word fuses with the
    next line's first, and no line-break character survives."""
    parts = F.split(_col(text), EOL, -1)
    rest = F.slice(parts, n + 1, F.greatest(F.size(parts) - n, F.lit(0)))
    return F.array_join(rest, sep)


def cut_footer(text: Column | str, marker: str = FOOTER_MARKER) -> Column:
    """Keep the text before the first ``marker``, or all of it when absent."""
    return F.substring_index(_col(text), marker, 1)


def delete_em_dashes(text: Column | str) -> Column:
    """Delete every em dash, so a lone dash stops being a word and 'a—b' is 'ab'."""
    return F.replace(_col(text), F.lit(EM_DASH), F.lit(""))


def whitespace_words(text: Column | str) -> Column:
    """Array of maximal non-whitespace runs (Python ``str.split()``)."""
    return F.regexp_extract_all(_col(text), F.lit(NONSPACE), 0)


def whitespace_word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(_col(text), F.lit(NONSPACE)), F.lit(0)).cast("long")


def words(text: Column | str) -> Column:
    """Array of words (letters, numbers, underscore), case kept."""
    return F.regexp_extract_all(_col(text), F.lit(WORD), 0)


def pieces(text: Column | str) -> Column:
    """The text whole, or cut after every ``\\n`` if it is longer than PIECE_CHARS.

    No tokenizer joins anything over a line feed, so the pieces have the same
    words and tokens as the text, and no array ever holds all those of a very
    long document.
    """
    t = _col(text)
    return F.when(F.length(t) > PIECE_CHARS, F.split(t, "\n", -1)).otherwise(F.array(t))


def character_counts(text: Column | str) -> Column:
    """Array of (ch, n): how often each lower-cased character occurs, in order of ``ch``.

    Counts as :func:`characters` does, each character lower-cased on its own.
    The distinct characters are gathered line by line; each is then counted by
    how much shorter the text is without it, so no character gets a row.
    """
    t = _col(text)
    distinct = F.aggregate(F.split(t, "\n", -1), F.array().cast("array<string>"),
                           lambda seen, line: F.array_union(seen, characters(line)))
    counted = F.array_sort(F.transform(distinct, lambda c: F.struct(
        F.lower(c).alias("ch"), (F.length(t) - F.length(F.replace(t, c, F.lit("")))).cast("long").alias("n"))))

    def merge(done: Column, one: Column) -> Column:
        last = F.element_at(done, -1)
        both = F.struct(one["ch"].alias("ch"), (last["n"] + one["n"]).alias("n"))
        return (F.when(F.size(done) == 0, F.array(one))
                .when(last["ch"] == one["ch"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both)))
                .otherwise(F.concat(done, F.array(one))))

    return F.aggregate(counted, F.array().cast("array<struct<ch:string,n:bigint>>"), merge)


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD)), F.lit(0)).cast("long")


def tokens(text: Column | str) -> Column:
    """Array of single-space tokens, empty ones included ('' gives [''])."""
    parts = F.split(F.concat(_col(text), F.lit("\n")), TOKEN_DELIM, -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def token_count(text: Column | str) -> Column:
    """Number of single-space tokens: one per delimiter of ``text + '\\n'``."""
    return F.regexp_count(F.concat(_col(text), F.lit("\n")), F.lit(TOKEN_DELIM)).cast("long")


def characters(text: Column | str) -> Column:
    """Array of counted code points (all but space, CR and LF), case kept."""
    return F.regexp_extract_all(_col(text), F.lit(CHAR), 0)


def length_class(token: Column | str) -> Column:
    """Length class of a token in code points: 1 Tiny; 0 or 2-4 Small;
    5-9 Medium; 10 or more Big."""
    n = F.length(_col(token))
    return (F.when(n == 1, "Tiny").when(n <= 4, "Small").when(n <= 9, "Medium")
            .otherwise("Big"))


#: Length classes in report order.
LENGTH_CLASSES = ("Tiny", "Small", "Medium", "Big")
