"""Quality rules for documents: repetition, and how public tokenizers cope with the text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.common import map_texts
from textlens.llm.vocabularies import byte_encoding, tokenizer_file

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: A worker keeps the tokens of about this many words, also while it does other work.
CACHED_WORDS = 200_000
#: Texts are measured together up to this size, so that new words are looked up at once.
GROUP_BYTES = 4 << 20
#: Token entropy is taken over stretches of about this many tokens, fewer than
#: the shortest acceptable text has.  So texts of all lengths are measured
#: alike; over whole texts it levels off while the most it could be grows.
ENTROPY_TOKENS = 64


@dataclass(frozen=True)
class Band:
    """What a tokenizer may make of ordinary text of one language or script."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    least_entropy: float  # bits per token, as a share of the most that so many tokens can have


#: Bands by language code, then by script for other languages.  Characters per
#: token and byte fallback reject what is hardly language (encoded data, broken
#: characters).  Prose hardly repeats a token within a few lines, so low entropy
#: shows markup, marks strewn between words, tables and phrases said over and
#: over.
BANDS = {
    "en": Band(1.6, 7.0, 0.10, 0.81),
    "de": Band(1.6, 7.0, 0.10, 0.82),
    "es": Band(1.6, 7.0, 0.10, 0.82),
    "fr": Band(1.6, 7.0, 0.10, 0.82),
    "Latin": Band(1.4, 7.0, 0.15, 0.80),
    "Other": Band(0.3, 7.0, 0.90, 0.50),
}


class WordTokens(dict):
    """Numbers words and holds what two vocabularies make of them.

    The one with byte fallback gives the number of tokens and of bytes among
    them, the one of byte ranks, which splits runs of marks further, the
    tokens for the entropy.  Neither joins text across a space, so a text's
    tokens are those of its words, and each word is looked up once.
    """

    def __init__(self, piece_model: bytes, rank_file: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.ranks = byte_encoding(rank_file)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.counts = np.zeros((0, 2), np.int64)
        self.tokens = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def learn(self) -> None:
        """Tokenize the words that were numbered since the last call."""
        words = [word.decode() for word in self.new]
        pieces = self.pieces.encode(words, num_threads=1)
        counts = [(len(found), int(self.is_byte[found].sum())) for found in pieces]
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64).reshape(-1, 2)])
        tokens = [self.ranks.encode_ordinary(" " + word) for word in words]
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(tokens), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.new = []

    def measure(self, numbers: np.ndarray, chars: int) -> tuple[float, float, float]:
        """Characters per token, share of byte-fallback tokens, relative token entropy."""
        pieces, fallback = self.counts[numbers].sum(axis=0)
        start, count = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        tokens = self.tokens[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
        return chars / pieces, fallback / pieces, relative_entropy(tokens)


def relative_entropy(tokens: np.ndarray) -> float:
    """Bits per token as a share of the most that so many tokens can have.

    The mean over equal stretches that cover all tokens.
    """
    if len(tokens) < 2:
        return 0.0
    stretches = max(1, len(tokens) // ENTROPY_TOKENS)
    stretch = np.arange(len(tokens)) * stretches // len(tokens)
    length = np.bincount(stretch)
    ordered = np.sort(stretch << 32 | tokens)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    seen, of = np.diff(first, append=len(tokens)), length[ordered[first] >> 32]
    bits = np.bincount(ordered[first] >> 32, seen / of * np.log2(of / seen))
    return float((bits / np.log2(length)).mean())


@lru_cache(maxsize=1)
def word_tokens(piece_model: bytes, rank_file: bytes) -> WordTokens:
    return WordTokens(piece_model, rank_file)


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three words found more than once."""
    if len(numbers) < 4:
        return 0
    if numbers.max() >= 1 << 21:  # three numbers would not fit into 63 bits
        numbers = np.unique(numbers, return_inverse=True)[1]
        pairs = np.unique(numbers[:-1] << 31 | numbers[1:], return_inverse=True)[1]
        windows = pairs[:-1] << 31 | numbers[2:]
    else:
        windows = numbers[:-2] << 42 | numbers[1:-1] << 21 | numbers[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.isin(windows, again)
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= twice
    return int(covered.sum())


def _measure(texts: list[bytes], piece_model: bytes, rank_file: bytes):
    tokens, rows, at = word_tokens(piece_model, rank_file), [], 0
    while at < len(texts):
        if len(tokens) > CACHED_WORDS:
            tokens.forget()
        numbered, size = [], 0
        while at < len(texts) and size < GROUP_BYTES:
            numbered.append((texts[at], tokens.numbers(texts[at].split())))
            size += len(texts[at])
            at += 1
        tokens.learn()
        for text, numbers in numbered:
            solid = text.translate(None, WHITE_SPACE)
            chars = len(solid.decode())
            lines = [line for line in text.split(b"\n") if line.strip()]
            rows.append((len(numbers), chars, len(solid) - len(solid.translate(None, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(numbers),
                         *(tokens.measure(numbers, chars) if len(numbers) else (None, None, None))))
    return zip(*rows) if rows else [[]] * len(MEASURES)


MEASURES = [(name, T.LongType(), pa.int64()) for name in
            ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    (name, T.DoubleType(), pa.float64()) for name in ("chars_per_token", "byte_share", "token_entropy")]


def _in_band(bands: Mapping[str, Band], language: Column) -> Column:
    """Whether the measures lie in the band of the language, or else of the script."""
    def inside(band: Band) -> Column:
        return (F.col("chars_per_token").between(band.least_chars_per_token, band.most_chars_per_token)
                & (F.col("byte_share") <= band.most_byte_share)
                & (F.col("token_entropy") >= band.least_entropy))

    verdict = F.when(F.col("latin"), inside(bands["Latin"])).otherwise(inside(bands["Other"]))
    for name, band in bands.items():
        if name not in ("Latin", "Other"):
            verdict = F.when(language.eqNullSafe(F.lit(name)), inside(band)).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def judge_documents(docs: DataFrame, piece_model: bytes, rank_file: bytes,
                    carry: Sequence[str] = ("doc_id",), bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Measure every whole ``text`` and say whether it is ``kept``.

    Returns the ``carry`` columns, the measures, ``base_failed`` (fewer than
    50 words, or more than half of the words in repeated three-word windows)
    and ``kept``: base rules passed, and tokenizer measures inside the band of
    ``lang`` (null or unknown: of the script that most letters belong to).
    Null and empty texts have no words and are not kept; very long texts are
    judged like their parts; repeated rows get equal verdicts.
    """
    made = [name for name, _, _ in MEASURES] + ["base_failed", "kept"]
    carry = [c for c in carry if c not in made]
    # The script of a text shows in its bytes: Latin letters take one or two.
    latin = F.octet_length("text") < 1.5 * F.char_length("text")
    rows = docs.select(F.struct(*carry).alias("row"), "text", "lang", latin.alias("latin"))
    measured = map_texts(rows, MEASURES, lambda texts: _measure(texts, piece_model, rank_file),
                         carry=["row", "lang", "latin"])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~base_failed & _in_band(bands, F.lower("lang"))
    return measured.select("row.*", *[name for name, _, _ in MEASURES],
                           base_failed.alias("base_failed"), kept.alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_documents(docs, tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
