"""Count the tokens of a lower-casing word BPE without producing identifiers."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.common import map_texts
from textlens.llm.vocabularies import tokenizer_file

#: A worker keeps the counts of at most this many words, and of as many pieces of words.
CACHED_WORDS = 1_000_000


class Merges:
    """The merges of a byte-pair vocabulary, with symbols as numbers."""

    def __init__(self, pairs: list[tuple[str, str]]):
        numbers: dict[str, int] = {}
        for left, right in pairs:
            for symbol in (left, right, left + right):
                numbers.setdefault(symbol, len(numbers))
        self.numbers, self.size = numbers, len(numbers) + 1  # one more for symbols that never merge
        self.ranks = {numbers[left] * self.size + numbers[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [numbers[left + right] for left, right in pairs]

    def count(self, symbols: list[str]) -> int:
        """Symbols left after merging: those at first less one for each merge.

        A heap holds the adjacent pairs that can merge, lowest rank first and
        then leftmost; a linked list holds the symbols.  ``waiting[i]`` is the
        rank of the pair that symbol i now begins; a pair in the heap that
        differs from it is out of date and skipped.
        """
        count, size, rank_of = len(symbols), self.size, self.ranks.get
        chain = [self.numbers.get(symbol, size - 1) for symbol in symbols]
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        waiting = [rank_of(left * size + right) for left, right in zip(chain, chain[1:])]
        waiting.append(None)
        heap = [rank * count + i for i, rank in enumerate(waiting) if rank is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = divmod(heapq.heappop(heap), count)
            if waiting[i] != rank:
                continue
            merges += 1
            gone, chain[i] = after[i], self.merged[rank]
            waiting[gone], waiting[i], after[i] = None, None, after[gone]
            if after[i] < count:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < count:
                    waiting[a] = rank = rank_of(chain[a] * size + chain[b])
                    if rank is not None:
                        heapq.heappush(heap, rank * count + a)
        return count - merges


class WordCounts(dict):
    """Token counts by white-space separated word, computed when first asked for.

    No token of this kind of vocabulary holds white space, so the counts of
    its words add up to that of a text.  Words that differ in case or
    punctuation share pieces, whose counts are kept too.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        parts = json.loads(vocabulary)
        self.merges = Merges([tuple(pair if isinstance(pair, list) else pair.split(" "))
                              for pair in parts["model"]["merges"]])
        self.suffix = parts["model"]["end_of_word_suffix"] or ""
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        plain = self.special.split(word)
        count = len(plain) - 1
        for part in filter(None, plain):
            for piece, _ in self.split(self.normalize(part)):
                count += self.pieces.get(piece) or self.count_piece(piece)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 100:
            self[word] = count
        return count

    def count_piece(self, piece: str) -> int:
        count = self.merges.count([*piece[:-1], piece[-1] + self.suffix])
        if len(self.pieces) >= CACHED_WORDS:
            self.pieces.clear()
        if len(piece) <= 100:
            self.pieces[piece] = count
        return count


@lru_cache(maxsize=2)
def word_counts(vocabulary: bytes) -> WordCounts:
    return WordCounts(vocabulary)


NOT_SPACE = regex.compile(r"\P{White_Space}+")
SEPARATORS = regex.compile("[\x1c-\x1f]")


def count_tokens(docs: DataFrame, vocabulary: bytes, carry=("doc_id",)) -> DataFrame:
    """The ``carry`` columns and ``n_tokens``, the token count of each whole ``text``.

    ``vocabulary`` is a ``tokenizers`` file of a BPE with word ends whose
    tokens never hold white space.  Its special tokens count as one where
    their strings occur.  Null and empty texts have 0 tokens; repeated rows
    stay; an empty table gives an empty one.
    """
    def compute(texts: list[bytes]):
        counts, totals = word_counts(vocabulary), []
        for text in texts:
            text = text.decode()
            # str.split() also cuts at U+001C to U+001F, which are no white space.
            words = NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()
            totals.append(sum(map(counts.__getitem__, words)))
        return [totals]

    return map_texts(docs, [("n_tokens", T.LongType(), pa.int64())], compute, carry)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of ``limit`` tokens."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"), carry=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
