"""Byte-level BPE encoding of whole documents, long ones in parallel chunks, and decoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.common import map_texts
from textlens.llm.vocabularies import SPLIT_PATTERN, byte_encoding, tokenizer_file

#: Longer texts are cut into chunks of this many characters, each of which
#: also holds the first OVERLAP characters of the next.
CHUNK, OVERLAP = 50_000, 1_000

#: Python's ``\s`` also holds U+001C to U+001F, which are no white space here.
PRE_TOKEN = regex.compile(SPLIT_PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"[^\s", r"[^\p{White_Space}")
                          .replace(r"\s", r"\p{White_Space}"))
SPACE_OR_QUOTE = regex.compile(r"[\p{White_Space}']")


def _encode(texts: list[bytes], rank_file: bytes) -> list[bytes]:
    encoding = byte_encoding(rank_file)
    return [encoding.encode_to_numpy(text.decode(), disallowed_special=()).astype("<u4").tobytes()
            for text in texts]


def pre_token_ends(text: str, start: int, stop: int) -> list[int]:
    """Ends of pre-tokens in ``text[start:stop]`` that hold wherever the text was cut.

    Left out are ends that the characters around could move: after white space
    or an apostrophe, between two letters (after a contraction), and within
    two characters of the end of ``text``.
    """
    ends = []
    for match in PRE_TOKEN.finditer(text):
        end = match.end()
        if end >= min(stop, len(text) - 1):
            break
        if end > start and not SPACE_OR_QUOTE.match(text[end - 1]) \
                and not (text[end - 1].isalpha() and text[end].isalpha()):
            ends.append(end)
    return ends


def _chunk_ends(texts: list[bytes], chunk: int, overlap: int):
    """Pre-token ends in the overlaps at the head and the tail of each chunk, from its start."""
    decoded = [text.decode() for text in texts]
    return ([pre_token_ends(text[:overlap + 2], 0, overlap) for text in decoded],
            [[end - chunk for end in pre_token_ends(text, chunk, chunk + overlap)] for text in decoded])


def _encode_long(docs: DataFrame, rank_file: bytes, carry: list[str], chunk: int, overlap: int) -> DataFrame:
    count = F.ceil(F.char_length("text") / chunk).cast("int")
    chunks = (docs.select(F.monotonically_increasing_id().alias("id"), "text", F.struct(*carry).alias("row"))
              .select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
              .select("id", "part", F.when(F.col("part") == 0, F.col("row")).alias("row"),
                      F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
              .repartition("id", "part"))
    ends = map_texts(chunks, [("head", T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
                              ("tail", T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))],
                     lambda texts: _chunk_ends(texts, chunk, overlap), carry=["id", "part", "row", "text"])
    # A chunk takes over from the one before at the first end that both found.
    # If there is none, its text continues the piece that the one before began.
    order = Window.partitionBy("id").orderBy("part")
    cut = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    pieces = (ends.withColumn("cut", cut)
              .withColumn("stop", chunk + F.coalesce(F.lead("cut").over(order), F.lit(0)))
              .withColumn("piece", F.count("cut").over(order))
              .withColumn("text", F.substring("text", F.coalesce("cut", F.lit(0)) + 1,
                                              F.col("stop") - F.coalesce("cut", F.lit(0))))
              .groupBy("id", "piece")
              .agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("texts"),
                   F.first("row", ignorenulls=True).alias("row"))
              .select("id", "piece", "row", F.array_join("texts.text", "").alias("text"))
              .repartition("id", "piece"))
    encoded = map_texts(pieces, [("ids", T.BinaryType(), pa.large_binary())],
                        lambda texts: [_encode(texts, rank_file)], carry=["id", "piece", "row"])
    joined = F.sort_array(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    return (encoded.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), joined.alias("ids"))
            .select("row.*", F.unhex(F.array_join("ids.ids", "")).alias("ids")))


def encode_documents(docs: DataFrame, rank_file: bytes, carry: Sequence[str] = ("doc_id",),
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every whole ``text`` as a tokenizer with the ranks in ``rank_file`` does.

    Returns the ``carry`` columns (never empty), ``ids`` (little-endian unsigned 32-bit
    integers, one after the other) and ``n_tokens``.  Null and empty texts
    have no tokens; repeated rows stay; an empty table gives an empty one.

    A text of up to ``chunk`` characters is one piece.  A longer one is cut
    into overlapping chunks that are pre-tokenized in parallel.  Neighbours
    are stitched where their pre-tokens end at the same place again, which
    makes pieces that are encoded in parallel too.
    """
    carry = [c for c in carry if c not in ("ids", "n_tokens")]
    long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk
    docs = docs.select(*dict.fromkeys([*carry, "text"]))
    whole = map_texts(docs.where(~long), [("ids", T.BinaryType(), pa.large_binary())],
                      lambda texts: [_encode(texts, rank_file)], carry)
    return (whole.unionByName(_encode_long(docs.where(long), rank_file, carry, chunk, overlap))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


def decode_documents(encoded: DataFrame, rank_file: bytes, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns and ``decoded``: the bytes of all ``ids``, one after the other."""
    def decode(all_ids: list[bytes]):
        encoding = byte_encoding(rank_file)
        return [[encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in all_ids]]

    return map_texts(encoded, [("decoded", T.BinaryType(), pa.large_binary())], decode, carry, column="ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded again, with digests of both results."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_documents(docs, ranks)
    return (decode_documents(encoded, ranks, carry=["doc_id", "n_tokens", "ids"])
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
