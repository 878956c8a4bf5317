"""Encoding, decoding and token counts against the tokenizers' own libraries."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm.encoding import decode_documents, encode_documents
from textlens.llm.token_counts import Merges, count_tokens
from textlens.llm.vocabularies import byte_encoding, tokenizer_file


@pytest.mark.parametrize("chunk,overlap", [(50_000, 1_000), (200, 40), (60, 8)])
def test_encoding_equals_the_library_for_any_chunks(docs, no_docs, texts, chunk, overlap):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(docs, ranks, chunk=chunk, overlap=overlap)
    rows = decode_documents(encoded, ranks, carry=["doc_id", "ids", "n_tokens"]).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, 5])
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = byte_encoding(ranks).encode_ordinary(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == text
    assert encode_documents(no_docs, ranks).count() == 0


def test_counts_equal_the_library(docs, no_docs, texts):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    special = docs.withColumn("text", F.concat("text", F.lit("x<|endoftext|>Y's")))
    for table, suffix in ((docs, ""), (special, "x<|endoftext|>Y's")):
        for row in count_tokens(table, vocabulary).collect():
            text = texts[row.doc_id]
            text = "" if text is None else text + suffix
            assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert count_tokens(no_docs, vocabulary).count() == 0


def test_merges_take_the_lowest_rank_then_the_leftmost():
    merges = Merges([("a", "a"), ("aa", "b"), ("b", "c")])
    assert merges.count(list("aaab")) == 3  # aa a b
    assert merges.count(list("aabc")) == 2  # aab c
    assert merges.count(list("x")) == 1
