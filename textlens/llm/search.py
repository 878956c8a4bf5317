"""Rank all documents for each of many search items in two passes over the documents.

The usual search is turned around: the items' terms form the index, every
document streams through it, and each item keeps its best documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.common import texts_of
from textlens.session import ship_package

#: Bytes that belong to terms (ASCII letters and digits, all of UTF-8 beyond
#: ASCII), in lower case; every other byte becomes a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Text of the items that are searched for at once; more are dealt into blocks.
BLOCK_BYTES = 16 * 1024 * 1024


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemIndex:
    """An inverted index over items: which items hold each term."""

    def __init__(self, items: dict[int, set[bytes]]):
        holders = defaultdict(list)
        for item, terms in items.items():
            for term in terms:
                holders[term].append(item)
        self.size = len(items)
        self.terms = {term: i for i, term in enumerate(holders)}
        self.holders = [np.array(of) for of in holders.values()]

    def found(self, words) -> list[bytes]:
        return list(self.terms.keys() & words)


def term_statistics(docs: DataFrame, index) -> tuple[int, int, Counter]:
    """Documents with a term, the terms of all documents, and in how many documents each indexed term stands.

    ``index`` is a broadcast ItemIndex.  Tasks count by themselves; at most
    one row per task and term is shuffled, and one per term is returned.
    """
    def count(batches):
        documents = terms = 0
        holding = Counter()
        for batch in batches:
            for text in texts_of(batch):
                words = terms_of(text)
                documents += bool(words)
                terms += len(words)
                holding.update(map(index.value.terms.get, index.value.found(set(words))))
        holding |= {-1: documents, -2: terms}
        yield pa.RecordBatch.from_pydict({"term": pa.array(holding.keys(), pa.int64()),
                                          "n": pa.array(holding.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    holding = Counter(dict(map(tuple, counted.collect())))
    return holding.pop(-1, 0), holding.pop(-2, 0), holding


class BestDocuments:
    """The best ``k`` documents of every item, in one bounded heap for each."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.heaps: list[list] = [[] for _ in range(items)]
        self.least = np.ones(items, "int64")    # a lower score cannot enter an item's heap

    def update(self, doc_id: int | None, scores: np.ndarray) -> None:
        place = -math.inf if doc_id is None else -doc_id    # of equal scores the smallest identifier wins
        for item in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[item], (int(scores[item]), place, doc_id)
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry[:2] > heap[0][:2]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(item, doc_id, score) for item, heap in enumerate(self.heaps) for score, _, doc_id in heap]
        return pa.RecordBatch.from_pydict({
            name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(("item", "doc_id", "score"))})


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Ranks for items that fit into memory together."""
    spark = docs.sparkSession
    texts = defaultdict(set)
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).collect():
        texts[item_id].update(terms_of(bytes(text or b"")))
    ids = spark.createDataFrame(list(enumerate(texts)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    index = spark.sparkContext.broadcast(ItemIndex(dict(enumerate(texts.values()))))
    documents, all_terms, holding = term_statistics(docs, index)
    weights = spark.sparkContext.broadcast([term_weight(documents, holding[i]) for i in range(len(index.value.terms))])

    def rank(batches):
        best, scores = BestDocuments(index.value.size, k), np.zeros(index.value.size, "int64")
        terms, holders = index.value.terms, index.value.holders
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                words = terms_of(text)
                counts = Counter(words)
                found = index.value.found(counts.keys())
                if not found:
                    continue
                length = 8 * (10 + 90 * len(words) * documents // all_terms)
                scores[:] = 0
                for word in found:
                    term, often = terms[word], counts[word]
                    scores[holders[term]] += weights.value[term] * (10**9 * often // (1000 * often + length))
                best.update(doc_id, scores)
        yield best.rows()

    found = docs.select("doc_id", "text").mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and
    ``text``.  A document's score is the sum over the item's distinct terms of
    the term's weight, which falls with the number of documents that hold it,
    times a share that rises with its occurrences and falls with the length of
    the document (BM25 in whole numbers, so results never depend on the order
    of additions).  Only scores above 0 count.  Equal scores rank by
    ``doc_id``, null last; repeated rows rank one by one.  Rows of equal
    ``item_id``, null included, are one item.  Null and empty texts match
    nothing; an empty table on either side gives an empty result.

    Items are sent to the tasks in blocks of about BLOCK_BYTES of text.  Every
    task returns at most ``k`` rows an item, whatever the size of the texts.
    """
    ship_package(docs.sparkSession)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = _rank_block(docs, items.where(block == 0), k)
    for i in range(1, blocks):
        ranked = ranked.unionByName(_rank_block(docs, items.where(block == i), k))
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that each benchmark item matches best, to find where a benchmark leaked into the corpus."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
