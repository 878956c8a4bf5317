"""Score documents with a smoothed n-gram model learned from all training documents.

The model grows with the corpus, so no task ever holds it whole.  Documents are
dealt into blocks of bounded size.  Each block counts its own n-grams and asks
the shards of the model, which hold disjoint ranges of n-gram hashes, for their
counts in the whole corpus.  With the answers it builds the part of the backoff
automaton that its own texts can reach, and walks each text through it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import ship_package

#: Bytes of text in a block, and bytes of text for which the model gets another shard.
BLOCK_BYTES, SHARD_BYTES = 12 << 20, 48 << 20
#: The shorter context counts as much as this many observations of the longer one.
PRIOR = 300.0
END = b"\n"  # no word holds white space
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        value = self[word] = xxh64_intdigest(word)
        return value


class Grams:
    """The n-grams of a block of texts, hashed.

    ``grams[k][i]`` is the (k+1)-gram that ends at token i, if ``whole[k][i]``;
    near the start of a text there is none.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int):
        hashes, tokens = WordHashes(), []
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").lower().split()
            words.append(END)
            tokens.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.stops = np.cumsum(self.lengths)
        self.starts = self.stops - self.lengths
        words = np.concatenate(tokens)
        self.grams, self.whole = [words], [np.ones(len(words), bool)]
        for k in range(1, order):
            longer, whole = self.grams[-1].copy(), self.whole[-1].copy()
            longer[1:] = longer[:-1] * MIX + words[1:]
            whole[np.minimum(self.starts + k - 1, self.stops - 1)] = False
            self.grams.append(longer)
            self.whole.append(whole)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes side by side, then their second ones, and so on.

    Small numbers leave long runs of zeros, which shuffles compress well.
    """
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(planes: pa.BinaryScalar, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes.as_py(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _shard_starts(keys: np.ndarray, shards: int) -> np.ndarray:
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def ask_shards(table: pa.Table, order: int, shards: int) -> pa.Table:
    """One question for each n-gram length and shard: the block's n-grams and their training counts.

    The n-grams are sorted and given by their distances, which are small.
    """
    grams = Grams(table.column("text"), order)
    training = np.repeat(~table.column("held_out").to_numpy(), grams.lengths)
    rows = []
    for k, (gram, whole) in enumerate(zip(grams.grams, grams.whole)):
        keys = np.unique(gram[whole])
        learned, times = np.unique(gram[whole & training], return_counts=True)
        counts = np.zeros(len(keys), "<u4")
        counts[np.searchsorted(keys, learned)] = times
        starts = _shard_starts(keys, shards)
        rows += [(k, shard, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                 for shard, (a, b) in enumerate(zip(starts, starts[1:]))]
    lengths, numbers, keys, counts = zip(*rows)
    return pa.table({"block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
                     "length": pa.array(lengths, pa.int32()), "shard": pa.array(numbers, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})


def answer_blocks(table: pa.Table) -> pa.Table:
    """Corpus counts for every question to one shard, in the order of its n-grams."""
    asked = [np.cumsum(_unpacked(steps, "<u8"), dtype=np.uint64) for steps in table.column("keys")]
    counts = np.concatenate([_unpacked(counts, "<u4") for counts in table.column("counts")])
    keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(inverse, counts, minlength=len(keys)).astype("<u8")
    answers = np.split(totals[inverse], np.cumsum([len(a) for a in asked])[:-1])
    size = table.num_rows
    return pa.table({"block": table.column("block"), "length": table.column("length"),
                     "shard": table.column("shard"),
                     "counts": pa.array([_packed(a) for a in answers], pa.binary()),
                     "distinct": pa.array([int((totals > 0).sum())] * size, pa.int64()),
                     "total": pa.array([int(totals.sum())] * size, pa.int64())})


class BackoffAutomaton:
    """Smoothed n-grams as states and arcs, for the n-grams of one block.

    The state after a token is the longest n-gram that ends there.  An arc
    carries the log10 probability of its token.  A state without an arc for
    the next token passes it to the state one word shorter, at the weight of
    its failure arc.  Probabilities of known n-grams are their counts smoothed
    with ``prior`` observations spread as the shorter context says.

    Arcs and failure arcs are stored by the token at which the block's texts
    meet them: ``arcs[k][i]`` leads from the state of k words over token i (1
    if there is no such arc), ``failures[k][i]`` leaves the state of k + 1
    words that token i leads to.
    """

    def __init__(self, counts: list[np.ndarray], total: int, distinct: int, prior: float):
        self.arcs, self.failures = [], []
        for k, count in enumerate(counts):
            if k == 0:
                chance = (count + 1.0) / (total + distinct + 1.0)
                self.base, self.known = np.log10(chance), count > 0
                self.arcs.append(self.base)
            else:
                context = np.concatenate([[0], counts[k - 1][:-1]])
                chance = (count + prior * chance) / (context + prior)
                self.arcs.append(np.where(count > 0, np.log10(chance), 1.0))
            self.failures.append(np.log10(prior / (count + prior)))

    def score(self, start: int, stop: int) -> float:
        """Log10 probability of the tokens from ``start`` to ``stop``, in one pass."""
        arcs = [arc[start:stop].tolist() for arc in self.arcs]
        failures = [failure[start:stop].tolist() for failure in self.failures]
        total, words, longest = 0.0, 0, len(arcs) - 1  # words: how many the state holds
        for i in range(stop - start):
            arc = arcs[words][i]
            while arc > 0:
                words -= 1
                total += failures[words][i - 1]
                arc = arcs[words][i]
            total += arc
            if words < longest:
                words += 1
        return total


def score_block(docs: pa.Table, answers: pa.Table, order: int, prior: float) -> pa.Table:
    grams = Grams(docs.column("text"), order)
    answers = answers.sort_by([("length", "ascending"), ("shard", "ascending")])
    rows = answers.drop_columns("counts").to_pylist()
    answered = [_unpacked(counts, "<u8") for counts in answers.column("counts")]
    counts = []
    for k, (gram, whole) in enumerate(zip(grams.grams, grams.whole)):
        answer = np.concatenate([a for a, r in zip(answered, rows) if r["length"] == k])
        count = np.zeros(len(gram), np.int64)
        count[whole] = answer[np.unique(gram[whole], return_inverse=True)[1]]
        counts.append(count)
    total = sum(r["total"] for r in rows if r["length"] == 0)
    distinct = sum(r["distinct"] for r in rows if r["length"] == 0)
    model = BackoffAutomaton(counts, total, distinct, prior)
    return pa.table({
        "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
        "n_tokens": pa.array(grams.lengths, pa.int64()),
        "n_known": pa.array(np.add.reduceat(model.known, grams.starts, dtype=np.int64), pa.int64()),
        "train_tokens": pa.array([total] * docs.num_rows, pa.int64()),
        "base_score": pa.array(np.add.reduceat(model.base, grams.starts), pa.float64()),
        "score": pa.array([model.score(a, b) for a, b in zip(grams.starts.tolist(), grams.stops.tolist())],
                          pa.float64())})


def score_documents(docs: DataFrame, held_out, order: int = 2, prior: float = PRIOR,
                    block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Score every whole ``text`` under an n-gram model of the texts not ``held_out``.

    ``held_out`` is a boolean column; where it is null, the text is learned
    from.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words, one added to each count) and ``score``, both log10.  Null
    and empty texts are an end alone; repeated rows are learned from and
    scored each; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = size // block_bytes + 1, size // shard_bytes + 1
    placed = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("long").alias("block"))
    asked = placed.groupBy("block").applyInArrow(
        lambda table: ask_shards(table, order, shards),
        "block long, length int, shard int, keys binary, counts binary")
    answers = asked.groupBy("shard", "length").applyInArrow(
        answer_blocks, "block long, length int, shard int, counts binary, distinct long, total long")
    kind = placed.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, counts: score_block(texts, counts, order, prior),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
