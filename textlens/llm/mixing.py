"""Mix sources to target weights, repeating or sampling their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.common import WORD, small, with_positions
from textlens.session import materialize

#: Documents of a source are dealt by the top 12 bits of their hash to this
#: many buckets; only the bucket in which a source's last pass ends is sorted.
BUCKET_BITS = 12

#: A document with more than this part of its source's words is long.  No source
#: has more than 1,024 of them, so they are dealt one by one.
LONG_PART = 1 / 1024

#: Rules with up to this many hashes of long documents (8 MB) are broadcast.
BROADCAST_HASHES = 1_000_000


def _key(source: str = "source") -> Column:
    """A join key in which null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _hash(seed: int, row: str = "") -> Column:
    """Places a document in its source's last pass.

    The text is part of it, so documents without an identifier differ.
    """
    return F.xxhash64(F.lit(seed), F.col(f"{row}doc_id"), F.col(f"{row}text"))


def _is_long() -> Column:
    return F.col("size") > F.col("source_size") * F.lit(LONG_PART)


def _deal_long(documents: Column, rest: Column, source_size: Column) -> Column:
    """Choose long documents for a last pass that takes ``rest`` of all words.

    ``documents`` holds (size, hash), longest first.  Each is taken with the
    chance that words still wanted have among the words still to come, if it
    fits, and always if all that come after it would leave a larger gap.
    Returns the words then wanted of the other documents, and the hashes taken.
    """
    def deal(state: Column, document: Column) -> Column:
        size, left = document["size"], state["left"]
        after = state["after"] - size
        chance = document["hash"] / F.lit(2.0**64) + F.lit(0.5)
        take = (((left > after) & (size - left < left - after))
                | ((size <= left) & (chance * state["after"] < left)))
        return F.struct(F.when(take, left - size).otherwise(left).alias("left"), after.alias("after"),
                        F.when(take, F.concat(state["taken"], F.array(document["hash"])))
                        .otherwise(state["taken"]).alias("taken"))

    start = F.struct(rest.cast("double").alias("left"), source_size.cast("double").alias("after"),
                     F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(documents, start, deal)


def water_level(shares: DataFrame, budget: float) -> float:
    """The level at which ``least(cap, weight * level)`` adds up to ``budget``.

    Sources above their cap are clamped and what they leave is shared again by
    weight, until no further source is above its cap.  ``shares`` has columns
    ``weight`` and ``cap``; only sums come to the driver.
    """
    level, clamped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * level
        row = shares.agg(F.count(F.when(full, 1)).alias("n"),
                         F.sum(F.when(full, F.col("cap"))).alias("capped"),
                         F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        if row["n"] == clamped or not row["free"]:
            return level
        clamped = row["n"]
        level = max(level, (budget - (row["capped"] or 0)) / row["free"])


def mixing_rules(docs: DataFrame, weights: DataFrame, share: float = 1.5,
                 max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How often each source's documents enter the mix.

    ``weights`` gives a ``weight`` for every ``source`` (null is a source).
    The mix holds ``share`` times all words; a source gives at most
    ``max_epochs`` times its own.  A source's target is made of whole passes
    over its documents and one last pass.  That deals the long documents first,
    then takes others in the order of a seeded hash as long as the target is
    not exceeded; one more document, that whose size is closest to what then
    is left, ends it.  So a very long text does not keep a source from its
    target as long as shorter ones can fill the gap.

    Returns a row per source: ``key``, ``source_size``, ``target``, ``passes``,
    ``long_hashes`` (long documents in the last pass), ``last_hash`` (the last
    pass takes others with hashes up to it) and ``extra_hash``.
    """
    sizes = materialize(docs.select(
        _key().alias("key"), _hash(seed).alias("hash"), _words().alias("size")))
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    shares = materialize(
        totals.join(weights.select(_key().alias("key"), F.col("weight").cast("double")), "key", "left")
        .select("key", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")))
    budget = share * (shares.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(shares, budget)
    targets = (shares.withColumn("target", F.least("cap", F.col("weight") * F.lit(level)))
               .withColumn("passes", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(F.lit(0)).cast("long"))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .drop("weight", "cap"))
    sizes = sizes.join(small(targets.select("key", "source_size")), "key")
    # Rows that repeat a whole document are taken alike, so they count as one.
    long = (sizes.where(_is_long()).groupBy("key", "hash").agg(F.sum("size").alias("size"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("size", "hash")), asc=False).alias("long")))
    dealt = _deal_long(F.coalesce("long", F.array().cast("array<struct<size: bigint, hash: bigint>>")),
                       F.col("rest"), F.col("source_size"))
    targets = materialize(targets.join(long, "key", "left").withColumn("dealt", dealt)
                          .withColumn("rest", F.greatest("dealt.left", F.lit(0.0)))
                          .withColumn("long_hashes", F.col("dealt.taken")).drop("long", "dealt"))
    sizes, chosen = sizes.where(~_is_long()).drop("source_size"), targets.select("key", "long_hashes")
    targets = targets.drop("long_hashes")

    # The bucket in which the running sum of sizes passes what the last pass takes.
    bucket = F.shiftright("hash", 64 - BUCKET_BITS)
    filled = (sizes.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
    running = F.expr("sum(size) over (partition by key order by bucket)")
    ends = (filled.withColumn("sum", running).join(targets, "key")
            .where((F.col("sum") > F.col("rest")))
            .groupBy("key").agg(F.min_by(F.struct("bucket", (F.col("sum") - F.col("size")).alias("before")),
                                         "bucket").alias("end")))
    targets = small(materialize(targets.join(ends, "key", "left")))
    inside = (sizes.join(targets, "key").where(bucket == F.col("end.bucket"))
              .withColumn("sum", F.col("end.before")
                          + F.expr("sum(size) over (partition by key order by hash)"))
              .where(F.col("sum") <= F.col("rest"))
              .groupBy("key").agg(F.max("hash").alias("hash"), F.max("sum").alias("sum")))
    first_hash = F.shiftleft(F.col("end.bucket"), 64 - BUCKET_BITS)
    lowest, highest = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    takes_all = F.col("end").isNull() & (F.col("rest") > 0)
    rules = small(materialize(targets.join(inside, "key", "left").select(
        "key", "source_size", "target", "passes",
        F.coalesce("hash", F.when(takes_all, highest), F.when(first_hash > lowest, first_hash - 1), lowest)
        .alias("last_hash"),
        (F.col("rest") - F.coalesce("sum", "end.before", F.lit(0))).alias("gap"))))
    extra = (sizes.join(rules, "key")
             .where((F.col("hash") > F.col("last_hash")) & (F.col("size") > 0)
                    & (F.col("size") < 2 * F.col("gap")))
             .groupBy("key").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "hash"))["hash"]
                                 .alias("extra_hash")))
    return materialize(rules.join(extra, "key", "left").join(chosen, "key").drop("gap"))


def mix_sources(docs: DataFrame, rules: DataFrame, seed: int = 7) -> DataFrame:
    """Say for each document how many ``copies`` of it the mix takes.

    Returns ``row`` (the document's columns), ``size`` in words,
    ``source_size``, ``target`` and ``copies``.  Null or empty texts have size
    0 and are carried along with their source's whole passes.  Rows that
    repeat both ``doc_id`` and text are taken alike.  An empty table gives an
    empty mix.
    """
    hashed = _hash(seed, "row.")
    hashes = rules.agg(F.sum(F.size("long_hashes") + 1)).first()[0] or 0
    rules = F.broadcast(rules) if hashes <= BROADCAST_HASHES else rules
    in_order = (((hashed <= F.col("last_hash")) & (hashed > F.lit(-(1 << 63))))
                | hashed.eqNullSafe(F.col("extra_hash")))
    last = F.when(_is_long(), F.array_contains("long_hashes", hashed)).otherwise(in_order)
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"), _words().alias("size"))
    return rows.join(rules, "key").select(
        "row", "size", "source_size", "target", (F.col("passes") + F.when(last, 1).otherwise(0)).alias("copies"))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources by code point, null last."""
    ranked = with_positions(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(values, (F.col("position") % len(cycle)).cast("int")).alias("weight"))


def repeat_documents(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    mixed = mix_sources(docs, rules).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed at weights 3, 1, 2, with the words taken of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    rules = mixing_rules(docs, cyclic_weights(docs))
    return mix_sources(docs, rules).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
