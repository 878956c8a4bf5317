"""Ranking: top-k per group and a full rank that scales with skewed groups.

Ties are always broken by the key, ascending, so results never depend on
partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order_by`` order, with
    their 1-based position in ``rank_col``.

    Written as ``row_number() <= k`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each task forwards at most ``k``
    rows per group, so a hot group never gathers its whole table in one task.
    With no keys, the same limit applies to the whole table.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by)) if keys else \
        Window.orderBy(*_order(order_by))
    if not keys:
        # A global top-k: Spark's TakeOrderedAndProject keeps k rows per task.
        limited = df.orderBy(*_order(order_by)).limit(k)
        return limited.withColumn(rank_col, F.row_number().over(w))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def full_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
              rank_col: str = "rank", few_groups: bool = False) -> DataFrame:
    """Number every row of each ``keys`` group 1, 2, ... in ``order_by`` order.

    ``order_by`` must make rows unique within a group (the key breaks ties).

    A window partitioned by the group would pull a hot group (one corpus may
    hold a third of all words) into one task.  Instead the table is sorted
    globally, which range-partitions it from a sample so a large group is cut
    across many tasks; each row gets its position inside its sorted partition,
    and a small table of per-(group, partition) counts - at most one row per
    partition plus one per group - turns that into an offset within the group.

    The tagged rows are checkpointed to the shared work folder, so both uses
    see the same positions and a lost executor recomputes nothing upstream.

    The offsets table has at most one row per sorted partition plus one per
    group.  With ``few_groups`` (groups from a bounded catalog, such as
    corpora) that bound is small, so it is broadcast and the large tagged
    table is not shuffled again; otherwise adaptive execution chooses.
    """
    from textlens.session import materialize

    keys = list(keys)
    order = [F.col(k) for k in keys] + _order(order_by)
    tagged = (df.orderBy(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_rid", 33)))
    tagged = materialize(tagged)
    w = Window.partitionBy(*keys).orderBy("_part") if keys else Window.orderBy("_part")
    offsets = (tagged.groupBy(*keys, "_part")
               .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_before", F.coalesce(
                   F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_cnt"))
    joined = tagged.join(F.broadcast(offsets) if few_groups else offsets,
                         keys + ["_part"], "inner")
    return (joined.withColumn(rank_col, (F.col("_before") + F.col("_rid") - F.col("_first") + 1)
                              .cast("int"))
            .drop("_rid", "_part", "_first", "_before"))


def ranked_list(df: DataFrame, keys: Sequence[str], rank_col: str, item: Column,
                name: str) -> DataFrame:
    """Collect already-limited ranked rows into one ordered array per group.

    Input groups are small (a top-k result), so ``collect_list`` is bounded.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct(F.col(rank_col).alias("r"), item.alias("v")))).alias("_l"))
    return agg.select(*keys, F.transform("_l", lambda s: s["v"]).alias(name))
