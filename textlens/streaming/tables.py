"""Stream sources and the keyed upsert table that streaming jobs write.

A :class:`KeyedTable` is a Parquet folder partitioned by micro-batch id
(``_batch=<id>``).  Each batch writes the rows whose value it changes into its
own partition, overwriting that partition if the batch is replayed after a
failure, so a replay is idempotent.  The current table is the newest row per
key.  Merges compare a batch only with the partitions of earlier batches, so
a replayed batch computes exactly what it computed the first time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.operators.ranking import top_k
from textlens.session import hadoop_fs, path_exists
from textlens.sources.tables import SCHEMAS, table_path

BATCH = "_batch"


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a stream, with its declared schema.

    By default that is ``<name>.parquet``, one file or a folder of part files.
    With ``glob``, all files of ``folder`` that match it belong to the table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # Written as a pattern, the path may be a single file; a plain path must be a folder.
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")


class KeyedTable:
    """An upsert table keyed by ``keys`` (see module docstring).

    Every ``compact_every`` batches, the current rows are also written as a
    snapshot (``<path>_snapshots/upto=<batch>``).  Readers start from the
    newest snapshot older than what they ask for and add only the batches
    after it, so reading stays proportional to the table plus the recent
    batches rather than to the whole history.  Nothing is deleted: older
    batch folders stay, they are just no longer read.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType,
                 compact_every: int = 20):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store the changed rows of one micro-batch (replays overwrite), and
        snapshot the table every ``compact_every`` batches."""
        df.select(*self._columns()).write.mode("overwrite").parquet(
            f"{self.path}/{BATCH}={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = df.sparkSession
            self.current(spark, before_batch=batch_id + 1).write.mode("overwrite").parquet(
                f"{self.snapshots}/upto={batch_id}")

    def _latest_snapshot(self, spark: SparkSession, before_batch: int | None) -> int | None:
        if not path_exists(spark, self.snapshots):
            return None
        fs, p = hadoop_fs(spark, self.snapshots)
        done = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("upto=") and path_exists(
                    spark, f"{self.snapshots}/{name}/_SUCCESS"):
                done.append(int(name[len("upto="):]))
        usable = [u for u in done if before_batch is None or u < before_batch]
        return max(usable) if usable else None

    def _all(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The newest row per key, from batches before ``before_batch`` (all
        batches when None)."""
        rows = self._all(spark)
        if before_batch is not None:
            rows = rows.where(F.col(BATCH) < before_batch)
        upto = self._latest_snapshot(spark, before_batch)
        if upto is not None:
            snap = (spark.read.schema(self.schema).parquet(f"{self.snapshots}/upto={upto}")
                    .withColumn(BATCH, F.lit(upto).cast("long")))
            rows = rows.where(F.col(BATCH) > upto).unionByName(snap)
        latest = top_k(rows, self.keys, [F.desc(BATCH)], 1, rank_col="_r")
        return latest.select(*self._columns())

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one micro-batch wrote (read back, not recomputed)."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={batch_id}")

    def has_batches_before(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether an earlier micro-batch wrote to the table (a replay of the
        first batch still counts as the first)."""
        if not path_exists(spark, self.path):
            return False
        fs, p = hadoop_fs(spark, self.path)
        prefix = f"{BATCH}="
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith(prefix) and int(name[len(prefix):]) < batch_id:
                return True
        return False

    def appended(self, spark: SparkSession) -> DataFrame:
        """Every stored row, for tables that only append (never snapshotted)."""
        return self._all(spark).select(*self._columns())


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
