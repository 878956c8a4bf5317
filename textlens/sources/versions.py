"""Tables that are replaced as a whole while others read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textlens.session import hadoop_fs, path_exists

PREFIX = "version="


class VersionedTable:
    """A Parquet table at ``path`` whose readers see the old rows or the new, never none.

    Every replacement is written to a numbered folder of its own.  It counts
    once Spark has marked the folder as complete, so a run that fails leaves
    the table as it was.  Two runs that replace the table at the same time
    cannot write the same number: the later one fails or comes after.
    Nothing is deleted; readers that began with an older version can finish.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _numbers(self, spark: SparkSession) -> list[int]:
        if not path_exists(spark, self.path):
            return []
        fs, path = hadoop_fs(spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name[len(PREFIX):]) for name in names if name.startswith(PREFIX))

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [n for n in self._numbers(spark) if path_exists(spark, f"{self.path}/{PREFIX}{n}/_SUCCESS")]

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Make the rows of ``df``, which may come from this table, its new content."""
        spark = df.sparkSession
        number = max(self._numbers(spark), default=0) + 1
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{PREFIX}{number}")
        return self.read(spark, number)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest complete version, or the one asked for."""
        if version is None:
            complete = self.versions(spark)
            if not complete:
                raise FileNotFoundError(f"{self.path} has no complete version")
            version = complete[-1]
        return spark.read.parquet(f"{self.path}/{PREFIX}{version}")
