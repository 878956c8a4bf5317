"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE re-plans joins from measured sizes
#: (a side is broadcast only when it is measured below the threshold) and
#: splits skewed shuffle partitions; Arrow batches bounded in rows and bytes
#: keep whole archives and pages from piling up in one Python worker batch,
#: and large variable-width Arrow types let a single member exceed 2 GB.
#: Streaming state (one entry per corpus and word for the stream word
#: counts) lives in RocksDB on executor disk with changelog checkpoints
#: instead of in executor memory; a stream keeps the provider it started
#: with, so set this before a stream's first run.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.useLargeVarTypes": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set :data:`RECOMMENDED_CONF` on ``spark`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and stored tables.

    This is ``spark.checkpoint.dir`` of the session.  When it is unset and the
    session runs in local mode, a fresh temporary folder is taken and set; on
    a cluster an unset value is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not conf_dir:
        conf_dir = sc.getCheckpointDir()
    if not conf_dir:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder on shared storage")
        conf_dir = tempfile.mkdtemp(prefix="textlens-work-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`work_dir` for one run."""
    import uuid

    return f"{work_dir(spark)}/textlens/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs with Python steps (archive unpacking, HTML extraction, fetching)
    send their functions to executors, which import ``textlens``.  A zip of
    the package's source files is built on the driver and added to the
    context once per context; Spark distributes it to every executor, so the
    jobs work whether or not the package is installed there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="textlens-pkg-")
    zip_path = os.path.join(out_dir, "textlens.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)


def materialize(df):
    """Write ``df`` once to the shared work folder and read it from there.

    Used where one aggregated table feeds several branches of a plan: the
    branches read the stored rows instead of each re-running the scan, and a
    lost executor re-reads them instead of recomputing the lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, name: str):
    """Write ``df`` once as Parquet under the shared work folder and read it from there.

    For large tables that are read several times: they take less room than
    those of :func:`materialize`, and each reader gets only its columns.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of a storage path, through the session's Hadoop
    configuration, for existence checks, listings and small marker files on
    any storage Spark can read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))
