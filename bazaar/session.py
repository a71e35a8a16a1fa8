"""Session helpers: a configured SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; AQE re-plans joins from measured sizes and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go as soon as nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "bazaar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress need it; it must be on storage
    every executor can reach, so it is read from the session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage")
    return configured or current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/bazaar-{purpose}-{uuid.uuid4().hex[:12]}"


_noted: list[list[str]] = []


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so later stages reuse exactly these rows."""
    checkpoint_dir(df.sparkSession)
    cut = df.checkpoint(eager=True)
    for paths in _noted:
        paths.append(cut._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return cut


@contextmanager
def no_checkpoints_left(spark: SparkSession) -> Iterator[None]:
    """Delete the files that ``cut_lineage`` writes inside this block when it ends.

    For jobs on personal data. Whatever is computed from them must be written before.
    """
    paths: list[str] = []
    _noted.append(paths)
    try:
        yield
    finally:
        _noted[:] = [p for p in _noted if p is not paths]
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
