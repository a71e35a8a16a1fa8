"""Bounded training samples for classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_dir

_PARTS = 1 << 30


def spread_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, at most twice as many, chosen by a hash of ``key``; all if there are fewer."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_PARTS)) < int(share * _PARTS)).limit(2 * rows)


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> pd.DataFrame:
    """``text`` and ``label`` of a bounded sample of labelled documents, for fitting on the driver.

    At most ``2 * rows`` documents of up to ``max_chars`` characters, so the sample's
    size has a bound whatever the corpus holds. Documents or labels that are null are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = F.broadcast(spread_sample(known, "doc_id", rows))
    return (documents.where(F.length("text") <= max_chars).select("doc_id", "text")
            .join(chosen, "doc_id").select("text", "label").limit(2 * rows).toPandas())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It cuts the lineage, survives lost executors, and gives Spark the table's true size for choosing joins.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A table that is replaced again and again: each version is written before the one before it is deleted.

    Only versions that this object wrote are deleted. The last one stays, as results are still read from it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.path = spark, purpose, None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may be computed from the version before, and read it back."""
        old, self.path = self.path, scratch_dir(self.spark, self.purpose)
        df.write.parquet(self.path)
        if old:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.schema(df.schema).parquet(self.path)
