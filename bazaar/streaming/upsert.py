"""Keyed upsert tables fed by Structured Streaming.

A streaming aggregation keeps the current value of every key in Spark's checkpointed state store and, in
``update`` mode, emits only the keys that a micro-batch changed. Those rows go into a folder named by the
micro-batch; a batch that is replayed after a failure overwrites its own folder, so replays change nothing.
When a run ends, its changes become one part of the table, and once there are MOST_PARTS of them they are
merged into one row per key. So the table grows with its keys, not with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bazaar.plans.versions import Store
from bazaar.session import join_path
from bazaar.sources import files
from bazaar.sources.raw import raw_schema

BATCH = "batch"
MOST_PARTS = 8


def stream_raw(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A raw table's folder of Parquet files as a stream; each micro-batch takes up to ``files_per_batch`` new files."""
    reader: DataStreamReader = (spark.readStream.schema(raw_schema(table))
                                .option("maxFilesPerTrigger", files_per_batch))
    return reader.parquet(folder)


def newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one of the last micro-batch. ``max_by`` reduces each key before the shuffle."""
    values = [c for c in versions.columns if c not in keys and c != BATCH]
    rows = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"), F.max(BATCH).alias(BATCH))
    return rows.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], BATCH)


class UpsertTable:
    """The current row of every key that a stream has brought, with the micro-batch that changed it last."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys = spark, folder, keys
        self._changes, self._own = join_path(folder, "changes"), []
        self._store = Store(spark, folder, names=("rows",), monthly={})

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        folder = join_path(self._changes, f"{batch_id:012d}")
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
        self._own.append(folder)

    def run(self, aggregated: DataFrame) -> None:
        """Run a streaming aggregation until the available input is consumed.

        Its progress is kept beside the table: a rerun resumes after the last committed batch, so rows
        already counted are not counted again.
        """
        query = (aggregated.writeStream.outputMode("update").foreachBatch(self._keep)
                 .option("checkpointLocation", join_path(self.folder, "_checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        self._absorb(aggregated)

    def last(self) -> int:
        """The last micro-batch in the table; -1 before the first."""
        known = self._store.version()
        return -1 if known is None else known

    def _absorb(self, aggregated: DataFrame) -> None:
        """Take the changes since the last run into the table, all at once."""
        new = [name for name in files.names(self.spark, self._changes) if int(name) > self.last()]
        if new:
            changed = newest(self.spark.read.parquet(*[join_path(self._changes, name) for name in new]), self.keys)
        elif self._store.version() is None:
            changed = self.spark.createDataFrame([], aggregated.schema.add(BATCH, "long"))
        else:
            return
        before, last = self._store.tables(), int(new[-1]) if new else -1
        if before and len(before["rows"]["parts"]) + 1 >= MOST_PARTS:
            rows = self._store.write("rows", newest(before.read(self.spark, "rows").unionByName(changed), self.keys))
        else:
            rows = self._store.write("rows", changed)
            rows["parts"] = {**(before["rows"]["parts"] if before else {}), str(last): rows["parts"]["all"]}
        self._store.publish(last, {"rows": rows})
        self._store.clean()
        for folder in self._own:
            files.delete_own(self.spark, folder)
        self._own.clear()

    def read(self, after: int = -1) -> DataFrame:
        """One row per key, or only keys changed since micro-batch ``after``."""
        rows = self._store.tables().read(self.spark, "rows")
        return newest(rows.where(F.col(BATCH) > after) if after >= 0 else rows, self.keys).drop(BATCH)
