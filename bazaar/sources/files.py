"""Small files and folders on whatever storage Spark's paths name."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bazaar.session import join_path


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def replacing(df: DataFrame) -> DataFrameWriter:
    """A writer for tables that are kept, in place of what was there. Ids are random hex digits, which zstd halves."""
    return df.write.mode("overwrite").option("compression", "zstd")


def exists(spark: SparkSession, path: str) -> bool:
    storage, place = _at(spark, path)
    return storage.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of a folder's files and folders in order; none if there is no such folder."""
    storage, place = _at(spark, folder)
    return sorted(f.getPath().getName() for f in storage.listStatus(place)) if storage.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    storage, place = _at(spark, path)
    stream = storage.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a new file that others see whole or not at all; an existing one is an error."""
    storage, unfinished = _at(spark, join_path(folder, f".{name}"))
    stream = storage.create(unfinished, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    _, finished = _at(spark, join_path(folder, name))
    if storage.exists(finished) or not storage.rename(unfinished, finished):
        raise FileExistsError(f"{name} was written by somebody else (in {folder})")


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    storage, place = _at(spark, folder)
    storage.delete(place, True)
