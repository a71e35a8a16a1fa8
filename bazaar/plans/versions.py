"""A stored warehouse that is published in whole versions.

Tables lie in folders that are never written to again once they are published. A version is a short list
that names the folders of every table. It appears last and at once, so readers see all tables of one
version or those of the one before. Whoever has opened a version goes on reading its folders.

Tables that follow the calendar are kept by month. A new version names the old folders of all months that
did not change, so publishing costs what has changed.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.ids import packed, restored
from bazaar.plans.publish import build_tables
from bazaar.plans.warehouse import STORED, Warehouse
from bazaar.session import join_path
from bazaar.sources import files

#: Tables kept by month, and the date that says which; the others have one part, named ALL.
MONTHLY = {"fact_order_items": "purchase_date", "fact_orders": "purchase_date", "monthly_sales": "month_start",
           "top_products_monthly": "month_start", "category_region_sales": "month_start"}
ALL, UNDATED = "all", "undated"
_PART = "_part"
#: What a version is called.
Version = str | int | list[int]


def month_of(date: str) -> Column:
    """The part that a row belongs to."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def months_of(*dated: DataFrame) -> set[str]:
    """The months of all purchases, at most as many as the calendar has."""
    found = reduce(DataFrame.union, [df.select(month_of("purchase_date").alias("month")) for df in dated])
    return {r["month"] for r in found.distinct().collect()}


def with_months(before: dict, written: dict, months: set[str]) -> dict:
    """A table with ``months`` as they were written and all other months as before."""
    return written | {"parts": {m: path for m, path in before["parts"].items() if m not in months} | written["parts"]}


class Tables(dict):
    """For each table, its schema and the folder of each part."""

    def read(self, spark: SparkSession, name: str, parts: set[str] | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        schema = T.StructType.fromJson(self[name]["schema"])
        paths = [path for part, path in self[name]["parts"].items() if parts is None or part in parts]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class Store:
    """The versions in one folder. One build at a time may publish; any number may read.

    Each version has all tables of ``names``; ``monthly`` gives the date of those that are kept by month.
    """

    def __init__(self, spark: SparkSession, folder: str, names: tuple[str, ...] = STORED, monthly: dict[str, str] = MONTHLY):
        self.spark, self.folder, self.names, self.monthly, self._own = spark, folder, names, monthly, set()

    def _lists(self) -> list[dict]:
        """All published lists, oldest first."""
        folder = join_path(self.folder, "versions")
        return [json.loads(files.read_text(self.spark, join_path(folder, name)))
                for name in files.names(self.spark, folder) if not name.startswith(".")]

    def _current(self, version: Version | None = None) -> dict | None:
        """The last list, or the last one of ``version``."""
        fitting = [x for x in self._lists() if version is None or x["version"] == version]
        if not fitting and version is not None:
            raise KeyError(f"no version {version!r} in {self.folder}")
        return fitting[-1] if fitting else None

    def version(self) -> Version | None:
        """The version that readers see now; None before the first."""
        current = self._current()
        return current and current["version"]

    def tables(self, version: Version | None = None) -> Tables | None:
        current = self._current(version)
        return current and Tables(current["tables"])

    def open(self, version: Version | None = None) -> Warehouse:
        """The warehouse as published last, or as of ``version``."""
        tables = self.tables(version)
        if not tables:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        return Warehouse.of_tables(self.spark, {name: tables.read(self.spark, name) for name in tables})

    def write(self, name: str, df: DataFrame) -> dict:
        """Write a table's parts for the next version. What a stopped build wrote in their place is replaced."""
        path = join_path(self.folder, "data", f"{self._next():06d}", name)
        self._own.add(path)
        if name in self.monthly:
            by_month = restored(packed(df.withColumn(_PART, month_of(self.monthly[name]))).hint("rebalance", _PART))
            files.replacing(by_month).partitionBy(_PART).parquet(path)
            parts = {f.split("=")[1]: join_path(path, f) for f in files.names(self.spark, path) if f.startswith(f"{_PART}=")}
        else:
            files.replacing(df).parquet(path)
            parts = {ALL: path}
        return {"schema": df.schema.jsonValue(), "parts": parts}

    def _next(self) -> int:
        names = [n for n in files.names(self.spark, join_path(self.folder, "versions")) if not n.startswith(".")]
        return int(names[-1].split(".")[0]) + 1 if names else 1

    def publish(self, version: Version, tables: dict) -> None:
        """Show readers these tables from now on."""
        if set(tables) != set(self.names):
            raise ValueError(f"a version needs all tables; missing: {sorted(set(self.names) - set(tables))}")
        files.write_once(self.spark, join_path(self.folder, "versions"), f"{self._next():06d}.json",
                         json.dumps({"version": version, "tables": tables}))

    def build(self, version: Version, w: Warehouse) -> Warehouse:
        """Write all tables of ``w`` and publish them together."""
        tables = Tables()

        def write(name: str, df: DataFrame) -> DataFrame:
            tables[name] = self.write(name, df)
            return tables.read(self.spark, name)

        build_tables(w, write)
        self.publish(version, tables)
        return self.open()

    def restore(self, version: Version) -> None:
        """Show readers an earlier version again; nothing is built or copied."""
        self.publish(version, self.tables(version))

    def clean(self, keep: int = 2) -> list[str]:
        """Delete the tables that none of the last ``keep`` lists names, and return the folders that stay.

        Only what this object wrote is deleted. Folders of earlier runs are returned, for whoever looks after the storage.
        """
        lists = self._lists()
        used = {path for x in lists[-keep:] for table in x["tables"].values() for path in table["parts"].values()}
        needed = lambda folder: any(path == folder or path.startswith(f"{folder}/") for path in used)
        data, stay = join_path(self.folder, "data"), []
        for build in files.names(self.spark, data):
            for name in files.names(self.spark, join_path(data, build)):
                folder = join_path(data, build, name)
                if needed(folder):
                    continue
                if folder in self._own:
                    files.delete_own(self.spark, folder)
                else:
                    stay.append(folder)
        return stay
