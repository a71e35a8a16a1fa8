"""Raw CSV files: headered UTF-8, every column a string, quoted fields may span lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import join_path
from bazaar.sources.raw import RAW_COLUMNS, raw_schema

# Dialect of the raw files: RFC 4180 quoting (inner quotes doubled), empty field = null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tables whose text fields may contain line breaks; reading them whole-file keeps records intact.
MULTILINE_TABLES = frozenset({"order_reviews"})


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool | None = None) -> DataFrame:
    """Read one raw table's CSV files with the declared all-string schema.

    Malformed records fail the read (``FAILFAST``); no type is inferred. Line
    breaks inside quoted fields need ``multiLine``, which makes each file a single
    split, so it is used only for the tables that carry free text.
    """
    if multiline is None:
        multiline = table in MULTILINE_TABLES
    return (spark.read.options(**CSV_OPTIONS)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")  # a header in another order fails instead of mixing columns up
            .option("multiLine", str(bool(multiline)).lower())
            .schema(raw_schema(table))
            .csv(path))


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a raw table in the same dialect, quoting every field so spaces, commas and breaks survive."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "true")
     .csv(path))


def raw_table_names() -> tuple[str, ...]:
    return tuple(RAW_COLUMNS)


def csv_scan_report(spark: SparkSession, csv_dir: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Read each table's CSV folder back and compare it with its source as multisets.

    Returns (table_name, rows read, differing_rows), where differing_rows counts
    source rows with no identical read-back row at the same multiplicity.
    """
    parts = []
    for table, source in sources.items():
        back = read_raw_csv(spark, join_path(csv_dir, table), table)
        cols = list(RAW_COLUMNS[table])
        differing = source.select(*cols).exceptAll(back.select(*cols)).agg(F.count(F.lit(1))).scalar()
        parts.append(back.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                              differing.alias("differing_rows")))
    return reduce(DataFrame.unionByName, parts)
