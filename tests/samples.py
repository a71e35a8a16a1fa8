"""Where the tests' sample tables are, and how to make raw rows by hand."""

import os

from bazaar.sources.raw import raw_schema


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd samples (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def raw(spark, table, rows):
    """A raw table of the given rows; columns they leave out are null."""
    cols = raw_schema(table).fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table))
