"""The distributed ntile and running sum equal the plain one-task window forms."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.ordering import ntile_from_position, with_global_position, with_ntile, with_running_sum


def _plain_ntile(n, tiles):
    # Plain numbering of ntile: the first n % tiles tiles get one extra row.
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


@pytest.mark.parametrize("tiles", [1, 3, 4, 7])
def test_ntile_formula_matches_definition(spark, tiles):
    for n in range(1, 40):
        df = spark.range(1, n + 1).select(
            ntile_from_position(F.col("id"), F.lit(n), tiles).alias("t")).orderBy("id")
        assert [r.t for r in df.collect()] == _plain_ntile(n, tiles)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-1000, 1000)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_distributed_ntile_equals_window(spark, values, n_ranges):
    rows = [(f"k{i:03d}", a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, a int, b int")
    order = [F.col("a").desc(), F.col("key").asc()]
    got = {r.key: r.t for r in with_ntile(df, order, 4, "t", n_ranges=n_ranges).collect()}
    want = {r.key: r.t for r in df.withColumn("t", F.ntile(4).over(Window.orderBy(*order))).collect()}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=60), st.integers(1, 6))
def test_running_sum_and_position_equal_window(spark, values, n_ranges):
    rows = [(f"s{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, v long")
    order = [F.col("v").desc(), F.col("key").asc()]
    got = {r.key: (r.run, r.pos, r.tot) for r in
           with_running_sum(df, order, "v", "run", position="pos", total="tot", n_ranges=n_ranges).collect()}
    w = Window.orderBy(*order)
    plain = df.select("key", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                      F.row_number().over(w).alias("pos"))
    want = {r.key: (r.run, r.pos, sum(values)) for r in plain.collect()}
    assert got == want


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("a"), F.col("id").cast("string").alias("key"))
    pos = with_global_position(df, [F.col("a"), F.col("key")], total="n", n_ranges=5)
    got = sorted(r.position for r in pos.collect())
    assert got == list(range(1, 501))
