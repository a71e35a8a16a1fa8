"""CSV reading, landing, exports, the gated refresh and streamed upserts.

Texts, ids and amounts in the hand-built rows are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators import staging
from bazaar.plans import publish
from bazaar.plans.warehouse import Warehouse
from bazaar.session import join_path
from bazaar.sources.csv import csv_scan_report, read_raw_csv, write_raw_csv
from bazaar.sources.raw import raw_schema, read_raw
from bazaar.streaming import maintained
from compare import rows_equal
from samples import data_root


def fresh():
    return tempfile.mkdtemp(prefix="bazaar-test-")


def test_csv_keeps_quotes_breaks_and_zeros(spark):
    d = fresh()
    path = os.path.join(d, "order_reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,5,,"linha um\nlinha ""dois"", fim",2018-01-01 00:00:00,\n')
    row = read_raw_csv(spark, path, "order_reviews").collect()[0]
    assert row.review_comment_message == 'linha um\nlinha "dois", fim'
    assert row.review_comment_title is None and row.review_answer_timestamp is None
    zpath = os.path.join(d, "customers.csv")
    with open(zpath, "w", encoding="utf-8") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,01001, sao paulo ,SP\n")
    z = read_raw_csv(spark, zpath, "customers").collect()[0]
    assert (z.customer_zip_code_prefix, z.customer_city) == ("01001", " sao paulo ")


def test_csv_malformed_fails(spark):
    d = fresh()
    path = os.path.join(d, "sellers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        f.write('s1,1001,"unclosed,SP,extra,fields\n')
    with pytest.raises(Exception):
        read_raw_csv(spark, path, "sellers", multiline=False).collect()


def test_csv_round_trip_of_odd_tables(spark):
    src = os.path.join(data_root(), "odd")
    d = fresh()
    sources = {t: read_raw(spark, src, t) for t in ("order_reviews", "customers", "geolocation")}
    for t, df in sources.items():
        write_raw_csv(df.repartition(3), join_path(d, t))
    for r in csv_scan_report(spark, d, sources).collect():
        assert r.differing_rows == 0
        assert r.rows == sources[r.table_name].count()


def test_exports_round_trip(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    out = fresh()
    written = {r.export: r.rows for r in publish.analysis_exports(w, out).collect()}
    back = {r.dataset: r.rows for r in publish.dataset_row_counts(spark, out).collect()}
    assert written == back and written["kpis"] == 1
    monthly = spark.read.option("header", "true").csv(join_path(out, "monthly_sales")).collect()
    months = [r.month_start for r in monthly]
    assert months == sorted(months)
    assert not w.fact_orders.inputFiles()  # computed once, not from the raw files for every export


def test_refresh_publishes_unless_a_check_fails(spark):
    src = os.path.join(data_root(), "sf0.001")
    rows = {r.output: r for r in publish.gated_refresh(spark, src, fresh()).collect()}
    assert all(r.written for r in rows.values()) and rows["kpis"].rows == 1
    out = fresh()
    rows = {r.output: r for r in publish.gated_refresh(spark, src, out, row_bounds=(90_000, 120_000)).collect()}
    assert rows["fact_orders"].written and not rows["kpis"].written and rows["kpis"].rows is None
    assert spark.read.json(os.path.join(out, "quality")).count() == 1


def test_built_warehouse_opens_and_answers_sql(spark):
    out = fresh()
    publish.warehouse_build(spark, os.path.join(data_root(), "sf0.001"), out)
    w = Warehouse.open(spark, out)
    assert w.sql("select count(*) from fact_orders").first()[0] == w.fact_orders.count() > 0
    assert "Generate" not in w.monthly_sales._jdf.queryExecution().toString()


def _split(spark, src, table, folder, parts):
    df = read_raw(spark, src, table)
    slot = F.pmod(F.xxhash64(F.col(raw_schema(table).fieldNames()[0]), F.lit(len(table))), F.lit(parts))
    df.repartition(parts, slot).write.parquet(folder)


def test_streamed_reviews_resume_and_match_batch(spark):
    src = os.path.join(data_root(), "odd")
    state = fresh()
    staged = os.path.join(fresh(), "order_reviews")
    _split(spark, src, "order_reviews", staged, 4)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    arrive = fresh()
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(arrive, f))
    w = maintained.StreamedWarehouse(spark, state)
    w.ingest_reviews(arrive)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(arrive, f))
    w.ingest_reviews(arrive)
    w.ingest_reviews(arrive)
    got = w.reviews()
    want = staging.stg_order_reviews(read_raw(spark, src, "order_reviews")).select(*got.columns)
    ok, msg = rows_equal(got.collect(), want.collect(), got.columns)
    assert ok, msg


def test_streamed_order_fact_matches_batch(spark):
    src = os.path.join(data_root(), "odd")
    folders = {}
    for t in ("market_orders", "customers", "order_items", "order_payments", "order_reviews"):
        folders[t] = os.path.join(fresh(), t)
        _split(spark, src, t, folders[t], 3)
    got = maintained.stream_order_upsert(spark, folders, fresh())
    want = Warehouse(spark, src).fact_orders.select(*got.columns)
    ok, msg = rows_equal(got.collect(), want.collect(), got.columns)
    assert ok, msg
