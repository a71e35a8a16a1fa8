"""Loading refuses what it would otherwise store wrongly; graphs and quartiles on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from bazaar.functions import money
from bazaar.operators.graph import connected_components
from bazaar.operators.marts import with_quartiles
from bazaar.operators.sales import segment_contribution
from bazaar.sources.csv import read_raw_csv
from bazaar.streaming import maintained


def test_third_decimal_fails(spark):
    rows = spark.createDataFrame([("58.90",), ("58.900",), (None,)], "v string").select(money("v"))
    assert [str(r[0]) for r in rows.collect()] == ["58.90", "58.90", "None"]
    with pytest.raises(Exception, match="more than two decimals"):
        spark.createDataFrame([("58.905",)], "v string").select(money("v")).collect()


def test_reordered_header_fails(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_city,seller_id,seller_zip_code_prefix,seller_state\nx,1,2,SP\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_csv(spark, str(tmp_path / "sellers.csv"), "sellers").collect()


def test_components_of_chain_pair_loop_and_nothing(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)]
    edges = spark.createDataFrame([*chain, *chain[:3], ("x", "y"), ("z", "z"), (None, "q")], "a string, b string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(edges).collect()}
    assert got["n200"] == ("n000", 201) and got["y"] == ("x", 2) and got["z"] == ("z", 1) and len(got) == 204
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("people", [0, 1, 3, 10, 13])
def test_quartiles_equal_ntile_on_ties(spark, people):
    rows = spark.createDataFrame([(f"p{i:02}" if i else None, i % 3) for i in range(people)], "customer_unique_id string, v int")
    got = with_quartiles(rows, {"up": F.col("v"), "down": -F.col("v")}, 4).collect()
    order = lambda sign: sorted(got, key=lambda r: (sign * r.v, r.customer_unique_id is None, r.customer_unique_id or ""))
    tiles = [t for t in range(1, 5) for _ in range(people // 4 + (t <= people % 4))]
    assert [r.up for r in order(1)] == tiles and [r.down for r in order(-1)] == tiles


def test_empty_segment_has_no_share(spark):
    people = spark.createDataFrame([("standard", 5.0)], "customer_segment string, lifetime_value double")
    assert segment_contribution(people).first().value_share == 0


def test_review_order_ignores_the_session_zone(spark):
    """Both times fall into the hour that São Paulo skipped or repeated in 2018."""
    rows = spark.sql("select 'r' || id review_id, ts review_answered_at from values (1, timestamp_ntz'2018-02-17 23:30:00'), "
                     "(2, timestamp_ntz'2018-02-18 00:10:00') as t(id, ts)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert rows.orderBy(maintained.review_rank_key()).first().review_id == "r2"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streamed_order_keeps_its_newest_row_across_restarts(spark, tmp_path):
    """An order that ships and is later canceled ends canceled, also when each row comes in a run of its own."""
    from bazaar.sources.raw import raw_schema

    def arrive(table, name, **values):
        schema = raw_schema(table)
        spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema).write.parquet(str(tmp_path / table / name))

    folders = {t: str(tmp_path / t / "*") for t in ("market_orders", "customers", "order_items", "order_payments", "order_reviews")}
    order = {"order_id": "o", "customer_id": "c", "order_purchase_timestamp": "2018-01-01 10:00:00"}
    arrive("customers", "1", customer_id="c", customer_unique_id="u", customer_state="SP")
    arrive("order_items", "1", order_id="o", order_item_id="1", price="10.00", freight_value="1.00")
    arrive("order_payments", "1", order_id="o", payment_value="11.00")
    arrive("order_reviews", "1", order_id="o", review_id="r", review_score="4")
    arrive("market_orders", "1", order_status="shipped", order_delivered_carrier_date="2018-01-03 10:00:00", **order)
    state = str(tmp_path / "state")
    first = maintained.stream_order_upsert(spark, folders, state).collect()
    assert [(r.order_status, r.item_count) for r in first] == [("shipped", 1)]
    arrive("market_orders", "2", order_status="canceled", **order)
    arrive("customers", "2", customer_id="c", customer_unique_id="u", customer_state="RJ")
    for _ in range(2):  # the second run finds nothing new and changes nothing
        rows = maintained.stream_order_upsert(spark, folders, state).collect()
        assert [(r.order_status, r.item_count, r.customer_state, r.review_score) for r in rows] == [("canceled", 1, "RJ", 4)]
