"""Streams of a small, made-up marketplace: what a late row costs, and what is left on storage."""

import os

from bazaar.plans.warehouse import Warehouse
from bazaar.streaming import upsert
from bazaar.streaming.maintained import StreamedWarehouse
from compare import rows_equal
from market import rows, write_market
from samples import raw

STREAMS = ("market_orders", "customers", "order_items", "order_payments", "order_reviews")


def same(got, want):
    ok, message = rows_equal(got.collect(), want.select(*got.columns).collect(), got.columns)
    assert ok, message


def test_a_late_row_rewrites_only_its_month(spark, tmp_path):
    given, folders = rows(), {t: str(tmp_path / t) for t in STREAMS}
    # A review and a buyer of February 2017 come late; the order of March 2018 comes last.
    late = [("order_reviews", "order_id", "o3"), ("customers", "customer_id", "c5"), ("market_orders", "order_id", "o8")]

    def arrive(tables):
        for table, part in tables.items():
            raw(spark, table, part).coalesce(1).write.mode("append").parquet(folders[table])
        w = StreamedWarehouse(spark, str(tmp_path / "state"))  # as after a restart
        w.ingest_orders(folders)
        w.ingest_buyers(folders["customers"])
        w.refresh()
        return w

    held = {table: [r for r in given[table] if r[key] == value] for table, key, value in late}
    w = arrive({t: [r for r in given[t] if r not in held.get(t, [])] for t in STREAMS})
    for table, months in (("order_reviews", {"2017-02"}), ("customers", {"2017-02"}), ("market_orders", {"2018-03"})):
        before = w.published.tables()
        w = arrive({table: held[table]})
        after = w.published.tables()
        assert {m for m, path in after["fact_orders"]["parts"].items() if path != before["fact_orders"]["parts"].get(m)} == months
        assert all(after[t]["parts"][m] == path for t in after for m, path in before[t]["parts"].items() if m not in months)
    whole = Warehouse(spark, write_market(spark, str(tmp_path / "whole")))
    same(w.fact_orders(), whole.fact_orders)
    same(w.monthly_sales(), whole.monthly_sales)
    same(w.delivery_performance_by_state(), whole.delivery_performance_by_state)


def test_storage_grows_with_keys_and_not_with_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_PARTS", 3)
    review, source = rows()["order_reviews"][0], str(tmp_path / "reviews")
    w, most = StreamedWarehouse(spark, str(tmp_path / "state")), 0
    for day in range(1, 8):
        raw(spark, "order_reviews", [review | {"review_id": f"r{day}", "review_answer_timestamp": f"2018-04-0{day} 10:00:00"}]).write.mode("append").parquet(source)
        w.ingest_reviews(source)
        kept = [f for at, _, names in os.walk(tmp_path / "state" / "reviews") if "_checkpoint" not in at for f in names if f.endswith(".parquet")]
        most = max(most, len(kept))
        assert [r.review_id for r in w.reviews().collect()] == [f"r{day}"]
    assert most <= 4 and not os.listdir(tmp_path / "state" / "reviews" / "changes")
