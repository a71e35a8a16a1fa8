"""Published versions and deliveries of a small, made-up marketplace."""

import os

import pytest

from bazaar.plans.deliveries import take_delivery
from bazaar.plans.versions import Store
from bazaar.plans.warehouse import MARTS, STORED, Warehouse
from market import rows, write_market
from samples import raw


class Stopped(Warehouse):
    """Its build breaks off after the facts."""

    @property
    def monthly_sales(self):
        raise InterruptedError


def content(w):
    return {t: sorted(map(str, w.table(t).collect())) for t in STORED if t != "dim_date"}


def folders(store, table):
    return store.tables()[table]["parts"]


def test_readers_see_whole_versions(spark, tmp_path):
    given, store = rows(), Store(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.open()
    early = write_market(spark, str(tmp_path / "early"), {"market_orders": given["market_orders"][:5]})
    whole = write_market(spark, str(tmp_path / "whole"))
    store.build(1, Warehouse(spark, early))
    reader, first = store.open(), content(store.open())
    assert first == content(Warehouse(spark, early))
    with pytest.raises(InterruptedError):
        store.build(2, Stopped(spark, whole))
    assert store.version() == 1 and content(store.open()) == first
    assert not set(os.listdir(tmp_path / "store/data/000002")) & set(MARTS)  # none is begun after the stop
    store.build(2, Warehouse(spark, whole))
    assert store.version() == 2 and content(store.open()) == content(Warehouse(spark, whole))
    assert content(reader) == first  # opened before, and still read
    store.restore(1)
    assert store.version() == 1 and content(store.open()) == first
    with pytest.raises(KeyError):
        store.restore(3)


def test_only_unused_folders_of_this_run_are_deleted(spark, tmp_path):
    source, folder = write_market(spark, str(tmp_path / "raw")), str(tmp_path / "store")
    Store(spark, folder).build("old", Warehouse(spark, source))
    store = Store(spark, folder)
    for version in ("new", "newer"):
        store.build(version, Warehouse(spark, source))
    stay = store.clean(keep=1)
    assert {os.path.relpath(f, folder).split("/")[1] for f in stay} == {"000001"} and len(stay) == len(STORED)
    assert {d for d in os.listdir(f"{folder}/data") if os.listdir(f"{folder}/data/{d}")} == {"000001", "000003"}
    assert store.open().fact_orders.count() == 8


def test_a_delivery_writes_only_the_months_it_touches(spark, tmp_path):
    given, store = rows(), Store(spark, str(tmp_path))
    late = {"order_reviews": [r for r in given["order_reviews"] if r["order_id"] == "o3"],  # of February 2017
            "market_orders": [o for o in given["market_orders"] if o["order_id"] == "o8"]}  # of March 2018
    first = {t: [r for r in part if r not in late.get(t, [])] for t, part in given.items()}
    take_delivery(spark, str(tmp_path), "first", {t: raw(spark, t, part) for t, part in first.items()})
    before = {t: folders(store, t) for t in STORED}
    w = take_delivery(spark, str(tmp_path), "second", {t: raw(spark, t, part) for t, part in late.items()})
    expected = content(Warehouse(spark, write_market(spark, str(tmp_path / "whole"))))
    assert content(w) == expected
    for table in ("fact_orders", "fact_order_items", "monthly_sales", "top_products_monthly", "category_region_sales"):
        after = folders(store, table)
        assert {m for m in after if after[m] != before[table].get(m)} <= {"2017-02", "2018-03"}
        assert after["2017-02"] != before[table]["2017-02"] and after["2017-01"] == before[table]["2017-01"]
    assert folders(store, "dim_products") == before["dim_products"]
    assert content(take_delivery(spark, str(tmp_path), "second", {t: raw(spark, t, part) for t, part in late.items()})) == expected


def test_a_renamed_category_reaches_all_months_that_sold_it(spark, tmp_path):
    given = rows()
    take_delivery(spark, str(tmp_path), "first", {t: raw(spark, t, part) for t, part in given.items() if t != "product_category_translation"}
                  | {"product_category_translation": raw(spark, "product_category_translation", given["product_category_translation"][1:])})
    w = take_delivery(spark, str(tmp_path), "names", {"product_category_translation": raw(spark, "product_category_translation", given["product_category_translation"][:1])})
    assert content(w) == content(Warehouse(spark, write_market(spark, str(tmp_path / "whole"))))
