"""A marketplace of eight orders, small enough to work out every figure by hand. All of it is made up for the tests.

| order | person, state | bought | status | lines (product, seller, price + freight) | paid | score |
|---|---|---|---|---|---|---|
| o1 | u1 SP | 2017-01-10 | delivered in 10 days of 15 | p1 s1 100 + 10 | 110 card | 5 |
| o2 | u2 SP | 2017-01-15 | delivered in 30 days of 20 | p2 s1 50 + 5, p1 s2 100 + 20 | 175 boleto | 1 |
| o3 | u3 RJ | 2017-02-01 | delivered in 10 days of 20 | p1 s1 100 + 15 | 115 card | 4 |
| o4 | u4 RJ | 2017-02-05 | canceled | p2 s2 70 + 7 | 77 card | |
| o5 | u1 SP | 2017-02-20 | shipped | p3 s2 30 + 3 | 33 card | |
| o6 | u5, no state | 2018-02-02 | delivered in 4 days of 2 | p2 s1 50 + 5, twice | 60 card, 50 voucher | 2 |
| o7 | u6 RJ | 2018-02-10 | delivered, no date | none | 10 card | |
| o8 | u7 SP | 2018-03-01 | no status | p1 s1 100 + 10 | 110 card | 3 |
"""

from bazaar.sources.raw import RAW_TABLES
from samples import raw

_ORDERS = [  # order, person, state, status, bought, approved, to carrier, to buyer, promised
    ("o1", "u1", "SP", "delivered", "2017-01-10", "2017-01-10", "2017-01-12", "2017-01-20", "2017-01-25"),
    ("o2", "u2", "SP", "delivered", "2017-01-15", "2017-01-16", "2017-01-20", "2017-02-14", "2017-02-04"),
    ("o3", "u3", "RJ", "delivered", "2017-02-01", "2017-02-01", "2017-02-03", "2017-02-11", "2017-02-21"),
    ("o4", "u4", "RJ", "canceled", "2017-02-05", "2017-02-05", None, None, "2017-02-25"),
    ("o5", "u1", "SP", "shipped", "2017-02-20", "2017-02-21", "2017-02-24", None, "2017-03-10"),
    ("o6", "u5", None, "delivered", "2018-02-02", "2018-02-02", "2018-02-02", "2018-02-06", "2018-02-04"),
    ("o7", "u6", "RJ", "delivered", "2018-02-10", "2018-02-11", "2018-02-12", None, "2018-02-28"),
    ("o8", "u7", "SP", None, "2018-03-01", None, None, None, "2018-03-20"),
]
_LINES = [("o1", "p1", "s1", 100, 10), ("o2", "p2", "s1", 50, 5), ("o2", "p1", "s2", 100, 20), ("o3", "p1", "s1", 100, 15),
          ("o4", "p2", "s2", 70, 7), ("o5", "p3", "s2", 30, 3), ("o6", "p2", "s1", 50, 5), ("o6", "p2", "s1", 50, 5), ("o8", "p1", "s1", 100, 10)]
_PAID = [("o1", "credit_card", 110), ("o2", "boleto", 175), ("o3", "credit_card", 115), ("o4", "credit_card", 77), ("o5", "credit_card", 33),
         ("o6", "credit_card", 60), ("o6", "voucher", 50), ("o7", "credit_card", 10), ("o8", "credit_card", 110)]
_SCORES = [("o1", 5), ("o2", 1), ("o3", 4), ("o6", 2), ("o8", 3)]


def rows() -> dict[str, list[dict]]:
    """The nine raw tables, everything as text."""
    at = lambda day: day and f"{day} 12:00:00"
    lines, paid = [], []
    for order, product, seller, price, freight in _LINES:
        number = 1 + sum(line["order_id"] == order for line in lines)
        lines.append({"order_id": order, "order_item_id": str(number), "product_id": product, "seller_id": seller,
                      "shipping_limit_date": "2017-01-13 12:00:00", "price": f"{price}.00", "freight_value": f"{freight}.00"})
    for order, kind, value in _PAID:
        number = 1 + sum(p["order_id"] == order for p in paid)
        paid.append({"order_id": order, "payment_sequential": str(number), "payment_type": kind, "payment_installments": "1", "payment_value": f"{value}.00"})
    zips = {"SP": "01001", "RJ": "20000", None: "99999"}
    return {
        "market_orders": [{"order_id": o, "customer_id": o.replace("o", "c"), "order_status": status, "order_purchase_timestamp": at(bought),
                           "order_approved_at": at(approved), "order_delivered_carrier_date": at(carrier), "order_delivered_customer_date": at(buyer),
                           "order_estimated_delivery_date": f"{promised} 00:00:00"}
                          for o, _, _, status, bought, approved, carrier, buyer, promised in _ORDERS],
        "customers": [{"customer_id": o.replace("o", "c"), "customer_unique_id": person, "customer_zip_code_prefix": zips[state],
                       "customer_city": "somewhere", "customer_state": state} for o, person, state, *_ in _ORDERS],
        "order_items": lines,
        "order_payments": paid,
        "order_reviews": [{"review_id": f"r{o}", "order_id": o, "review_score": str(score), "review_creation_date": "2018-03-05 00:00:00",
                           "review_answer_timestamp": "2018-03-06 10:00:00"} for o, score in _SCORES],
        "products": [{"product_id": "p1", "product_category_name": "beleza"}, {"product_id": "p2", "product_category_name": "brinquedos"}, {"product_id": "p3"}],
        "product_category_translation": [{"product_category_name": "beleza", "product_category_name_english": "beauty"},
                                         {"product_category_name": "brinquedos", "product_category_name_english": "toys"}],
        "sellers": [{"seller_id": s, "seller_zip_code_prefix": z, "seller_city": c, "seller_state": st}
                    for s, z, c, st in (("s1", "1001", "Sao Paulo", "sp"), ("s2", "20000", "Rio", "RJ"), ("s3", "30000", "Betim", "MG"))],
        "geolocation": [{"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": lng, "geolocation_city": "x", "geolocation_state": st}
                        for z, lat, lng, st in (("1001", "-23.5", "-46.5", "SP"), ("01001", "-23.7", "-46.7", "SP"), ("20000", "-22.9", "-43.2", "RJ"))],
    }


def write_market(spark, folder: str, tables: dict[str, list[dict]] | None = None) -> str:
    """Write the marketplace, or other rows for some of its tables, as raw files."""
    given = rows() | (tables or {})
    for table in RAW_TABLES:
        raw(spark, table, given[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
