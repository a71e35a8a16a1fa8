"""Analysts' questions as SQL over the stored warehouse; run them with ``Warehouse.open(...).sql(...)``."""

# Which categories does each customer segment buy more of than everybody does?
SEGMENT_CATEGORY_INDEX = """
with spent as (
    select customer_segment, category, sum(price) as revenue
    from fact_order_items
    join dim_products using (product_id)
    join (select customer_id, customer_segment from dim_customers join customer_metrics using (customer_unique_id)) using (customer_id)
    group by customer_segment, category
), shares as (
    select *,
        try_divide(cast(revenue as double), cast(sum(revenue) over (partition by customer_segment) as double)) as segment_share,
        try_divide(cast(sum(revenue) over (partition by category) as double), cast(sum(revenue) over () as double)) as overall_share
    from spent
)
select customer_segment, category, cast(revenue as decimal(18, 2)) as revenue, segment_share, overall_share,
    try_divide(segment_share, overall_share) as category_index
from shares
"""
