"""Connected groups of people and sellers linked by purchases.

Components are found by alternating two steps on the edge list. The large step
links every neighbour above a node to the node's smallest neighbour, the small
step does the same for the neighbours below it. Both keep the components, and
paths shrink to stars around the smallest node in a number of rounds that grows
with the logarithm of the graph's size, also for long chains. Each step is an
aggregation and a join on the node, so a hub with many edges is absorbed by
partial aggregation and by AQE's splitting of skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import is_live
from bazaar.session import cut_lineage

def purchase_edges(fact_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct person-seller pairs of live order lines, as prefixed node names."""
    people = customers.select("customer_id", "customer_unique_id")
    return (fact_items.where(is_live()).select("customer_id", "seller_id")
            .join(people, "customer_id", "inner")
            .where(F.col("customer_unique_id").isNotNull() & F.col("seller_id").isNotNull())
            .select(F.concat(F.lit("p:"), "customer_unique_id").alias("a"),
                    F.concat(F.lit("s:"), "seller_id").alias("b"))
            .distinct())


def _linked_to_least(neighbours: DataFrame) -> DataFrame:
    """``neighbours`` (node, other) with ``least``, the smallest of the node and all its neighbours."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("_other"))
    return (neighbours.join(least, "node")
            .select("node", "other", F.least("node", "_other").alias("least")))


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_linked_to_least(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_step(edges: DataFrame) -> DataFrame:
    """``edges`` must point from the larger node to the smaller one, as the large step leaves them."""
    linked = _linked_to_least(edges)
    moved = linked.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(linked.select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For an undirected edge list (a, b): node, component (smallest node in it), component_size.

    Edges with a null end are left out; an edge from a node to itself makes a component of one.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    alone = known.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = cut_lineage(known.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = cut_lineage(_small_step(_large_step(links)))
    members = links.select("node", F.col("other").alias("component"))
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component"))
    labels = members.unionByName(roots).distinct()
    labels = labels.unionByName(alone.distinct().join(labels.select("node"), "node", "left_anti"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def buyer_seller_components(fact_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Every person ('p:…') and seller ('s:…') with a live purchase edge, with its component.

    Each person stands with one of their sellers. Only people with several sellers link groups, so the rounds
    run over links between sellers, and all others take the component of the seller they stand with.
    """
    edges = cut_lineage(purchase_edges(fact_items, customers))
    people = edges.groupBy(F.col("a").alias("person")).agg(F.min("b").alias("seller"))
    links = (edges.join(people, F.col("a") == F.col("person")).where(F.col("b") != F.col("seller"))
             .select(F.col("b").alias("a"), F.col("seller").alias("b")).distinct())
    linked = connected_components(links).select(F.col("node").alias("seller"), F.col("component").alias("_group"))
    buyers = people.groupBy("seller").agg(F.min("person").alias("_first"), F.count(F.lit(1)).alias("_people"))
    sellers = cut_lineage(edges.select(F.col("b").alias("seller")).distinct().join(linked, "seller", "left").join(buyers, "seller", "left")
                          .withColumn("_group", F.coalesce("_group", "seller")))
    groups = sellers.groupBy("_group").agg(
        F.min(F.least("_first", "seller")).alias("component"),
        (F.count(F.lit(1)) + F.coalesce(F.sum("_people"), F.lit(0))).alias("component_size"))
    placed = sellers.select("seller", "_group").join(groups, "_group").drop("_group")
    return (people.join(placed, "seller").select(F.col("person").alias("node"), "component", "component_size")
            .unionByName(placed.withColumnRenamed("seller", "node")))
