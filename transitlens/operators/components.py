"""Weakly connected parts of the stop graph.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a few
aggregations and joins over the edge list; the number of rounds grows with the
logarithm of the graph size rather than its diameter, so long bus lines do not
make it slow. Edges are stored once, as (u, v) with u < v.

The rounds stop when the edges form a star forest: every larger end has exactly
one edge and no smaller end is also a larger end. Each star's centre is then the
smallest node of its part. The edge list is checkpointed (a reliable checkpoint
in the shared checkpoint folder) after every round, which cuts the lineage and
lets a lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.graph import node_ids
from transitlens.plans.workspace import ensure_checkpoint_dir


#: Keys with more rows than this are too many for one task. Few keys can have as many.
HOT_ROWS = 100_000


def _join_spread(rows: DataFrame, known: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined to ``known``, which has one row per ``key`` and the ``count`` of its rows.

    Rows of hot keys stay where they are, and what is known of those keys is sent to them."""
    hot = F.col(count) > HOT_ROWS
    spread = rows.join(F.broadcast(known.where(hot)), key)
    others = rows.join(F.broadcast(known.where(hot).select(key)), key, "left_anti")
    return spread.unionByName(others.join(known.where(~hot), key))


def _canonical_edges(links: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return (
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed
    neighbourhood."""
    adj = edges.select(F.col("u").alias("n"), F.col("v").alias("nb")).unionByName(
        edges.select(F.col("v").alias("n"), F.col("u").alias("nb"))
    )
    smallest = adj.groupBy("n").agg(F.min("nb").alias("mn"), F.count(F.lit(1)).alias("links")).checkpoint()
    joined = _join_spread(adj.where(F.col("nb") > F.col("n")), smallest, "n", "links")
    return joined.select(F.least(F.col("n"), F.col("mn")).alias("u"), F.col("nb").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    # Large-star has just linked each node to a few smallest ones only, so none is hot here.
    smallest = edges.groupBy("v").agg(F.min("u").alias("m"))
    joined = edges.join(smallest, "v").where(F.col("u") != F.col("m"))
    moved = joined.select(F.col("m").alias("u"), F.col("u").alias("v"))
    centre = smallest.select(F.col("m").alias("u"), F.col("v"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("as_u"), F.lit(0).alias("as_v")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("as_u"), F.lit(1).alias("as_v"))
    )
    per_node = roles.groupBy("n").agg(F.max("as_u").alias("as_u"), F.sum("as_v").alias("as_v"))
    bad = per_node.where((F.col("as_v") > 1) | ((F.col("as_u") == 1) & (F.col("as_v") >= 1)))
    return bad.isEmpty()


def component_edges(links: DataFrame) -> DataFrame:
    """``u, v``: each non-smallest node ``v`` of a part linked to the part's
    smallest node ``u``. ``links`` has columns ``a, b`` (direction ignored)."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = _canonical_edges(links)
    while True:
        # A round leaves a star forest unchanged, so the first round runs before
        # any check: raw route links are almost never stars already.
        edges = small_star(large_star(edges)).checkpoint()
        if _is_star_forest(edges):
            return edges


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component_id, component_size`` for every row of ``nodes`` (column
    ``node``); ``component_id`` is the smallest node of the part."""
    stars = component_edges(links)
    labels = nodes.join(stars.select(F.col("v").alias("node"), F.col("u").alias("c")), "node", "left").select(
        "node", F.coalesce(F.col("c"), F.col("node")).alias("component_id")
    )
    return with_sizes(labels)


def merge_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component_id`` after ``links`` (columns ``a, b``) have joined known parts.

    ``labels`` holds ``node, component_id`` for every node known before. Each known part
    counts as one node here, so that only the new links are searched. An end of a link that
    isn't known yet is a node of its own, also where the other end is missing."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).where(F.col("node").isNotNull()).distinct()
    new = ends.join(labels, "node", "left_anti").select("node", F.col("node").alias("component_id"))
    every = labels.unionByName(new).checkpoint()
    named = links.dropna().distinct()
    for end in ("a", "b"):
        part = every.select(F.col("node").alias(end), F.col("component_id").alias(f"part_{end}"))
        named = named.join(part, end)
    joined = component_edges(named.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    moved = joined.select(F.col("v").alias("component_id"), F.col("u").alias("into"))
    # Most nodes may be in one part, whose rows are too many for one task.
    parts = every.groupBy("component_id").agg(F.count(F.lit(1)).alias("nodes")).join(moved, "component_id", "left").select(
        "component_id", F.coalesce("into", "component_id").alias("into"), "nodes"
    ).checkpoint()
    return _join_spread(every, parts, "component_id", "nodes").select("node", F.col("into").alias("component_id"))


def with_sizes(labels: DataFrame) -> DataFrame:
    """``node, component_id, component_size`` from ``node, component_id``."""
    labels = labels.checkpoint()
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return _join_spread(labels, sizes, "component_id", "component_size").select("node", "component_id", "component_size")


def stop_components(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """``stop_id, component_id, component_size`` for every graph node; a node
    without routes is its own part of size 1."""
    nodes = node_ids(stops, routes).select(F.col("stop_id").alias("node"))
    links = routes.select(F.col("from_stop").alias("a"), F.col("to_stop").alias("b"))
    parts = connected_components(nodes, links)
    return parts.select(
        F.col("node").alias("stop_id"), F.col("component_id"), F.col("component_size").cast("long")
    )
