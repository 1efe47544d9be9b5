"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hang every node's neighbours on the smallest of them and the node:
    the larger neighbours, or with ``small`` the smaller ones and the node."""
    both = links if small else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = both.join(low, F.col("a") == F.col("node"))
    if small:
        out = joined.select(F.col("b").alias("x"), F.col("low").alias("y")).union(
            low.select(F.col("node").alias("x"), F.col("low").alias("y")))
    else:
        out = joined.filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("x"), F.col("low").alias("y"))
    return out.filter("x <> y").select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where component
    is the smallest node reachable. Links may repeat and point either way.

    Alternating star steps shorten every path until each node hangs directly
    on its component's smallest node; the number of links never grows, and a
    node with very many neighbours is aggregated before it is shuffled. Each
    step is written to shared storage, so the plan stays short."""
    links = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        if state[0]:
            links = materialize(_star(_star(links, small=False), small=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
