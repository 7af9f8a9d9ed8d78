"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored


def with_least(links: DataFrame) -> DataFrame:
    """Adds to links (a, b) the least node that a is linked to."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected(links: DataFrame) -> DataFrame:
    """node and component (its least node) of every node that `links` (a, b) name.

    Nodes are linked, in turns, to the least node among their neighbours: first the
    larger neighbours of each node, then the smaller ones.  Components stay whole
    and become stars around their least node within a few turns, and only minima are
    gathered for a node, however many links it has."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b AS node", "b AS component").distinct())
        before = state
        both = links.union(links.selectExpr("b AS a", "a AS b"))
        larger = with_least(both).where("b > a").selectExpr("b AS a", "least(a, least) AS b").distinct()
        down = with_least(larger)
        smaller = down.where("b > least").selectExpr("b AS a", "least AS b").union(down.selectExpr("a", "least AS b"))
        links = stored(smaller.distinct(), "links")
