"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest vertex that each linked vertex can reach.

    ``links`` holds undirected links in two columns of one orderable type;
    repeated links and links to itself are allowed, links with a NULL end are
    ignored.  Returns (``vertex``, ``component``), one row for every vertex
    that can reach a smaller one; any other vertex is its own component.

    Each round replaces links by links to the smallest known neighbour, first
    among larger neighbours, then among smaller ones, until every component is
    a star around its smallest vertex.  The minimum per vertex combines before
    the shuffle.  It is stored before it is joined to the links, which leaves
    adaptive execution free to split the join at a vertex with very many
    links."""
    x, y = F.col(a), F.col(b)
    links = cut_lineage(
        links.filter(x != y).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
        seen = state
        links = cut_lineage(_to_smaller(cut_lineage(_to_larger(links))))


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = links.select("high", "low").union(links.select(F.col("low"), F.col("high")))
    smallest = both.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))
    smallest = cut_lineage(smallest.select("centre", F.least("centre", "least").alias("least")))
    moved = links.join(smallest, links.low == smallest.centre)
    return moved.select("high", F.col("least").alias("low")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    smallest = cut_lineage(links.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least")))
    moved = links.join(smallest, links.high == smallest.centre)
    moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    kept = smallest.select(F.col("centre").alias("high"), F.col("least").alias("low"))
    return moved.filter("high != low").union(kept).distinct()
