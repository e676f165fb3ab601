"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
increases, and the number of iterations grows only logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from riskloom.llm.scratch import ScratchDirectory
from riskloom.operators.joins import LookupTable


def find_component_roots(
    input_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids.
    """
    cols = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = scratch.table(input_edges.select(*cols).filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges, scratch)))
    return edges


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself if it has no match."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = scratch.table(_find_min_neighbours(edges).toDF("root", "lowest"))
    joined_df = LookupTable(min_neighbours, ["root"]).attach_to(edges, "left")
    return scratch.table(
        joined_df.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    new_edges = (
        edges.join(min_neighbours, "node")
        .filter("root > lowest")
        .select("root", "lowest")
    )
    return new_edges.union(min_neighbours).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_larger)")
    degrees = nodes.groupBy("node").agg(
        F.max("is_larger").alias("hangs"), count("*").alias("n")
    )
    return degrees.filter("hangs = 1 AND n > 1").count() == 0
