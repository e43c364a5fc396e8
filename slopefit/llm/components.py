"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
min aggregation and a join, so no adjacency list is ever collected into a single row or process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.llm.relational import aggregate_for_join
from slopefit.sources.files import materialize


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_join(edges_df, ["high"], F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = edges_df.join(min_neighbours_df, "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df), "high")
    return joined_df.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return a `(node, component)` row for each node connected to a smaller one.

    `pairs_df` has two id columns, in either order, and may contain duplicates. `component` is the
    smallest id reachable from the node. Nodes absent from the result are the smallest in their own
    component. Edges with a null endpoint are ignored. Each iteration is materialized in shared
    storage.
    """
    edges_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = edges_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges_df = materialize(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df.toDF("node", "component")
