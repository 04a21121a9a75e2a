"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from pitchlake.operators.joins import join_summary
from pitchlake.operators.staging import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's smallest node.

    Root nodes have no row of their own in the output.
    """
    edges = checkpoint(
        edge_list.select(
            greatest(*edge_list.columns).alias("high"),
            least(*edge_list.columns).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return (
        join_summary(edges, min_neighbours, ["low"], "left")
        .select("high", coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        join_summary(edges, min_neighbours, ["high"])
        .select(source_node.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("end") == "high").alias("has_smaller"),
        )
        .filter(col("has_smaller") & (col("degree") > 1))
        .isEmpty()
    )
