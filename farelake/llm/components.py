"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from farelake.llm.workspace import Workspace
from farelake.operators.skew import skew_join_aggregate


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the component size, and the
    edge count never grows. High-degree nodes are safe because a node's neighbours are only combined in a partial
    min aggregation and a join that Spark can split.
    """
    endpoint_columns = edges.columns
    edges = workspace.table(
        edges.select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = workspace.table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return skew_join_aggregate(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        skew_join_aggregate(edges, min_neighbours, ["node"])
        .select(child_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    node_occurrences = edges.select("node").union(edges.select("root").distinct())
    return node_occurrences.groupBy("node").count().where(col("count") > 1).isEmpty()
