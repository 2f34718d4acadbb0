"""Connected components via alternating large-star/small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import LookupTable
from tickloom.session import materialize


def connected_components(edges_df: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted. The number of iterations grows with the logarithm of
    a component's size, not with its diameter.
    """
    graph_df = _canonicalize_edges(edges_df, source, target)
    while not _is_star_forest(graph_df):
        large_star_df = _with_min_neighbour(_symmetrize_edges(graph_df)).filter(
            F.col("neighbour") > F.col("node")
        )
        small_star_df = _with_min_neighbour(
            _canonicalize_edges(large_star_df, "neighbour", "least")
        )
        members_df = small_star_df.select(
            F.explode(F.array("node", "neighbour")).alias("member"), "least"
        )
        graph_df = _canonicalize_edges(members_df, "member", "least")
    return graph_df.withColumnRenamed("neighbour", "component")


def _canonicalize_edges(edges_df: DataFrame, source: str, target: str) -> DataFrame:
    """Orient edges so that ``node > neighbour``, dropping self-loops and duplicates."""
    oriented_df = edges_df.select(
        F.greatest(source, target).alias("node"),
        F.least(source, target).alias("neighbour"),
    )
    return materialize(
        oriented_df.filter(F.col("node") != F.col("neighbour")).distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours as ``least``. Handles nodes of any degree."""
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("least")
    )
    return LookupTable(min_neighbour_df, ["node"]).attach(edges_df)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = grouped.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees_df.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
