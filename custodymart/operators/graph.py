"""Connected components using iterative joins and aggregations, without materializing adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.operators.joins import lookup_join
from custodymart.session import checkpointed


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes_df``: the smallest ``node`` reachable through ``edges_df`` (``a``, ``b``).

    Alternates large-star and small-star steps until each component is a star rooted at its smallest node. The
    number of iterations grows logarithmically with path length (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).
    """
    edges_df = edges_df.filter(F.col("a") != F.col("b"))
    edges_df = checkpointed(
        edges_df.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpointed(_small_star(_large_star(edges_df)))
    components_df = edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return nodes_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _with_smallest_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    return lookup_join(
        edges_df,
        min_neighbour_df.withColumnRenamed("high", endpoint_col),
        [endpoint_col],
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    return (
        _with_smallest_neighbour(edges_df, "low")
        .select("high", F.coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_smallest_neighbour(edges_df, "high")
        .select(high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        "high", F.explode(F.array("high", "low")).alias("node")
    )
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("node") == F.col("high"))
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
