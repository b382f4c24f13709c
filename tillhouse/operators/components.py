"""Connected components of a graph of numeric ids.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillhouse.functions.values import alias_columns
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import delete_materialized, materialize_with_metrics


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Link nodes that share a non-null value to the minimum id in their group, so n nodes produce n - 1 edges."""
    shared_values_df = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("lowest"), F.max(node_col).alias("highest"))
        .filter(col("lowest") < col("highest"))
        .drop("highest")
    )
    joined_df = lookup(
        df.select(node_col, value_col), shared_values_df, value_col, "inner", like=like
    )
    return joined_df.filter(col(node_col) != col("lowest")).select(node_col, "lowest")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list. Return each non-isolated ``node`` with its
    ``component`` (the component's minimum node id) and the component's ``size``."""
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        *alias_columns(node=greatest(*endpoint_cols), lower=least(*endpoint_cols))
    ).filter(col("node") > col("lower"))

    # An iteration only merges edges or lowers their endpoint ids, so an unchanged count and sum mean convergence.
    convergence_aggs = [
        count("*"),
        F.sum(col("node").cast("decimal(20,0)") + col("lower")),
    ]
    edges_df, metrics = materialize_with_metrics(edges_df.distinct(), *convergence_aggs)
    previous_metrics = None
    while metrics != previous_metrics:
        previous_edges_df = edges_df
        previous_metrics = metrics
        edges_df, metrics = materialize_with_metrics(
            _small_star(_large_star(edges_df), like=edges_df), *convergence_aggs
        )
        delete_materialized(previous_edges_df)

    sizes_df = edges_df.groupBy("lower").agg((count("*") + 1).alias("size"))
    components_df = lookup(edges_df, sizes_df, "lower", "inner").unionByName(
        sizes_df.withColumn("node", col("lower"))
    )
    return components_df.withColumnRenamed("lower", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("node", "lower"), "lower"
    )
    return joined_df.select(coalesce("lowest", "lower").alias("lower"), "node")


def _small_star(edges_df: DataFrame, like: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and relink its other lower neighbours to that minimum."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), "node", "inner", like=like)
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return joined_df.select(*alias_columns(node=source_node, lower="lowest")).distinct()
