"""Operators for parent-child hierarchies stored as adjacency lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.values import alias_columns
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import materialize_with_metrics


def flatten_hierarchy(
    df: DataFrame, node_col: str, hierarchy_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add the names of each row's node and its ancestors, nearest first, as the columns listed in ``levels``.

    ``hierarchy_df`` must have id, name and parent id columns, in that order. Levels beyond the last ancestor are null.
    """
    flattened_df = df.withColumn("_node", col(node_col))
    for level in levels:
        joined_df = lookup(
            flattened_df, hierarchy_df.toDF("_node", level, "_parent"), "_node"
        )
        flattened_df = joined_df.drop("_node").withColumnRenamed("_parent", "_node")
    return flattened_df.drop("_node")


def build_closure_table(
    hierarchy_df: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Return the transitive closure as (``node``, ``ancestor``) pairs, including each node paired with itself.

    Traversal stops at a null or missing parent, and cycles are traversed once. Each iteration doubles the distance
    covered, so the number of jobs is logarithmic in the depth and no depth limit is needed.
    """
    self_pairs_df = hierarchy_df.select(
        *alias_columns(node=node_col, ancestor=node_col, distance=lit(0).cast("bigint"))
    )
    edges_df = hierarchy_df.filter(col(parent_col) != col(node_col)).select(
        *alias_columns(node=node_col, ancestor=parent_col, distance=lit(1))
    )
    closure_df = self_pairs_df.unionByName(
        lookup(edges_df, self_pairs_df.select("ancestor"), "ancestor", "left_semi")
    )
    search_depth = 1
    while True:
        closure_df, (max_distance,) = materialize_with_metrics(
            closure_df, F.max("distance")
        )
        if max_distance != search_depth:
            return closure_df.select("node", "ancestor")
        frontier_df = closure_df.filter(col("distance") == search_depth).select(
            "node", col("ancestor").alias("via")
        )
        path_extensions_df = closure_df.select(
            *alias_columns(
                via="node", ancestor="ancestor", distance=col("distance") + search_depth
            )
        )
        closure_df = (
            closure_df.unionByName(
                frontier_df.join(path_extensions_df, "via").drop("via")
            )
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        search_depth *= 2
