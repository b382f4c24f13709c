"""Compute exact neighbor counts within near-duplicate clusters without enumerating the edges.

Each member is represented by its ``changes``: the symmetric difference between its shingles and the cluster center's.
Two members differ by the changes that only one of them has. Each member therefore has a ``slack``, its remaining margin
against the similarity threshold, and two members are neighbors if their slacks plus a credit for each shared change
sum to at least zero.

Members with non-negative slack are "near". They form a clique, so a single sum gives their counts. The "far" members
are compared block by block with the whole cluster, using only their changes. This takes O(far members * cluster size)
comparisons, but outputs only one count per member and block pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.values import alias_columns
from tillhouse.operators.frames import explode_rows
from tillhouse.operators.skew import lookup, shuffle_partitions
from tillhouse.sources.storage import delete_materialized, materialize

# Minimum degree of a hub. Below this, enumerating the edges is cheaper.
_LINKS_OF_A_HUB = 16
# A task holds two blocks in memory and processes up to _CHANGES_PER_STEP distinct changes at a time.
_SETS_PER_BLOCK = 1024
_CHANGES_PER_BLOCK = 1 << 18
_CHANGES_PER_STEP = 2048


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (``left``, ``right``) edge in both directions as (``node``, ``other``)."""
    return edges.select(
        explode_rows(
            [{"node": "left", "other": "right"}, {"node": "right", "other": "left"}]
        )
    )


def find_clusters(edges: DataFrame) -> DataFrame:
    """Return each member's ``key`` and ``group``, the key of a cluster center at most two hops away.

    Each node selects the highest-degree hub among itself and its neighbors, then takes that hub's selection as its
    center. This keeps a long chain from collapsing into one cluster. The result is materialized.
    """
    directed_edges = symmetrize_edges(edges)
    hubs = materialize(
        directed_edges.groupBy("other").count().filter(col("count") >= _LINKS_OF_A_HUB)
    )
    candidate_hubs = lookup(directed_edges, hubs, "other", "inner").unionByName(
        hubs.withColumn("node", col("other"))
    )
    best_hubs = materialize(
        candidate_hubs.groupBy("node").agg(
            max_by("other", struct("count", "other")).alias("hub")
        )
    )
    clusters = materialize(
        lookup(
            best_hubs.toDF("key", "hub"), best_hubs.toDF("hub", "group"), "hub", "inner"
        ).drop("hub")
    )
    delete_materialized(hubs, best_hubs)
    return clusters


def count_cluster_neighbors(
    clusters: DataFrame,
    shingle_sets: DataFrame,
    row_counts: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """For each ``node``, sum the ``rows`` of its neighbors in the same cluster. The result is materialized.

    Args:
        clusters: The result of ``find_clusters``.
        shingle_sets: The result of ``find_candidate_sets``.
        row_counts: Each shingle set's key as ``node``, and the number of ``rows`` with that set.
    """
    credit = 2 * (threshold.numerator + threshold.denominator)
    member_stats = _build_member_stats(clusters, shingle_sets, row_counts, threshold)
    is_near = col("slack") >= 0
    aggregations = alias_columns(
        near_rows=F.sum(when(is_near, col("rows"))),
        near=_count_blocks(is_near),
        far=_count_blocks(~is_near),
    )
    cluster_totals = materialize(member_stats.groupBy("group").agg(*aggregations))
    members = lookup(member_stats, cluster_totals, "group", "inner")

    def count_neighbors(block_pair: pa.Table) -> pa.Table:
        return _count_block_pair_links(
            [block.values for block in block_pair["members"]], credit
        )

    # Block pairs are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    block_pairs = _build_block_pairs(members, is_near).repartition(
        shuffle_partitions(shingle_sets.sparkSession), "group", "low", "high"
    )
    pairwise_counts = block_pairs.groupBy("group", "low", "high").applyInArrow(
        count_neighbors, "node bigint, rows bigint"
    )
    clique_counts = members.filter(is_near).select(
        "node", (col("near_rows") - col("rows")).alias("rows")
    )
    counts = materialize(
        pairwise_counts.unionByName(clique_counts)
        .groupBy("node")
        .agg(F.sum("rows").alias("rows"))
    )
    delete_materialized(member_stats, cluster_totals)
    return counts


def _build_member_stats(
    clusters: DataFrame,
    shingle_sets: DataFrame,
    row_counts: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Compute and materialize each member's ``node``, ``group``, ``rows``, ``changes`` and ``slack``.

    For two members, twice the intersection size equals the sum of their ``shared - size(changes)`` values plus twice
    the number of changes they have in common.
    """
    centers = shingle_sets.select(*alias_columns(group="key", centre="shingles"))
    centers = materialize(centers.join(clusters.select("group").distinct(), "group"))
    members = (
        shingle_sets.join(clusters, "key")
        .withColumnRenamed("key", "node")
        .join(row_counts, "node")
    )
    members = lookup(members, centers, "group", "inner", like=clusters).withColumn(
        "changes",
        concat(array_except("shingles", "centre"), array_except("centre", "shingles")),
    )
    scaled_overlap_bound = (col("shared") - size("changes")) * (
        threshold.numerator + threshold.denominator
    )
    slack = scaled_overlap_bound - col("size") * (2 * threshold.numerator)
    member_stats = materialize(
        members.select("node", "group", "rows", "changes", slack.alias("slack"))
    )
    delete_materialized(centers)
    return member_stats


def _count_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the cluster members that satisfy ``condition``."""
    total_changes = F.sum(when(condition, size("changes")))
    return ceil(
        greatest(
            count_if(condition) / _SETS_PER_BLOCK, total_changes / _CHANGES_PER_BLOCK
        )
    )


def _build_block_pairs(members: DataFrame, is_near: Column) -> DataFrame:
    """Hash members into blocks and emit each block once per pair (``low`` <= ``high``) that includes a far block.

    Far blocks are numbered first.
    """
    num_near = col("near")
    num_far = col("far")
    block = col("block")
    node_hash = xxhash64("node")
    blocks = (
        members.filter(num_far > 0)
        .withColumn(
            "block",
            when(is_near, num_far + pmod(node_hash, num_near)).otherwise(
                pmod(node_hash, num_far)
            ),
        )
        .groupBy("group", "near", "far", "block")
        .agg(collect_list(struct("node", "rows", "slack", "changes")).alias("members"))
    )
    paired_block_ids = sequence(
        lit(0), when(block < num_far, num_far + num_near).otherwise(num_far) - 1
    )
    block_pairs = blocks.withColumn("partner", explode(paired_block_ids))
    return block_pairs.select(
        "group",
        *alias_columns(low=least(block, "partner"), high=greatest(block, "partner")),
        "members",
    )


def _count_block_pair_links(blocks: list[pa.StructArray], credit: int) -> pa.Table:
    """For each ``node``, sum the ``rows`` of its neighbors in the other block, or in its own if only one is given."""
    nodes, row_counts, slack = (
        [block.field(name).to_numpy() for block in blocks]
        for name in ("node", "rows", "slack")
    )
    changes = [block.field("changes") for block in blocks]
    values, frequencies = np.unique(
        np.concatenate(
            [block_changes.flatten().to_numpy() for block_changes in changes]
        ),
        return_counts=True,
    )
    margin = slack[0][:, None] + slack[-1]
    for indicators in zip(
        *(
            _iter_indicator_matrices(block_changes, values[frequencies > 1])
            for block_changes in changes
        )
    ):
        margin += (indicators[0] @ indicators[-1].T).astype(np.int64) * credit

    adjacency = margin >= 0
    if len(blocks) == 1:
        np.fill_diagonal(adjacency, False)
        return pa.table({"node": nodes[0], "rows": adjacency @ row_counts[0]})
    return pa.table(
        {
            "node": np.concatenate(nodes),
            "rows": np.concatenate(
                [adjacency @ row_counts[1], row_counts[0] @ adjacency]
            ),
        }
    )


def _iter_indicator_matrices(
    lists: pa.ListArray, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one indicator matrix per chunk of ``values``, where entry (i, j) is 1 if list i contains the chunk's value j."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    col_indices = (
        pc.index_in(lists.flatten(), value_set=pa.array(values))
        .fill_null(-1)
        .to_numpy()
    )
    for start in range(0, len(values), _CHANGES_PER_STEP):
        matrix = np.zeros(
            (len(lists), min(_CHANGES_PER_STEP, len(values) - start)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + _CHANGES_PER_STEP)
        matrix[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        yield matrix
