"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Similar sets have overlapping prefixes under any global ordering of the shingles. Following Rong et al.,
"Efficient and Scalable Processing of String Similarity Join" (2013), a candidate pair must pass the prefix filter
under several orderings before it is verified:

1. ascending frequency, whose prefixes are joined to generate candidates;
2. ascending hash, and
3. descending hash, which sample the rest of the sets and prune pairs that only share a rare passage.

In each ordering, shingles unique to one document sort first. Identical sets are deduplicated to one representative
before the join.

A text's shingle set contains its distinct word n-grams, after lowercasing A to Z and splitting on ASCII whitespace.
A text with fewer than n words forms a single shingle. A null or blank text has an empty set and matches nothing.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.values import holds, alias_columns
from tillhouse.llm.corpus import freeing_shuffles, with_unique_key, sanitize_text
from tillhouse.llm.families import (
    symmetrize_edges,
    count_cluster_neighbors,
    find_clusters,
)
from tillhouse.llm.shingles import find_candidate_sets, profile_shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup
from tillhouse.sources.storage import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor scans the corpus twice and materializes the candidate sets. Matches, candidates and bucket
    sizes are never capped.
    """

    def __init__(self, docs: DataFrame, n: int = 5, threshold: float = 0.75) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = with_unique_key(docs)
        texts = self._rows.select("key", sanitize_text("row.text").alias("text"))
        with freeing_shuffles(self._spark):
            profiles, (total_shingles,) = materialize_with_metrics(
                profile_shingle_sets(texts, n), F.sum("size")
            )
            distinct_sets = materialize(
                profiles.filter(col("size") > 0)
                .groupBy("digest", "size")
                .agg(*alias_columns(key=F.min("key"), spread=min_by("spread", "key")))
            )
            self._sets = materialize(
                find_candidate_sets(
                    texts,
                    profiles,
                    distinct_sets,
                    total_shingles or 0,
                    n,
                    self._threshold,
                )
            )
            members = lookup(
                profiles,
                distinct_sets.select("digest", col("key").alias("node")),
                "digest",
            )
            self._members = materialize(
                members.select("key", "size", coalesce("node", "key").alias("node"))
            )
        delete_materialized(profiles, distinct_sets)

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        Documents that are already connected are not compared, so a large near-duplicate cluster costs about one
        comparison per member rather than one per pair.
        """
        members = self._with_ids(self._labelled, key="doc_id", component="component_id")
        return members.select("doc_id", col("size").alias("n_shingles"), "component_id")

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the original row with the smallest ``doc_id`` in each component."""
        representatives = self._labelled.filter(col("key") == col("component"))
        return self._rows.join(
            representatives.hint("merge"), "key", "left_semi"
        ).select("row.*")

    def links(self) -> DataFrame:
        """Return all links between distinct sets as representative ids ``left_id`` < ``right_id`` and ``jaccard``.

        Together with ``copies``, this is the full join result. It grows quadratically with near-duplicate cluster size.
        """
        links = self._with_ids(self._all_links, left="left_id", right="right_id")
        return links.select("left_id", "right_id", "jaccard")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates.

        Counts are exact, but links between duplicates or within a near-duplicate cluster are never enumerated.
        """
        members = self._with_ids(self._members, key="doc_id")
        return self._with_link_counts(members).select("doc_id", "n_links")

    def components_with_link_counts(self) -> DataFrame:
        """Return the columns of ``components`` plus ``n_links`` from ``link_counts``."""
        with freeing_shuffles(self._spark):
            edges = self._families.union(self._links_outside_families.drop("jaccard"))
            components = connected_components(edges).select("node", "component")
            members = lookup(self._members, components, "node").withColumn(
                "component", coalesce("component", "node")
            )
            with_counts = materialize(self._with_link_counts(members))
        members = self._with_ids(with_counts, key="doc_id", component="component_id")
        return members.select(
            "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` to a ``representative_id``: the smallest id with the same non-empty set, or itself."""
        members = self._with_ids(self._members, key="doc_id", node="representative_id")
        return members.select("doc_id", "representative_id")

    @cached_property
    def _all_links(self) -> DataFrame:
        with freeing_shuffles(self._spark):
            return self._remaining_links(
                self._sets.withColumn("group", lit(None).cast("bigint"))
            )

    @cached_property
    def _families(self) -> DataFrame:
        with freeing_shuffles(self._spark):
            pairs = materialize(self._pairs_with_leaders())
            links = materialize(self._verified(pairs))
            clusters = find_clusters(links)
        delete_materialized(pairs, links)
        return clusters

    @cached_property
    def _links_outside_families(self) -> DataFrame:
        with freeing_shuffles(self._spark):
            return self._remaining_links(self._sets.join(self._families, "key", "left"))

    @cached_property
    def _linked_relatives(self) -> DataFrame:
        with freeing_shuffles(self._spark):
            return count_cluster_neighbors(
                self._families, self._sets, self._holders(), self._threshold
            )

    @cached_property
    def _labelled(self) -> DataFrame:
        """Each row's ``key``, ``size`` and ``component``, the smallest key in its connected component."""
        with freeing_shuffles(self._spark):
            pairs = materialize(self._pairs_with_leaders())
            components = connected_components(
                self._verified(pairs).drop("jaccard")
            ).select("node", "component")
            initial_groups = components.select(
                *alias_columns(key="node", group="component")
            )
            extra_links = self._remaining_links(
                self._sets.join(initial_groups, "key", "left")
            )
            if not extra_links.isEmpty():
                components = connected_components(
                    components.union(extra_links.drop("jaccard"))
                ).select("node", "component")
            members = lookup(self._members, components, "node")
            labelled = materialize(
                members.select(
                    "key", "size", coalesce("component", "node").alias("component")
                )
            )
        delete_materialized(pairs, extra_links)
        return labelled

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the leaders (most representative sets) of its prefix shingles, one per size bucket.

        The set with the fewest rarer shingles is the closest to the source text of a near-duplicate cluster.
        """
        postings = _build_prefix_postings(self._sets)
        leader = F.min(struct(col("size") - col("rest"), -col("size"), "key", "size"))
        leaders = postings.groupBy("shingle", floor(log(1.5, "size"))).agg(
            leader.alias("leader")
        )
        sizes = col("size"), col("leader.size")
        pairs = lookup(
            postings, leaders.select("shingle", "leader"), "shingle", "inner"
        )
        return _distinct_pairs(
            pairs.filter(self._reaches(least(*sizes), *sizes)), "key", "leader.key"
        )

    def _remaining_links(self, sets: DataFrame) -> DataFrame:
        """Find and materialize all links between sets that do not share a non-null ``group``.

        The postings of each prefix shingle are bucketed into cells with identical filter inputs. Cells are joined
        first, so pairs within a group, or that fail the size and positional filters, are never generated.
        """
        postings = _build_prefix_postings(sets, "group")
        group_key = coalesce("group", "key")
        cross_group = (
            postings.groupBy("shingle")
            .agg((F.min(group_key) < F.max(group_key)).alias("open"))
            .filter("open")
        )
        postings = materialize(lookup(postings, cross_group, "shingle", "left_semi"))
        members = postings.select(
            "shingle", struct("size", "rest", "group").alias("cell"), "key"
        )
        cells = members.drop("key").distinct()

        # Positional filter: from the first common shingle on, both sets need enough shingles for the required overlap.
        small, large = col("small"), col("large")
        small_cells = cells.withColumnRenamed("cell", "small").filter(
            self._reaches(small.rest, small.size, small.size)
        )
        matched = small_cells.join(
            cells.withColumnRenamed("cell", "large"), "shingle"
        ).filter(
            (small.size <= large.size)
            & ~holds(small.group == large.group)
            & self._reaches(least(small.rest, large.rest), small.size, large.size)
        )
        for side in ("small", "large"):
            matched = matched.join(
                members.toDF("shingle", side, f"{side}_key"), ["shingle", side]
            )
        pairs = materialize(_distinct_pairs(matched, "small_key", "large_key"))
        links = materialize(self._verified(pairs))
        delete_materialized(postings, pairs)
        return links

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``left``, ``right``) pairs that pass both hash-order prefix filters and meet the threshold."""
        candidates = pairs.select(
            xxhash64("left", "right").alias("pair"), "left", "right"
        )
        for side in ("left", "right"):
            sets = self._sets.select(
                col("key").alias(side), struct("size", "shingles").alias(f"{side}_set")
            )
            candidates = lookup(candidates, sets, side, "inner", like=pairs)

        left = col("left_set")
        right = col("right_set")
        passes_filters = reduce(
            and_,
            (
                self._prefixes_agree(left, right, ascending)
                for ascending in (True, False)
            ),
        )
        overlap = when(
            passes_filters, size(array_intersect(left.shingles, right.shingles))
        )
        # Exploding keeps the optimizer from computing the overlap once for the filter and again for the result.
        overlaps = candidates.select(
            "left",
            "right",
            *alias_columns(a=left.size, b=right.size, overlap=explode(array(overlap))),
        )
        jaccard = col("overlap") / (col("a") + col("b") - col("overlap"))
        links = overlaps.filter(self._reaches(col("overlap"), col("a"), col("b")))
        return links.select("left", "right", jaccard.alias("jaccard"))

    def _prefixes_agree(self, left: Column, right: Column, ascending: bool) -> Column:
        """Check whether the hash-ordered prefixes overlap enough for the pair to possibly meet the threshold.

        Every common shingle that is not in both prefixes lies in the suffix of the set whose prefix ends first.
        """

        def suffix_length(shingle_set: Column) -> Column:
            return (
                ceil(
                    shingle_set.size
                    * self._threshold.numerator
                    / self._threshold.denominator
                )
                - 1
            )

        def get_prefix(shingle_set: Column) -> Column:
            length = (size(shingle_set.shingles) - suffix_length(shingle_set)).cast(
                "int"
            )
            return F.slice(
                shingle_set.shingles, lit(1) if ascending else -length, length
            )

        overlap = size(array_intersect(get_prefix(left), get_prefix(right)))
        return self._reaches(
            overlap + greatest(suffix_length(left), suffix_length(right)),
            left.size,
            right.size,
        )

    def _reaches(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (left_size + right_size - overlap) * self._threshold.numerator
        )

    def _holders(self) -> DataFrame:
        return self._members.groupBy("node").agg(count("*").alias("rows"))

    def _with_link_counts(self, members: DataFrame) -> DataFrame:
        """Add ``n_links``, the number of other rows in each member's ``node`` and its neighboring nodes."""
        node_counts = self._holders()
        edges = symmetrize_edges(self._links_outside_families)
        neighbor_counts = lookup(
            edges, node_counts.withColumnRenamed("node", "other"), "other", "inner"
        ).drop("other")
        partial_counts = neighbor_counts.unionByName(
            self._linked_relatives
        ).unionByName(node_counts)
        link_counts = partial_counts.groupBy("node").agg(
            (F.sum("rows") - 1).alias("n_links")
        )
        return lookup(members, link_counts, "node", "inner", like=self._members)

    def _with_ids(self, df: DataFrame, **aliases: str) -> DataFrame:
        """Look up the ``doc_id`` for each key column in ``aliases`` and add it under the given alias."""
        result = df
        for key_col, id_col in aliases.items():
            ids = self._rows.select(
                col("key").alias(key_col), col("row.doc_id").alias(id_col)
            )
            result = lookup(result, ids, key_col, "inner", like=df)
        return result


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode rarest-first prefixes to one row per ``shingle``; ``rest`` counts the set's shingles from that one on."""
    exploded = sets.select(
        "key",
        "size",
        "shared",
        *extra_cols,
        posexplode("prefix").alias("position", "shingle"),
    )
    return exploded.select(
        "key",
        "size",
        *extra_cols,
        "shingle",
        (col("shared") - col("position")).alias("rest"),
    )


def _distinct_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    pairs = df.select(
        *alias_columns(
            left=least(first_col, second_col), right=greatest(first_col, second_col)
        )
    )
    return pairs.filter(col("left") < col("right")).distinct()
