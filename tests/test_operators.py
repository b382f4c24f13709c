"""Tests that compare schema-independent operators with brute-force results on their default and skew-handling paths."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.operators import timeline
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.frames import literal_table, full_outer_join_all
from tillhouse.operators.hierarchy import build_closure_table, flatten_hierarchy
from tillhouse.operators.keys import with_dense_key
from tillhouse.operators.periods import period_cube
from tillhouse.operators.ranking import mode_per_group
from tillhouse.operators.repeats import count_distinct_ids, first_row_per_key
from tillhouse.operators.skew import (
    TINY_TABLE_CONF,
    detect_hot_keys,
    lookup,
    lookup_ignoring_duplicates,
)
from tillhouse.operators.timeline import (
    join_latest_interval,
    asof_join_max,
    interval_anti_join,
)
from tillhouse.sources.storage import materialize

MIDNIGHT = datetime(2024, 3, 10)


def make_skewed_rows(spark, num_rows=60_000):
    """Return a skewed DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).select("id", key.alias("key"))


def largest_partition_share(df) -> float:
    sizes = dict(
        df.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_detect_hot_keys_returns_only_skewed_keys_including_null(static_spark):
    assert set(detect_hot_keys(make_skewed_rows(static_spark), "key")) == {7, None}
    assert detect_hot_keys(make_skewed_rows(static_spark), "id") == {}


def test_lookup_distributes_hot_keys_across_partitions(static_spark):
    df = make_skewed_rows(static_spark)
    lookup_df = static_spark.range(30_000).toDF("key").withColumn("value", lit(1))
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(df, lookup_df, "key")) < 0.2


@pytest.mark.parametrize(("table_rows", "shuffled"), [(240, False), (30_000, True)])
def test_lookup_broadcasts_only_tiny_tables_when_auto_broadcast_is_disabled(
    spark, capsys, table_rows, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup(
        make_skewed_rows(session), session.range(table_rows).toDF("key"), "key"
    ).explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled


def test_heavily_duplicated_rows_are_deduplicated_before_lookup(static_spark):
    duplicated_df = make_skewed_rows(static_spark).withColumn(
        "id", coalesce("key", "id")
    )
    lookup_df = static_spark.range(30_000).toDF("key").withColumn("value", lit(1))
    joined_df = lookup_ignoring_duplicates(duplicated_df, lookup_df, "key")
    assert largest_partition_share(joined_df) < 0.2
    assert joined_df.count() == duplicated_df.distinct().count()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark_at_scale, how):
    df = make_skewed_rows(spark_at_scale, 900)
    lookup_df = spark_at_scale.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookup(df, lookup_df, "key", how)
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


def timestamp_after_midnight(seconds):
    return lit(MIDNIGHT.isoformat()).cast("timestamp_ntz") + make_dt_interval(
        secs=seconds.cast("decimal(18,6)")
    )


@pytest.mark.parametrize("seconds_apart", [60, 0.01], ids=["weeks", "burst"])
def test_asof_join_distributes_hot_key_across_partitions(static_spark, seconds_apart):
    probes_df = make_skewed_rows(static_spark).withColumn(
        "at", timestamp_after_midnight(col("id") * seconds_apart)
    )
    joined_df = asof_join_max(
        probes_df, probes_df.withColumnRenamed("id", "latest"), ["key"], "at"
    )
    assert (
        largest_partition_share(
            joined_df.filter(isnull("key") | (col("latest") == col("id")))
        )
        < 0.2
    )
    assert joined_df.filter(col("latest") == col("id")).count() == 40_000


def test_asof_join_distributes_single_hot_timestamp_across_partitions(static_spark):
    probes_df = make_skewed_rows(static_spark).withColumn(
        "at", timestamp_after_midnight(lit(0))
    )
    joined_df = asof_join_max(
        probes_df, probes_df.withColumnRenamed("id", "latest"), ["key"], "at"
    )
    assert (
        largest_partition_share(
            joined_df.filter(isnull("key") | (col("latest") >= col("id")))
        )
        < 0.22
    )
    assert joined_df.filter(col("latest") == 59_997).count() == 20_001


def test_interval_join_distributes_probes_in_one_long_interval_across_partitions(
    static_spark, monkeypatch
):
    def make_single_key_df(**offset_seconds):
        timestamps = {
            name: timestamp_after_midnight(value)
            for name, value in offset_seconds.items()
        }
        return session.range(3_000).withColumn("key", lit(1)).withColumns(timestamps)

    def spy_lookup(*args):
        joined_df = lookup(*args)
        partition_shares.append(largest_partition_share(joined_df))
        return joined_df

    session = static_spark.newSession()
    partition_shares = []
    start = col("id") * 10
    for name in (
        "spark.sql.adaptive.enabled",
        "spark.sql.autoBroadcastJoinThreshold",
        TINY_TABLE_CONF,
    ):
        session.conf.set(name, static_spark.conf.get(name))
    session.conf.set("spark.sql.shuffle.partitions", "40")
    monkeypatch.setattr(timeline, "lookup", spy_lookup)
    padding = when(col("id") == 0, 10**8).otherwise(0)
    intervals_df = make_single_key_df(start=start - padding, end=start + 1 + padding)
    probes_df = make_single_key_df(at=start + 5)
    matched_df = join_latest_interval(
        probes_df.withColumnRenamed("id", "probe"),
        intervals_df,
        "key",
        "at",
        "start",
        "end",
    )
    assert collect_sorted_rows(matched_df.groupBy("id").count()) == [(0, 3_000)]
    assert max(partition_shares) < 0.3


@pytest.mark.parametrize("ranges", [1, 2, 8, 50])
def test_dense_keys_follow_natural_key_order_without_gaps(spark, ranges):
    ids = [-(2**63), -5, 0, *range(100, 400, 3), 2**62, 2**62 + 1, 2**62 + 2, 2**63 - 1]
    unsorted_df = spark.createDataFrame(
        [(key,) for key in random.Random(0).sample(ids, len(ids))], "id bigint"
    )
    assert collect_sorted_rows(with_dense_key(unsorted_df, "id", "key", ranges)) == [
        (key, n) for n, key in enumerate(ids, start=1)
    ]


def test_dense_key_assignment_is_distributed_across_partitions(static_spark):
    cubed_ids_df = static_spark.range(40_000).select(
        (col("id") ** 3).cast("bigint").alias("id")
    )
    keyed_df = with_dense_key(cubed_ids_df, "id", "key")
    assert largest_partition_share(keyed_df.filter(col("key") > 0)) < 0.2


def test_count_distinct_ids_is_exact_for_dense_sparse_and_negative_ids(spark):
    rng = random.Random(5)
    ids = [
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(62) for _ in range(100)),
    ]
    df = spark.createDataFrame(
        [(key, key % 3) for key in ids + rng.choices(ids, k=500)], "id bigint, kind int"
    )
    counts_df = count_distinct_ids(
        df, ["kind"], {"all": lit(True), "negative": col("id") < 0}
    )
    total_counts = Counter(key % 3 for key in ids)
    negative_counts = Counter(key % 3 for key in ids if key < 0)
    assert collect_sorted_rows(counts_df) == [
        (kind, total_counts[kind], negative_counts[kind]) for kind in range(3)
    ]


def test_first_row_per_key_preserves_nulls_in_first_row(spark):
    df = literal_table(
        spark,
        [(2, 1, "b"), (1, 1, None), (3, 2, "c"), (3, 2, "c")],
        "id int, key int, text string",
    )
    assert collect_sorted_rows(first_row_per_key(df, "key", "several")) == [
        (1, 1, None, True),
        (2, 3, "c", False),
    ]


def test_mode_per_group_breaks_ties_by_recency_then_value_with_nulls_last(spark):
    rows = [
        (1, 9, 1),
        (1, 9, 1),
        (1, 2, 5),
        (2, 1, 1),
        (2, 3, 2),
        (3, None, 1),
        (3, 8, 1),
        (3, 7, 1),
        (4, None, 1),
    ]
    modes_df = mode_per_group(
        literal_table(spark, rows, "who int, what int, at int"), "who", "what", "at"
    )
    assert collect_sorted_rows(modes_df) == [(1, 9), (2, 3), (3, 7), (4, None)]


def test_period_cube_distinguishes_null_dimension_value_from_total(spark):
    df = literal_table(
        spark,
        [(202401, None, 1), (202402, "a", 2)],
        "month int, kind string, amount int",
    )
    cube_df = period_cube(df, [F.sum("amount").alias("amount")], {"kind": "all"})
    totals_by_kind = [(None, 1), ("a", 2), ("all", 3)]
    assert collect_sorted_rows(cube_df) == [
        ("month", "2024-01", None, 1),
        ("month", "2024-01", "all", 1),
        ("month", "2024-02", "a", 2),
        ("month", "2024-02", "all", 2),
        *(("total", "Todo", *row) for row in totals_by_kind),
        *(("year", "2024", *row) for row in totals_by_kind),
    ]


def test_full_outer_join_all_keeps_unmatched_rows_from_both_sides(spark):
    left_df = literal_table(spark, [(1, "a"), (2, "b")], "key int, text string")
    right_df = literal_table(spark, [(2, 20), (3, 30)], "key int, number int")
    assert collect_sorted_rows(full_outer_join_all([left_df, right_df], ["key"])) == [
        (1, "a", None),
        (2, "b", 20),
        (3, None, 30),
    ]


@pytest.mark.parametrize(("seed", "flood"), [(1, 0), (2, 0), (3, 500)])
def test_interval_joins_match_brute_force(either_spark, seed, flood):
    rng = random.Random(seed)

    def sample_key():
        return rng.choice([1, 1, 1, 2, 3, None, rng.randrange(4, 30)])

    def sample_timestamp():
        return MIDNIGHT + timedelta(
            seconds=rng.randrange(-6, 6) * 3_600 + rng.randrange(-40, 40)
        )

    def sample_end(start):
        seconds = rng.choice([-1, 0, 0, 1, 2, 3, 7, 16, 33, rng.randrange(20_000)])
        return None if rng.random() < 0.01 else start + timedelta(seconds=seconds)

    intervals = [
        (i, sample_key(), start, sample_end(start))
        for i in range(500)
        for start in [sample_timestamp()]
    ]
    probes = [(i, sample_key(), sample_timestamp()) for i in range(600)]
    matches_by_probe = {
        probe: [
            (start, interval_id)
            for interval_id, join_key, start, end in intervals
            if join_key is not None
            and join_key == probe[1]
            and start <= probe[2] <= (end or probe[2])
        ]
        for probe in probes
    }
    duplicated = (
        intervals * 2
        + [next(interval for interval in intervals if interval[3] == interval[2])]
        * flood
    )
    join_args = (
        materialize(
            either_spark.createDataFrame(probes, "probe int, key int, at timestamp_ntz")
        ),
        materialize(
            either_spark.createDataFrame(
                duplicated, "id int, key int, start timestamp_ntz, end timestamp_ntz"
            )
        ),
        *("key", "at", "start", "end"),
    )
    assert_same_rows(
        collect_sorted_rows(interval_anti_join(*join_args)),
        [probe for probe in probes if not matches_by_probe[probe]],
    )
    assert_same_rows(
        collect_sorted_rows(join_latest_interval(*join_args)),
        [
            (*probe, max(matches)[1])
            for probe, matches in matches_by_probe.items()
            if matches
        ],
    )


def test_flatten_hierarchy_fills_missing_levels_with_null(spark):
    tree_df = literal_table(
        spark,
        [(1, "root", None), (2, "leaf", 1), (3, "stray", 9)],
        "id int, name string, parent int",
    )
    items_df = literal_table(
        spark, [(10, 2), (11, 3), (12, 8), (13, None)], "item int, node int"
    )
    flattened_df = flatten_hierarchy(
        items_df, "node", tree_df, ["own", "parent", "grandparent"]
    ).drop("node")
    assert collect_sorted_rows(flattened_df) == [
        (10, "leaf", "root", None),
        (11, "stray", None, None),
        (12, None, None, None),
        (13, None, None, None),
    ]


def test_closure_table_handles_deep_hierarchies_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 131)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 202,
        300: 300,
        400: None,
    }

    def get_ancestors(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    closure_df = build_closure_table(
        spark.createDataFrame(list(parents.items()), "id bigint, parent bigint"),
        "id",
        "parent",
    )
    assert_same_rows(
        collect_sorted_rows(closure_df),
        [(node, ancestor) for node in parents for ancestor in get_ancestors(node)],
    )


def test_connected_components_on_path_star_and_random_graphs(either_spark):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1_000, 1_120), 120)
    edges = [
        *((node, node + 1) for node in range(-50, 150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**62, leaf) for leaf in range(2_000, 2_300)),
        *(
            (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200))
            for _ in range(120)
        ),
        (9_000, 9_000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        either_spark.createDataFrame(edges, "one bigint, other bigint")
    )
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


def test_shared_value_produces_one_edge_per_member_instead_of_all_pairs(spark):
    assert (
        build_edges_by_shared_value(make_skewed_rows(spark, 3_000), "id", "key").count()
        == 1_000
    )
