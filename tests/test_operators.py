"""Test the generic operators on code paths that only large or skewed inputs trigger."""

import random
import statistics
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from peermart.operators import medians, members, ordering, patterns, similarity
from peermart.operators.components import connected_components
from peermart.operators.joins import KeySkew, lookup_join
from peermart.operators.ordering import (
    GroupOrder,
    first_row_per_key,
    latest,
    with_global_row_number,
)
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def random_texts(rng, alphabet, max_length, count):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def create_groups_df(spark, names):
    return spark.createDataFrame(
        list(enumerate(names)), "group_id bigint, group_name string"
    )


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 12_000, 1, 16).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    lookup_df = spark.range(9000).selectExpr("id DIV 2 AS key", "id AS payload")
    df = skewed_rows(spark)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, as_if_large):
    joined_df = lookup_join(
        skewed_rows(spark), spark.range(12_000).toDF("key"), ["key"], "left"
    )
    rows = joined_df.select("key", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.key == 7}) >= 4
    assert len({row.task for row in rows if row.key is None}) >= 4


def test_salting_scales_with_key_frequency_and_skips_unique_keys(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(0, 1_000_000, 1, 8).selectExpr(key_expr)
    salted_df = df.withColumn("ways", KeySkew(df, ["key"]).ways).filter("ways > 1")
    assert dict(salted_df.coalesce(1).distinct().collect()) == {-1: 2000, -2: 32}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_mismatched_join_key_types_raise_with_or_without_broadcast(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    with pytest.raises(TypeError):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("inline", [0, 32])
def test_service_codes_match_names_by_substring(spark, monkeypatch, inline):
    monkeypatch.setattr(members, "INLINE_SERVICES", inline)
    names = ["Celular (SMP)", "it's \\ ${smp} smp", "x" * 600 + "TV"]
    services_df = spark.createDataFrame(
        list(enumerate(names)), "service_id bigint, service string"
    )
    expected = [("smp", 2, 0), ("'s \\ ${", 1, 1), ("xtv", 1, 2), ("", 3, 0)]
    expected += [("%", 0, None), (None, 0, None)]
    codes_df = spark.createDataFrame(
        [row[:1] for row in expected], "service_key string"
    )
    assert_same_rows(members.with_service_matches(codes_df, services_df), expected)


def test_latest_and_first_row_per_key_return_whole_rows(spark):
    data = [("a", 1, 2, "x"), ("a", 2, 1, None), ("a", 2, 0, "y"), (None, 1, 1, "z")]
    data = spark.createDataFrame(data, "key string, day int, id int, `odd.name` string")
    assert_same_rows(
        latest(data, ["key"], ["day", "id"]), [("a", 2, 1, None), (None, 1, 1, "z")]
    )
    assert_same_rows(
        first_row_per_key(data, ["key"], ["day", "id"]),
        [("a", 1, 2, "x"), (None, 1, 1, "z")],
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS batch", "-id AS id"
    )
    numbered_df = with_global_row_number(df.repartition(5), ["batch", "id"], "number")
    assert len(numbered_df.inputFiles()) > 4
    assert [row[2] for row in sorted(collect_rows(numbered_df))] == list(range(1, 5001))


def test_split_groups_match_window_position_lag_and_lead(
    spark, as_if_large, monkeypatch
):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS key", "hash(id) AS at"
    )
    window_order = GroupOrder.of(df, ["key"], ["at"])
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 100)
    split_order = GroupOrder.of(df, ["key"], ["at"])
    assert split_order.split_groups and not window_order.split_groups
    assert_same_rows(
        split_order.with_position(df, "n"), window_order.with_position(df, "n")
    )
    for offset in (-1, 1):
        expected_df = window_order.with_neighbour(df, "at", offset, "next")
        assert_same_rows(
            split_order.with_neighbour(df, "at", offset, "next"), expected_df
        )


@pytest.mark.parametrize(("bins", "sorted_values"), [(512, 100_000), (8, 3)])
def test_medians_are_exact(spark, monkeypatch, bins, sorted_values):
    monkeypatch.setattr(medians, "HISTOGRAM_BINS", bins)
    monkeypatch.setattr(medians, "SORTED_VALUES", sorted_values)
    rng = random.Random(2)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(301)],
        "even": [rng.gauss(0, 1) for _ in range(300)],
        "outlier": [1e9, *(1 + rng.random() / 1e9 for _ in range(99))],
        "ties": [100.0] * 70 + [rng.uniform(0, 104) for _ in range(50)],
        "two values": [-1.0, 4.0] * 20,
        "constant": [0.0, -0.0] * 5,
        "single": [3.0],
    }
    rows = [
        (key, value)
        for key in [*groups, "none"]
        for value in [*groups.get(key, []), None]
    ]
    summary_df = medians.aggregate_with_median(
        spark.createDataFrame(rows, "key string, value double"), ["key"]
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(collect_rows(summary_df.select("key", "median_value"))) == expected | {
        "none": None
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, node) for node in range(200, 400)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]
    roots = brute_force.find_component_roots(range(600), edges)
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    ("comparisons", "limit"), [(20_000, 2), (60, 2), (200, 1), (2000, 3)]
)
def test_similarity_join_finds_all_matches_when_blocks_are_subdivided(
    spark, monkeypatch, comparisons, limit
):
    monkeypatch.setattr(similarity, "BLOCK_COMPARISONS", comparisons)
    rng = random.Random(4)
    names = random_texts(rng, "abÇç😀", 7, 120)
    names += [f"rede {infix} telecom" for infix in random_texts(rng, "abcd", 6, 80)]
    names += [
        "x" * 300 + "ab",
        "y" + "x" * 300 + "b",
        "x" * 150 + "y" + "x" * 149 + "ab",
    ]
    pairs_df = similarity.similar_members(create_groups_df(spark, names), limit)
    assert_same_rows(pairs_df, brute_force.find_similar_pairs(enumerate(names), limit))


def test_similarity_join_finds_all_matches_for_short_numbered_names(spark):
    names = [f"n {number}" for number in range(0, 1200, 2)] + ["m 10", "n10", "nn 1000"]
    pairs_df = similarity.similar_members(create_groups_df(spark, names))
    assert_same_rows(pairs_df, brute_force.find_similar_pairs(enumerate(names)))


def test_blocking_avoids_all_pairs_comparison_for_numbered_names(spark):
    names_df = spark.range(10_000).selectExpr(
        "format_string('grupo regional %04d', id) AS name"
    )
    min_pairs, total_pairs = 2_800_000, 10_000**2 / 2
    assert min_pairs < similarity.candidate_pairs(names_df, 2).count() < total_pairs / 4


@pytest.mark.parametrize("gap", ["_", "%"])
def test_patterns_with_single_character_literals_prune_candidates(spark, gap):
    rng = random.Random(7)
    alphabet = "abcdef" if gap == "_" else "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(rng.choices(alphabet, k=13)) for _ in range(8000)]
    like_patterns = {gap + gap.join(name[1::2]) + gap for name in names[:1000]}
    candidates_df = patterns.candidate_matches(
        spark.createDataFrame(
            [(pattern,) for pattern in like_patterns], "pattern string"
        ),
        spark.createDataFrame([(name,) for name in names], "name string"),
    )
    assert 1000 <= candidates_df.count() < len(names) * len(like_patterns) / 20


def test_pattern_resolution_matches_full_scan(spark, as_if_large):
    rng = random.Random(5)
    names = random_texts(rng, "aAb^$.%_\\\n😀", 5, 200) + random_texts(
        rng, "ab", 30, 100
    )
    like_patterns = random_texts(rng, "aAb^$.%%__\\\n😀", 5, 500)
    like_patterns += [name[:9] + rng.choice("%_") + name[10:] for name in names]
    expected = []
    for pattern in set(like_patterns):
        matches = [
            member
            for member in enumerate(names)
            if brute_force.matches(pattern, member[1])
        ]
        status = {0: "new", 1: "found"}.get(len(matches), "ambiguous")
        member = matches[0] if status == "found" else (None, None)
        expected.append((pattern, len(matches), status, *member))
    resolved_df = patterns.resolve_patterns(
        create_groups_df(spark, like_patterns), create_groups_df(spark, names)
    )
    assert_same_rows(resolved_df, expected)


def test_sequential_pattern_resolution_handles_dependency_chains(spark):
    rng = random.Random(6)
    # Each pattern matches only the preceding name, so every second one creates a new member.
    chain = ["c" + "\\" * 2**power + "d" for power in range(6)]
    short_names = ["".join(chars) for chars in product("aAb_\\", repeat=3)]
    names = (
        chain
        + rng.choices(short_names, k=300)
        + ["a%", "%", "_", "_", "x", "_"]
        + chain
    )
    existing_names = ["bbb", "b\\b"]
    resolved_df = patterns.resolve_in_sequence(
        create_groups_df(spark, names),
        create_groups_df(spark, existing_names),
        ["group_id"],
    )
    results = brute_force.resolve_members_by_pattern(names, existing_names)
    assert_same_rows(
        resolved_df, [(*row, *result) for row, result in zip(enumerate(names), results)]
    )
    statuses = defaultdict(set)
    for name, (status, _) in zip(names, results):
        statuses[name].add(status)
    assert statuses["_"] == {"created", "found", "ambiguous"}
    assert statuses[chain[0]] == {"created", "refused"}
