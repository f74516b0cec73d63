"""Test top-k inner product search against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peermart.llm import ball_tree
from peermart.llm.top_k import SearchLayout, quantize, top_k_inner_products
from tests.llm import by_hand
from tests.support import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    "layout",
    [
        SearchLayout(),
        SearchLayout(90, 16, 4),
        SearchLayout(5, 40, 1),
        SearchLayout(40, 99, 8, 3),
    ],
)
def test_top_k_matches_brute_force(spark, layout):
    rng = random.Random(1)
    vectors = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(200)]
    vectors += [[3, 3, 3, 2]] * 100 + [
        [0] * 4,
        [],
        [5],
        [1] * 9,
        [2**30 + 1, 1],
        [2**30 - 1, 3],
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(vectors)), vectors))
    queries = rows[::9] + rows[-6:]
    rows.append(rows[0])
    invalid_rows = [(None, [1]), (2000, None), (2001, [1, None]), (2002, [2**40])]
    queries_df, candidates_df = (
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).withColumn(
            "score", F.lit("stale")
        )
        for valid_rows in (queries + queries[:1], rows)
    )
    assert_same_rows(
        top_k_inner_products(queries_df, candidates_df, 7, layout),
        by_hand.top_k(queries, rows, 7),
    )


def test_uses_fewest_blocks_needed_for_parallelism():
    layout = SearchLayout(block_queries=1000, walk_queries=100)
    assert [layout.blocks(query_count, 4) for query_count in (0, 150, 900, 9000)] == [
        1,
        2,
        4,
        9,
    ]
    assert layout.blocks(900, 1) == 1


def test_fewer_rows_than_k_and_empty_inputs(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-2])], SCHEMA)
    assert_same_rows(top_k_inner_products(df, df, 20), [(1, 1, 2, -2), (2, 1, 1, -2)])
    assert top_k_inner_products(df, df.limit(0), 20).collect() == []
    assert top_k_inner_products(df.limit(0), df, 20).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, 0.0, None, float("nan"), float("inf"), -1e30]
    df = spark.createDataFrame([(values,)], "x array<float>")
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [32, -1, 0] + [None] * 4


def test_bounds_and_shared_thresholds_prune_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (40, 6)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 6)
    )
    ids = np.arange(len(points))

    def run_search(score_thresholds):
        results = ball_tree.TopKResults(score_thresholds, 5)
        ball_tree.search(points, ids, points[::50], ids[::50], results, leaf_rows=16)
        return results

    baseline = run_search(np.full(80, ball_tree.NO_SCORE))
    with_thresholds = run_search(baseline.floors)
    assert with_thresholds.compared < baseline.compared < 80 * 4000 / 3
    assert np.array_equal(with_thresholds.ids, baseline.ids)
