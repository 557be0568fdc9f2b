"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from farehouse.operators import graph
from farehouse.operators.clustering import k_means
from farehouse.operators.dedupe import deduplicate_by_key
from farehouse.operators.frames import cached, join_null_safe
from farehouse.operators.percentiles import (
    compute_order_statistics,
    percentile,
    upper_median,
)
from farehouse.operators.proximity import with_cluster
from farehouse.operators.sequence import with_position_and_next
from tests import brute_force
from tests.builders import create_df
from tests.comparing import collect_records, values


def test_deduplicate_treats_nulls_nans_and_signed_zeros_as_one_key_each(spark):
    keys = [None, None, math.nan, math.nan, 0.0, -0.0]
    df = create_df(spark, list(zip(keys, [None, 1, 3, 2, 4, 5])), "key double, n int")
    assert values(deduplicate_by_key(df, ["key"], ["n"]), "n") == [1, 3, 5]


def test_null_safe_join_matches_null_keys_only_to_null_keys(spark):
    left = create_df(spark, [(None, "a"), (0, "b"), (1, "c")], "key int, name string")
    right = create_df(spark, [(None, 10), (1, 11)], "key int, n int")
    assert values(join_null_safe(left, right, ["key"]), "name", "n") == [
        ("a", 10),
        ("c", 11),
    ]


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(InterruptedError), cached(df):
        with cached(df):
            pass
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached


def test_order_statistics_match_values_at_sorted_positions(spark):
    rng = random.Random(1)
    samples = {
        1: [rng.lognormvariate(0, 3) * rng.choice([-1, 1]) for _ in range(2001)],
        2: [20 + rng.randrange(500) * 1e-9 for _ in range(1000)],
        3: [7.0] * 900 + [rng.random() for _ in range(100)],
        4: [-math.inf, -0.0, 0.0, 1e-300, 1e308, math.inf],
        5: [4.5],
        None: [1.0, 2.0, math.nan],
    }
    rows = [
        (key, value) for key, sample in samples.items() for value in [*sample, None]
    ]
    positions = {f"p{p}": percentile(p) for p in (1, 50, 90, 100)} | {
        "upper": upper_median
    }
    stats_df = compute_order_statistics(
        create_df(spark, rows, "key int, x double"), ["key"], "x", positions
    )

    stats_by_key = {row.pop("key"): row for row in collect_records(stats_df)}
    assert stats_by_key.keys() == samples.keys()
    for key, sample in samples.items():
        ordered, size = sorted(sample, key=lambda x: (math.isnan(x), x)), len(sample)
        expected = {
            f"p{p}": ordered[math.ceil(p * size / 100) - 1] for p in (1, 50, 90, 100)
        }
        expected |= {"size": size, "upper": ordered[size // 2]}
        assert stats_by_key[key] == pytest.approx(expected, rel=0, abs=0, nan_ok=True)


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_positions_and_next_rows_are_correct_across_slice_boundaries(spark, slices):
    times = {
        "hot": [None, *range(0, 600, 3)],
        None: list(range(50)),
        "single": [5],
        "z": [1, 2],
    }
    df = create_df(
        spark, [(key, ts) for key in times for ts in times[key]], "key string, at int"
    )
    numbered_df = with_position_and_next(df.repartition(3), ["key"], ["at"], slices)
    actual_df = numbered_df.withColumn("next", col("next.at"))
    assert set(values(actual_df, "key", "position", "at", "next")) == {
        (key, position, ts, next_ts)
        for key in times
        for position, (ts, next_ts) in enumerate(pairwise([*times[key], None]), 1)
    }
    assert numbered_df.count() == df.count()


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(2)
    spans = {"crowded": 30, "mixed": 170, "sparse": 400}
    points = [
        (block, rng.randrange(span), rng.randrange(span))
        for block, span in spans.items()
        for _ in range(150)
    ]
    points += [("edge", 5, 25), ("edge", 15, 15), ("edge", 25, 25), ("edge", 36, 25)]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]

    def are_adjacent(i: int, j: int) -> bool:
        (block, x, y), (other_block, other_x, other_y) = points[i], points[j]
        return (
            block == other_block and abs(x - other_x) <= 10 and abs(y - other_y) <= 10
        )

    clustered_df = with_cluster(
        create_df(spark, rows, "id int, block string, x long, y long"), 10
    )
    expected = brute_force.find_connected_components(range(len(points)), are_adjacent)
    assert brute_force.group_by_label(values(clustered_df, "id", "cluster")) == expected


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((500, leaf) for leaf in range(501, 600)),
        (900, 900),
    ]
    labels = graph.connected_components(create_df(spark, edges, "src long, dst long"))
    expected = {frozenset(range(300)), frozenset(range(500, 600))}
    assert brute_force.group_by_label(values(labels, "node", "component")) == expected


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {(1, 2): 5, (2, 1): 1, (3, 1): 2},
        {(1, 1): 9, (1, 2): 1, (2, 3): 4, (2, 4): 1, (4, 1): 2},
    ],
    ids=["no edges", "swinging pair", "loops and dead ends"],
)
def test_page_rank_converges_to_fixed_point(spark, weights):
    nodes = [1, 2, 3, 4, 5]
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores = graph.page_rank(
        create_df(spark, [(node,) for node in nodes], "node long"),
        create_df(spark, edges, "src long, dst long, weight long"),
    )
    expected = brute_force.page_rank(nodes, weights)
    assert dict(values(scores, "node", "score")) == pytest.approx(expected, abs=1e-9)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    rng = random.Random(3)
    lengths = {
        (rng.randrange(15), rng.randrange(15)): rng.randrange(4) for _ in range(40)
    }
    lengths |= dict.fromkeys(pairwise(range(14, 35)), 1)
    edges = [(*pair, length) for pair, length in lengths.items()]
    paths_df = graph.shortest_paths(
        create_df(spark, edges, "src long, dst long, length long")
    )
    paths = {(src, dst): (length, hops) for src, dst, length, hops in values(paths_df)}
    assert paths == brute_force.shortest_paths(lengths)


def create_points_df(spark, vectors):
    rows = [(point_id, 1, vector) for point_id, vector in enumerate(vectors)]
    return create_df(spark, rows, "id int, weight int, vector array<double>")


@pytest.mark.parametrize("partitions", [1, 6])
def test_k_means_finds_separated_clusters_regardless_of_partitioning(spark, partitions):
    rng = random.Random(4)
    corners = [(0, 0), (0, 20), (20, 0)]
    vectors = [
        [x + rng.random(), y + rng.random()] for x, y in corners for _ in range(10)
    ]
    clustered_df = k_means(create_points_df(spark, vectors).repartition(partitions), 3)
    expected = {frozenset(range(start, start + 10)) for start in (0, 10, 20)}
    assert brute_force.group_by_label(values(clustered_df, "id", "cluster")) == expected


def test_k_means_cluster_count_does_not_exceed_distinct_points(spark):
    clustered_df = k_means(
        create_points_df(spark, [[1 / 3, 2 / 3], [1 / 3, 2 / 3], [0.1, 0.9]]), 4
    )
    assert brute_force.group_by_label(values(clustered_df, "id", "cluster")) == {
        frozenset([0, 1]),
        frozenset([2]),
    }
    assert values(clustered_df, "distance") == pytest.approx([0, 0, 0], abs=1e-12)
