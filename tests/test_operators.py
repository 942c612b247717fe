"""Test the generic operators against brute-force results, with limits low enough to split hot keys many times."""

import statistics
from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.operators.describe import QUANTILES, describe
from matchlake.operators.graphs import connected_components, hop_distances, pagerank
from matchlake.operators.joins import tiled_join, semi_join, anti_join
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.operators.overlap import find_similar_sets
from matchlake.operators.regression import fit_least_squares
from matchlake.operators.rows import keep_first, keep_last
from matchlake.operators.sequences import (
    add_trailing_aggregates,
    number_runs,
    add_row_number,
    running_totals,
    totals_since,
)
from matchlake.sources.scratch import create_small_table
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.plain_crawl import group_rows


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = Random(0)
    keys = rng.choices(["a", "hot", "m", "n", "z"], [5, 60, 1, 10, 20], k=300)
    return [
        {"key": key, "at": index, "value": rng.choice([None, 1, 1, 1, 1, 1, 1, -4])}
        for index, key in enumerate(keys)
    ]


@pytest.fixture
def event_table(spark, events):
    return create_small_table(
        spark, [event.values() for event in events], "key string, at int, value int"
    ).repartition(5)


@pytest.fixture
def several_partitions(configure):
    """Disable AQE coalescing so that small shuffle partitions are not merged into one."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_deduplication_preserves_entire_row(spark):
    df = create_small_table(
        spark,
        [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), ("b", 5, "z")],
        "key string, at int, value string",
    )
    assert collect_sorted_tuples(keep_last(df, ["key"], ["at"])) == [
        ("a", 2, None),
        ("b", 5, "z"),
    ]
    assert collect_sorted_tuples(keep_first(df, ["key"], ["at"])) == [
        ("a", None, "y"),
        ("b", 5, "z"),
    ]


def test_semi_and_anti_joins_do_not_fan_out_or_match_null_keys(spark):
    df = create_small_table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, key string"
    )
    keys_df = create_small_table(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_sorted_tuples(semi_join(df, keys_df, "key")) == [(1, "a"), (1, "a")]
    assert collect_sorted_tuples(anti_join(df, keys_df, "key")) == [(2, "b"), (3, None)]


@pytest.mark.usefixtures("several_partitions")
@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
class TestSequences:
    def test_running_totals(self, events, event_table, chunk_rows):
        totals, expected = Counter(), []
        for event in events:
            totals[event["key"]] += event["value"] or 0
            expected.append(event | {"sum": totals[event["key"]]})
        assert_same_rows(
            running_totals(
                event_table,
                ["key"],
                ["at"],
                {"sum": F.expr("nvl(value, 0)")},
                chunk_rows,
            ),
            expected,
        )

    def test_number_runs(self, events, event_table, chunk_rows):
        expected = [
            event | {"run": run_number}
            for key_events in group_rows(events, "key").values()
            for run_number, (_, run) in enumerate(
                groupby(key_events, itemgetter("value")), 1
            )
            for event in run
        ]
        assert_same_rows(
            number_runs(event_table, ["key"], ["at"], ["value"], "run", chunk_rows),
            expected,
        )

    def test_add_trailing_aggregates(self, events, event_table, chunk_rows):
        expected = [
            event
            | {
                "position": index + 1,
                "known": sum(
                    prior_event["value"] is not None
                    for prior_event in key_events[:index][-10:]
                ),
            }
            for key_events in group_rows(events, "key").values()
            for index, event in enumerate(key_events)
        ]
        numbered_df = add_row_number(
            event_table, ["key"], ["at"], "position", chunk_rows
        )
        assert_same_rows(
            add_trailing_aggregates(
                numbered_df,
                ["key"],
                "position",
                {"known": (F.count("value"), 10)},
                chunk_rows,
            ),
            expected,
        )


def test_totals_since_includes_start_day(spark):
    events = create_small_table(
        spark,
        [("a", 1, 10), ("a", 3, 5), ("a", 3, 1), ("b", 9, 100)],
        "key string, day int, n int",
    )
    start_days_df = create_small_table(
        spark, [("a", 0), ("a", 3), ("a", 3), ("a", 4), ("c", 0)], "key string, day int"
    )
    assert collect_sorted_tuples(
        totals_since(events, start_days_df, ["key"], "day")
    ) == [
        ("a", 0, 16),
        ("a", 3, 6),
        ("a", 4, 0),
        ("c", 0, 0),
    ]


@pytest.mark.parametrize("in_one_task", [True, False])
def test_describe_matches_reference_for_small_and_large_groups(
    spark, configure, in_one_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    rng = Random(1)
    groups = {
        "few": [1.0, 2.0, 4.0, 10.0, None],
        "one": [7.5],
        "none": [None, None],
        "hot": [rng.choice([None, 0.1, rng.uniform(-50, 50)]) for _ in range(400)],
    }
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            {
                "key": key,
                "metric": "x",
                "n": len(non_null),
                "mean": statistics.mean(non_null) if non_null else None,
            }
            | {"std": statistics.stdev(non_null) if len(non_null) > 1 else None}
            | {
                name: float(np.quantile(non_null, fraction)) if non_null else None
                for name, fraction in QUANTILES.items()
            }
        )
    rows = [
        (None, 1.0),
        *((key, value) for key, values in groups.items() for value in values),
    ]
    assert_same_rows(
        describe(
            create_small_table(spark, rows, "key string, x double"), ["key"], ["x"]
        ),
        expected,
    )


@pytest.mark.parametrize("links_at_hand", [1, 20, 1000])
def test_connected_components_of_chain_star_and_self_loop(
    spark, configure, links_at_hand
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_at_hand})
    chain = [(str(node + 1), str(node)) for node in range(9_900, 10_100)]
    star = [("hub", f"ray{node}") for node in range(50)]
    edges_df = create_small_table(
        spark, [*chain, *star, *star, ("loner", "loner")], "a string, b string"
    )
    assert Counter(
        collect_sorted_tuples(connected_components(edges_df), "component", "size")
    ) == {
        ("10000", 201): 201,
        ("hub", 51): 51,
        ("loner", 1): 1,
    }


def test_hop_distances_along_chain_of_groups(spark):
    groups = {
        "g1": "ab",
        "same": "ba",
        "g2": "bcd",
        "g3": "de",
        "g4": "ef",
        "apart": "xy",
    }
    memberships_df = create_small_table(
        spark,
        [(group, member) for group, members in groups.items() for member in members],
        "group string, member string",
    )
    distances_df = hop_distances(
        memberships_df, create_small_table(spark, [("a",)], "member string")
    )
    assert dict(collect_sorted_tuples(distances_df)) == {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 2,
        "e": 3,
        "f": 4,
        "x": None,
        "y": None,
    }


def random_graph() -> np.ndarray:
    rng, weights = Random(2), np.zeros((30, 30))
    weights[0, 1:] = 1
    for _ in range(60):
        weights[rng.randrange(27), rng.randrange(30)] += 1
    return weights


def clique_fed_by_leaves() -> np.ndarray:
    weights = np.zeros((33, 33))
    weights[:3, :3], weights[3:, 0] = 1 - np.eye(3), 1
    return weights


@pytest.mark.parametrize(
    ("graph", "links_per_salt"), [(random_graph, 4), (clique_fed_by_leaves, 1)]
)
def test_pagerank_is_within_tolerance_with_salted_edges(spark, graph, links_per_salt):
    weights = graph()
    num_nodes = len(weights)
    out_weights = weights.sum(1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    exact_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    edges = [
        (str(source), str(target), weights[source, target])
        for source, target in zip(*weights.nonzero())
    ]
    edges = create_small_table(
        spark, edges, "source string, target string, weight double"
    )
    expected = [
        {"node": str(node), "rank": rank}
        for node, rank in enumerate(exact_ranks.tolist())
    ]
    assert_same_rows(
        pagerank(edges, tolerance=3e-4, links_per_salt=links_per_salt),
        expected,
        tolerance=3e-4,
    )


def test_tiled_join_matches_inner_join_and_splits_hot_key_across_partitions(spark):
    left_df = spark.range(60).selectExpr(
        "nullif(least(id, 5), 0) AS key", "id div 2 AS a"
    )
    right_df = spark.range(2, 50).selectExpr("least(id, 5) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        joined_df.filter("key = 5").select(F.spark_partition_id()).distinct().count()
        == 4
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = Random(3)
    sets = {
        f"s{index:02}": {0, *rng.choices(range(12), k=rng.randrange(9))}
        for index in range(70)
    }
    expected = [
        {"a": a, "b": b, "shared": len(sets[a] & sets[b]), "similarity": similarity}
        for a, b in combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    members_df = create_small_table(
        spark,
        [(name, item) for name, items in sets.items() for item in items] * 2,
        "set string, item int",
    )
    assert_same_rows(find_similar_sets(members_df, threshold), expected)


@pytest.mark.parametrize("cell_points", [4, 40])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(spark, cell_points):
    random_points = np.random.default_rng(4).normal(size=(200, 3))
    points = np.vstack(
        [random_points, np.tile(random_points[0], (100, 1)), [[40, 0, 0], [0, -40, 5]]]
    )
    points_df = create_small_table(
        spark,
        [(str(index), point) for index, point in enumerate(points.tolist())],
        "id string, point array<double>",
    )
    neighbours_df = nearest_neighbours(points_df, 5, cell_points)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        {"id": str(index), "rank": rank, "distance": sorted_distances[rank]}
        for index, sorted_distances in enumerate(np.sort(distances).tolist())
        for rank in range(1, 6)
    ]
    assert_same_rows(neighbours_df.drop("other"), expected)
    pairs = {
        (int(row["id"]), int(row["other"])): row["distance"]
        for row in collect_dicts(neighbours_df)
    }
    assert len(pairs) == len(expected)
    assert all(
        i != j and distance == pytest.approx(distances[i, j])
        for (i, j), distance in pairs.items()
    )


def test_least_squares_reports_whether_solution_is_unique(spark):
    df = spark.range(50).selectExpr(
        "id / 7 AS x",
        "id % 5 AS z",
        "id / 7 * 3 + 1 AS copy",
        "0.1D AS flat",
        "2 + id / 7 - id % 5 * 4 AS y",
    )
    fit = fit_least_squares(df, ["x", "z"], "y")
    assert (fit.unique, fit.n) == (True, 50)
    assert (fit.intercept, *fit.coefficients.values(), fit.rmse) == pytest.approx(
        (2, 1, -4, 0), abs=1e-6
    )
    assert not fit_least_squares(df, ["x", "copy"], "y").unique
    assert not fit_least_squares(df, ["x", "flat"], "y").unique
    assert fit_least_squares(df.limit(0), ["x"], "y") is None
