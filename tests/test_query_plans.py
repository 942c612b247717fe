"""Check that query plans scale: scans are pruned, analysis uses no Python UDFs, and skewed joins are split."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis import ratings
from matchlake.operators.joins import skew_join
from matchlake.queries.catalog import QUERIES
from tests.support.made_up import generate_dirty_tables, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, tmp_path, plan_of):
    input_dir = write_tables(tmp_path / "tables", **generate_dirty_tables())
    return lambda name, **parameters: plan_of(
        QUERIES[name](spark, input_dir, **parameters)
    )


def test_scouting_filters_are_pushed_down(query_plan):
    plan = query_plan("scouting_win_rates")
    assert "GreaterThan(time,1483228800)" in plan
    assert "Or(In(id1, [5752,6137]),In(id2, [5752,6137]))" in plan
    assert "stats" not in plan


@pytest.mark.parametrize(
    ("name", "cells"),
    [
        ("player_form", {"pid", "rating"}),
        ("player_online_split", {"pid", "adr", "rating"}),
        ("tournament_top_players", {"pid", "kd", "rating"}),
        ("lineup_records", {"pid", "tid"}),
        ("select_results", {"pid"}),
        ("approx_busiest_players", {"pid"}),
    ],
)
def test_unused_nested_scoreboard_fields_are_pruned(query_plan, name, cells):
    read_schemas = re.findall(
        r"ReadSchema: .*stats:array<struct<(.*)", query_plan(name)
    )
    assert [set(re.findall(r"(\w+):", schema)) for schema in read_schemas] == [cells]


@pytest.mark.parametrize(
    "name",
    ["extract_results", "extract_pagination", "extract_series", "extract_matches"],
)
def test_extraction_uses_one_map_in_arrow_and_no_hash_partitioning(query_plan, name):
    plan = query_plan(name)
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)) == 1
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "offline_matches",
        "matchup_map_reports",
        "common_opponents",
        "team_form",
        "tournament_standings",
        "similar_rosters",
    ],
)
def test_analysis_avoids_python_udfs_forced_broadcasts_and_single_partitions(
    configure, query_plan, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Python|InArrow|Broadcast|Cartesian|SinglePartition", query_plan(name)
    )


def test_analyze_team_uses_one_filtered_scan_and_one_shuffle(query_plan):
    plan = query_plan("analyze_team", teams=["7"])
    assert re.findall(r"^\(\d+\) (Scan|Exchange)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
    ]
    assert "Or(EqualTo(id1,7),EqualTo(id2,7))" in plan


def test_top_players_applies_partial_limit_before_shuffle(query_plan):
    assert re.search(
        r"row_number\(\), 5, Partial", query_plan("tournament_top_players")
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, plan_of):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr("id", "least(id, 100) AS key")

    def splits_hot_key(join_fn) -> bool:
        totals_df = (
            join_fn(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.sum(F.col("id") / F.col("count")))
        )
        assert len(totals_df.collect()) == 101
        return "skew=true" in plan_of(totals_df)

    configure(low_threshold_conf)
    assert splits_hot_key(skew_join)
    assert not splits_hot_key(lambda left, right, on: left.join(right, on))


@pytest.mark.parametrize("rate", [ratings.team_strengths, ratings.monthly_team_ratings])
def test_ratings_avoid_broadcast_joins(spark, plan_of, monkeypatch, rate):
    def with_plan_capture(materialize_fn):
        return lambda df, **metrics: (
            plans.append(plan_of(df)),
            materialize_fn(df, **metrics),
        )[1]

    plans = []
    games = [("a", "b", 0), ("a", "b", 1), ("b", "a", 5_000_000)]
    monkeypatch.setattr(ratings, "decided_meetings", lambda meetings: meetings)
    for name in ("materialize", "materialize_measured"):
        monkeypatch.setattr(ratings, name, with_plan_capture(getattr(ratings, name)))
    plans.append(
        plan_of(
            rate(spark.createDataFrame(games, "winner string, loser string, time long"))
        )
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_extract_scoreboards_limits_arrow_batch_size(spark, configure, query_plan):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64MB"})
    query_plan("extract_scoreboards")
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(8 << 20)
