"""Check that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from matchlake.analysis.sketches import busiest_players
from matchlake.queries import players
from matchlake.queries.terms import LINES, to_timestamp, unpivot_metrics
from tests.support.compare import collect_dicts, run_sql


def test_map_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT map, metric, list(value ORDER BY value) AS sorted
        FROM {unpivot_metrics(LINES)} WHERE value IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["map"], row["metric"]): row["sorted"] for row in run_sql(data_dir, sql)
    }
    estimates = collect_dicts(players.approx_map_quartiles(spark, data_dir))
    assert sorted((row["map"], row["metric"]) for row in estimates) == sorted(exact)
    for row in estimates:
        values = exact[row["map"], row["metric"]]
        n = row["n"]
        assert n == len(values)
        for name, quantile in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.001) * n + 1
            assert upper_rank >= (quantile - 0.001) * n - 1


def test_active_player_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT period, count(*) AS n_lines, count(DISTINCT pid) AS players, count(DISTINCT tid) AS teams
        FROM (
            SELECT pid, tid, strftime({to_timestamp("time")}, '%Y-%m') AS month, unnest([month, month[:4], 'all']) AS period
            FROM {LINES} WHERE map = 'all' AND pid IS NOT NULL AND tid IS NOT NULL)
        GROUP BY period ORDER BY period"""
    estimates = collect_dicts(
        players.approx_active_players(spark, data_dir).orderBy("period")
    )
    for estimate, exact in zip(estimates, run_sql(data_dir, sql), strict=True):
        assert (estimate["period"], estimate["n_lines"]) == (
            exact["period"],
            exact["n_lines"],
        )
        assert all(
            abs(estimate[name] - exact[name]) <= max(2, 0.05 * exact[name])
            for name in ("players", "teams")
        )


def assert_heavy_hitters(estimates: list[dict], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {pid for pid, n_maps in exact_counts.items() if n_maps > 0.002 * total} <= {
        row["pid"] for row in estimates
    }
    for row in estimates:
        assert row["total"] == total
        assert (
            abs(row["maps"] - exact_counts[row["pid"]])
            <= 0.001 * total
            <= exact_counts[row["pid"]]
        )


def test_busiest_players(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT pid, count(*) AS maps FROM {LINES} WHERE map <> 'all' AND pid IS NOT NULL GROUP BY pid",
    )
    assert_heavy_hitters(
        collect_dicts(players.approx_busiest_players(spark, data_dir)),
        {row["pid"]: row["maps"] for row in exact},
    )


def test_busiest_players_when_cardinality_exceeds_sketch_capacity(spark):
    pid = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'busy' || id % 300 ELSE string(id) END"
    )
    stat_lines_df = spark.range(300_000, numPartitions=6).select(pid.alias("pid"))
    matches_df = stat_lines_df.select(
        F.lit("Belfry").alias("map"), F.array(F.struct("pid")).alias("stats")
    )
    assert_heavy_hitters(
        collect_dicts(busiest_players(matches_df)),
        dict(stat_lines_df.groupBy("pid").count().collect()),
    )
