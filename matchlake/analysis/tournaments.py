"""Tournament analysis: standings, top players and prize money."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.views import scoreboard_lines, matches_per_team
from matchlake.functions.dates import utc_date
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import keep_last, place, total, union_all
from matchlake.sources.scratch import create_small_table


def _current(tournaments: DataFrame, *columns: str) -> DataFrame:
    """Return the last stored row for each tournament, keyed by ``eventid``."""
    return keep_last(
        tournaments.select(F.col("id").alias("eventid"), "row_no", *columns),
        ["eventid"],
        ["row_no"],
    )


def tournament_standings(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Rank each tournament's teams by most wins, then fewest losses. Tied teams share a rank.

    Ranks are computed over distinct win/loss records, which keeps the window small regardless of team count.
    """
    record_keys = ["eventid", "won", "lost"]
    team_records = (
        matches_per_team(matches)
        .groupBy("eventid", "id")
        .agg(
            F.count("*").alias("played"),
            F.count_if("won").alias("won"),
            F.count_if("lost").alias("lost"),
        )
    )
    rank_window = Window.partitionBy("eventid").orderBy(F.desc("won"), "lost")
    teams_ahead = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        team_records.groupBy(record_keys)
        .count()
        .withColumn("rank", (teams_ahead + 1).cast("int"))
    )
    named_ranks = ranks.join(_current(tournaments, "name", "type"), "eventid", "left")
    return skew_join(team_records, named_ranks, record_keys).select(
        "eventid",
        "id",
        F.col("name").alias("event_name"),
        F.col("type").alias("event_type"),
        "played",
        "won",
        "lost",
        "rank",
    )


def tournament_top_players(
    matches: DataFrame, top_n: int = 5, min_maps: int = 3
) -> DataFrame:
    """Return each tournament's ``top_n`` players by mean rating, among those with at least ``min_maps`` rated maps.

    Means are computed with decimals so that summation order cannot affect ties. Spark keeps only the ``top_n``
    players per tournament in each task before shuffling for the ranking.
    """
    lines = scoreboard_lines(
        map_rows(matches), ["k", "d"], "eventid", required=["pid", "rating"]
    )
    decimal_rating = F.col("rating").try_cast("decimal(38, 18)")
    players = lines.groupBy("eventid", "pid").agg(
        F.count("*").alias("maps"),
        F.avg("rating").alias("mean_rating"),
        F.when(
            F.count(decimal_rating) == F.count("*"),
            F.try_sum(decimal_rating) / F.count("*"),
        ).alias("exact_mean"),
        total("k").alias("kills"),
        total("d").alias("deaths"),
    )
    mean_rating = F.coalesce(F.col("exact_mean").cast("double"), "mean_rating")
    return (
        players.filter(F.col("maps") >= min_maps)
        .withColumn("mean_rating", mean_rating)
        .select(
            "eventid",
            place(["eventid"], F.desc("mean_rating"), "pid").alias("rank"),
            "pid",
            "maps",
            "mean_rating",
            "kills",
            "deaths",
        )
        .filter(F.col("rank") <= top_n)
    )


def prize_totals(tournaments: DataFrame, results: DataFrame) -> DataFrame:
    """Roll up tournaments, cash prizes and matches by year, type and country. ``level`` counts the grouping columns."""
    rollup_columns = ["year", "type", "flag"]
    match_counts = results.groupBy("eventid").agg(
        F.count_distinct("matchid").alias("matches")
    )
    events = (
        _current(tournaments, "timestamp", "type", "flag", "prize")
        .join(match_counts, "eventid", "left")
        .withColumn("year", F.year(utc_date(F.col("timestamp"))))
    )
    cash_prize = F.when(F.col("prize") >= 0, F.col("prize"))
    aggs = {
        "n_tournaments": F.count("*"),
        "n_cash": F.count(cash_prize),
        "prize_total": total(cash_prize),
        "n_matches": total("matches"),
    }
    level = len(rollup_columns) - F.bit_count(F.grouping_id())
    totals = events.rollup(rollup_columns).agg(
        level.alias("level"), *(expr.alias(name) for name, expr in aggs.items())
    )
    # Add a placeholder row, since a rollup produces no grand total for an empty table.
    grand_total = create_small_table(tournaments.sparkSession, [(0,)], "level int")
    return (
        union_all([totals, grand_total])
        .groupBy("level", *rollup_columns)
        .agg(*(total(name).alias(name) for name in aggs))
    )
