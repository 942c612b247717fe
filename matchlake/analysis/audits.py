"""Data quality checks: consistency within the match table and reconciliation across the stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analysis.views import prune_stats, line_fields, scoreboard_lines
from matchlake.functions.dates import utc_month
from matchlake.functions.scores import OVERTIME, parse_score, parse_role_score
from matchlake.functions.text import integer, piece
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import stack_projections, total, union_all
from matchlake.schemas import SERIES

SQUAD_SIZE = 5


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _row_issue_counts() -> dict[str, Column]:
    """Return expressions that count each issue within a single row of the match table."""
    line_count = F.array_size("stats.tid")
    has_lines = line_count > 0

    def has_invalid_squad_size(team_col: str) -> Column:
        other_line_count = F.array_size(F.array_remove("stats.tid", F.col(team_col)))
        return has_lines & (line_count - other_line_count != SQUAD_SIZE)

    def has_round_sum_mismatch(encoded_score: Column) -> Column:
        regulation = parse_role_score(encoded_score, "ct").cast(
            "long"
        ) + parse_role_score(encoded_score, "t")
        overtime = F.coalesce(parse_role_score(encoded_score, OVERTIME), F.lit(0))
        return (F.col("map") != SERIES) & (
            parse_score(encoded_score) != regulation + overtime
        )

    return {
        "repeated_series": _indicator(F.col("map") == SERIES),
        "no_scoreboard": _indicator(~has_lines),
        "squad_size": _indicator(has_invalid_squad_size("id1"))
        + _indicator(has_invalid_squad_size("id2")),
        "round_sum": _indicator(has_round_sum_mismatch(F.col("t1")))
        + _indicator(has_round_sum_mismatch(F.col("t2"))),
    }


def audit_match_details(matches: DataFrame) -> DataFrame:
    """Return ``mid, issue, n`` for each inconsistency in the match table, using a single scan.

    The issues are ``repeated_series``, ``no_scoreboard``, ``squad_size`` (a side without exactly five lines),
    ``round_sum`` (a map score that is not the sum of its parts), ``unreadable_kd``, ``plus_minus`` (not kills
    minus deaths) and ``kill_totals`` (a player's series kills differ from the sum of their map kills).
    """
    fields = ["pid", "k", "d", "plus_minus"]
    row_issue_counts = _row_issue_counts()
    checked_rows = matches.select(
        "mid",
        (F.col("map") == SERIES).alias("is_series"),
        prune_stats(fields).alias("lines"),
        *(count.alias(issue) for issue, count in row_issue_counts.items()),
    )
    lines = checked_rows.select(
        "*", F.posexplode_outer("lines").alias("index", "line")
    ).select("*", *line_fields(fields))
    kd_diff = F.col("k").cast("long") - F.col("d")
    is_first_line = F.coalesce("index", F.lit(0)) == 0
    series_kills, map_kills = (
        F.sum(F.when(F.col("is_series") == is_series, F.col("k")))
        for is_series in (True, False)
    )
    player_aggs = {
        **{
            issue: total(F.when(is_first_line, F.col(issue)))
            for issue in row_issue_counts
        },
        "unreadable_kd": F.count("index") - F.count(kd_diff),
        "plus_minus": F.count_if(F.col("plus_minus") != kd_diff),
        "kill_totals": _indicator(F.isnotnull("pid") & (series_kills != map_kills)),
    }
    return (
        lines.groupBy("mid", "pid")
        .agg(*(count.alias(issue) for issue, count in player_aggs.items()))
        .groupBy("mid")
        .agg(*(F.sum(issue).alias(issue) for issue in player_aggs))
        .withColumn("repeated_series", F.col("repeated_series") - 1)
        .select(
            "mid",
            stack_projections(
                *({"issue": F.lit(issue), "n": F.col(issue)} for issue in player_aggs)
            ),
        )
        .filter(F.col("n") > 0)
    )


def reconcile(
    results: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return ``mid, issue`` for each discrepancy between a match's last stored result, details and the tournaments.

    The issues are ``no_details``, ``no_result``, ``unknown_tournament``, and a mismatch in ``teams``,
    ``time``, ``tournament`` or ``score`` between the result and any series row.
    """
    teams = F.array("id1", "id2").alias("teams")
    score = F.array(
        *(integer(piece(F.col("score"), "-", side)) for side in (0, 1))
    ).alias("score")
    result_struct = F.struct(teams, "timestamp", "eventid", score)
    latest_results = results.groupBy(F.col("matchid").alias("mid")).agg(
        F.max_by(result_struct, "row_no").alias("listed")
    )
    known_events = tournaments.select(
        F.col("id").alias("eventid"), F.lit(True).alias("known")
    ).distinct()
    details = skew_join(matches, known_events, "eventid", "left")

    is_comparable = (F.col("map") == SERIES) & F.isnotnull("listed")
    checks = {
        "no_result": F.isnull("listed"),
        "unknown_tournament": F.isnull("known"),
        "teams": is_comparable & (F.col("listed.teams") != teams),
        "time": is_comparable & (F.col("listed.timestamp") != F.col("time")),
        "tournament": is_comparable & (F.col("listed.eventid") != F.col("eventid")),
        "score": is_comparable
        & (
            F.col("listed.score")
            != F.array(parse_score(F.col("t1")), parse_score(F.col("t2")))
        ),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    detail_issues = (
        skew_join(details, latest_results, "mid", "left")
        .select("mid", F.explode(issues).alias("issue"))
        .distinct()
    )
    missing_details = latest_results.select("mid").join(
        matches.select("mid").distinct(), "mid", "anti"
    )
    return detail_issues.unionByName(
        missing_details.withColumn("issue", F.lit("no_details"))
    )


def scoreboard_coverage(matches: DataFrame) -> DataFrame:
    """Count valid values per month and scoreboard ``cell``, with their ``share`` of the month's lines.

    Each page defines its own cells, so this exposes schema drift when the site adds, drops or reformats one.
    """
    metrics = ["k", "d", "plus_minus", "adr", "kast", "rating"]
    lines = scoreboard_lines(
        matches, [*metrics, "other"], utc_month(F.col("time")).alias("month")
    )
    monthly = lines.groupBy("month").agg(
        F.count("*").alias("lines"), *(F.count(name).alias(name) for name in metrics)
    )
    extra_cells = lines.select(
        "month", F.inline("other").alias("cell", "value")
    ).dropna()
    counts = [
        monthly.unpivot(["month", "lines"], metrics, "cell", "n"),
        extra_cells.groupBy("month", "cell").agg(F.count("*").alias("n")),
    ]
    monthly_line_count = F.max("lines").over(Window.partitionBy("month"))
    return (
        union_all(counts)
        .groupBy("month", "cell")
        .agg(F.sum("n").alias("n"), F.max("lines").alias("lines"))
        .select("month", "cell", "n", (F.col("n") / monthly_line_count).alias("share"))
    )
