"""Compare rating and graph algorithms with dense, single-machine solutions of the same equations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.analysis.identities import resolve_team_identities
from matchlake.analysis.ratings import bradley_terry
from matchlake.queries import players, teams
from matchlake.queries.terms import LINES, MEETINGS, month
from matchlake.sources.scratch import create_small_table
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.made_up import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    detail,
    make_df,
    line,
    result,
)
from tests.support.plain_crawl import group_rows


@pytest.fixture
def games(data_dir) -> list[dict]:
    sql = f"""
        SELECT winner, if(winner = id1, id2, id1) AS loser, {month("time")} AS month
        FROM {MEETINGS} WHERE winner IS NOT NULL"""
    return run_sql(data_dir, sql)


def build_win_matrix(win_counts: Counter) -> tuple[list[str], np.ndarray]:
    ids = sorted({team for pair in win_counts for team in pair})
    index = {team: position for position, team in enumerate(ids)}
    wins = np.zeros((len(ids), len(ids)), int)
    for (winner, loser), n in win_counts.items():
        wins[index[winner], index[loser]] = n
    return ids, wins


def compute_exact_strengths(wins: np.ndarray) -> np.ndarray:
    """Solve for Bradley-Terry strengths using Newton's method with the full Hessian."""
    played = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(40):
        p_win = 1 / (1 + np.exp(-np.subtract.outer(log_strengths, log_strengths)))
        p_win_vs_prior = 1 / (1 + np.exp(-log_strengths))
        variances = played * p_win * (1 - p_win)
        hessian = (
            np.diag(variances.sum(1) + 10 * p_win_vs_prior * (1 - p_win_vs_prior))
            - variances
        )
        log_strengths += np.linalg.solve(
            hessian, (wins - played * p_win).sum(1) + 5 - 10 * p_win_vs_prior
        )
    return np.exp(log_strengths)


def test_team_strengths(spark, data_dir, games):
    ids, wins = build_win_matrix(
        Counter((game["winner"], game["loser"]) for game in games)
    )
    team_stats = zip(
        ids,
        (wins + wins.T).sum(1).tolist(),
        wins.sum(1).tolist(),
        compute_exact_strengths(wins).tolist(),
    )
    expected = [
        dict(zip(("id", "played", "won", "strength"), row)) for row in team_stats
    ]
    assert_same_rows(teams.team_strengths(spark, data_dir), expected, tolerance=0.01)


def test_strengths_converge_when_games_are_skewed_to_one_pair(spark):
    win_counts = Counter(
        {
            ("a", "b"): 40_000,
            ("b", "a"): 10_000,
            ("c", "a"): 3,
            ("b", "d"): 9,
            ("d", "c"): 1,
        }
    )
    ids, wins = build_win_matrix(win_counts)
    wins_df = create_small_table(
        spark,
        [(*pair, n) for pair, n in win_counts.items()],
        "winner string, loser string, n long",
    )
    expected = [
        {"id": id, "strength": strength}
        for id, strength in zip(ids, compute_exact_strengths(wins).tolist())
    ]
    assert_same_rows(bradley_terry(wins_df), expected, tolerance=0.01)


def test_team_prestige(spark, data_dir, games):
    ids, wins = build_win_matrix(
        Counter((game["winner"], game["loser"]) for game in games)
    )
    losses = wins.sum(0)
    uniform_probs = np.ones(len(ids)) / max(len(ids), 1)
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), uniform_probs
    )
    pagerank = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix, 0.15 * uniform_probs
    )
    team_stats = zip(ids, wins.sum(1).tolist(), losses.tolist(), pagerank.tolist())
    expected = [dict(zip(("id", "won", "lost", "prestige"), row)) for row in team_stats]
    assert_same_rows(teams.team_prestige(spark, data_dir), expected, tolerance=0.001)


def test_monthly_team_ratings(spark, data_dir, games):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month_start, month_games in sorted(group_rows(games, "month").items()):
        outcomes = defaultdict(list)
        for game in month_games:
            for team, opponent, score in (
                (game["winner"], game["loser"], 1),
                (game["loser"], game["winner"], 0),
            ):
                outcomes[team].append(
                    (score, 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400)))
                )
        for team, results in outcomes.items():
            wins, expected_wins = map(sum, zip(*results))
            ratings[team] += 32 * (wins - expected_wins) * min(1, 10 / len(results))
            expected.append(
                {
                    "id": team,
                    "month": month_start,
                    "played": len(results),
                    "won": wins,
                    "rating": ratings[team],
                }
            )
    assert_same_rows(teams.monthly_team_ratings(spark, data_dir), expected)


def test_teammate_distance(spark, data_dir):
    members = run_sql(
        data_dir,
        f"SELECT mid, tid, pid FROM {LINES} WHERE map = 'all' AND pid IS NOT NULL AND tid IS NOT NULL",
    )
    lineups = [
        {member["pid"] for member in lineup}
        for lineup in group_rows(members, "mid", "tid").values()
    ]
    distances, frontier, depth = (
        {},
        {member["pid"] for member in members if member["tid"] == "5752"},
        0,
    )
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            pid for lineup in lineups if lineup & frontier for pid in lineup
        } - distances.keys(), depth + 1
    expected = [
        {"pid": pid, "distance": distances.get(pid)}
        for pid in group_rows(members, "pid")
    ]
    assert_same_rows(players.teammate_distance(spark, data_dir), expected)


def test_every_team_id_belongs_to_one_club(spark, data_dir):
    resolved = collect_dicts(teams.resolve_team_identities(spark, data_dir))
    appearances = run_sql(
        data_dir,
        """SELECT unnest([id1, id2]) AS id, matchid AS mid FROM match_results
        UNION SELECT unnest([id1, id2]), mid FROM match_details WHERE map = 'all'""",
    )
    matches_by_team = group_rows(appearances, "id")
    assert sorted(row["id"] for row in resolved) == sorted(matches_by_team)
    for club_id, members in group_rows(resolved, "club_id").items():
        match_ids = {
            match["mid"]
            for member in members
            for match in matches_by_team[member["id"]]
        }
        assert club_id in group_rows(members, "id")
        assert {(member["club_ids"], member["club_matches"]) for member in members} == {
            (len(members), len(match_ids))
        }


def test_team_ids_are_merged_only_when_a_matching_rule_applies(spark):
    def make_match(
        day: int, team: str, name: str, player_ids: range, opponent: str = "0"
    ) -> dict:
        lineup = [line(str(pid), team) for pid in player_ids]
        return detail(
            str(day),
            time=NEW_YEAR_EPOCH_SECONDS + day * SECONDS_PER_DAY,
            id1=team,
            name1=name,
            id2=opponent,
            stats=lineup,
        )

    details = [
        make_match(1, "1", "Old Owls", range(5)),
        make_match(2, "1", "Old Owls", range(5)),
        make_match(3, "2", "New Newts", range(1, 6)),
        make_match(4, "3", "Old Owls", range(10, 15)),
        make_match(5, "4", "Lender", range(20, 25)),
        make_match(6, "5", "Borrower", range(20, 25)),
        make_match(10, "4", "Lender", range(20, 25)),
        make_match(7, "6", "Red Fox", range(30, 35), opponent="7"),
        make_match(8, "7", "REDFOX", range(30, 35)),
    ]
    results = [
        result(
            "9",
            id1="2.svg",
            name1="New Newts",
            id2="0",
            timestamp=NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY,
        )
    ]
    clubs_df = resolve_team_identities(
        make_df(spark, "match_results", results),
        make_df(spark, "match_details", details),
    )
    assert collect_sorted_tuples(
        clubs_df.filter("id != '0'"),
        "id",
        "club_id",
        "club_name",
        "club_matches",
        "evidence",
    ) == [
        ("1", "1", "New Newts", 4, "rebrand"),
        ("2", "1", "New Newts", 4, "logo_id,rebrand"),
        ("2.svg", "1", "New Newts", 4, "logo_id"),
        ("3", "3", "Old Owls", 1, None),
        ("4", "4", "Lender", 2, None),
        ("5", "5", "Borrower", 1, None),
        ("6", "7", "REDFOX", 2, "same_name"),
        ("7", "7", "REDFOX", 2, "same_name"),
    ]
