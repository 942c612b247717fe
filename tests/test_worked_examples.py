"""Test query edge cases on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from matchlake.analysis.search import ResultSearch, TournamentSearch
from matchlake.queries.catalog import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    detail,
    line,
    result,
    tournament,
    write_tables,
)

CUTOFF = date(2017, 1, 1)
LOST = {"t1": "lost:1", "t2": "won:2"}
TIED = {"t1": "tie:1", "t2": "tie:1"}
EVENTS = [
    tournament("10"),
    tournament("11", type="Online", row_no=1),
    tournament("12", type="online", row_no=2),
]


@pytest.fixture
def given(spark, tmp_path):
    """Return a helper that writes input tables and builds an assertion function for queries on them.

    ``given(**tables)(query_name, "col1 col2", expected_rows, **parameters)`` asserts that the query returns exactly
    the expected rows.
    """

    def write_inputs(**tables: list[dict]):
        data_dir = write_tables(tmp_path / "tables", **tables)

        def assert_query(
            query_name: str,
            columns: str,
            expected_rows: list[tuple],
            where: str = "true",
            **parameters,
        ) -> None:
            actual_df = (
                QUERIES[query_name](spark, data_dir, **parameters)
                .filter(where)
                .select(columns.split())
            )
            assert_same_rows(
                actual_df,
                [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
            )

        return assert_query

    return write_inputs


def make_request(
    request_id: int, team_a: str, team_b: str, after_date: date = CUTOFF
) -> dict:
    return {
        "request_id": request_id,
        "team_a": team_a,
        "team_b": team_b,
        "after_date": after_date,
    }


@pytest.fixture
def scouted(given):
    """Return a query assertion function for data in which team 1 has one series win and one loss against team 2.

    The other matches are exactly at the cutoff, are online, or have team 1 on both sides.
    """
    veto = "1. Alpha removed Belfry\n2. Bravo removed Weir\n3. Alpha picked Mill\nDocks was left over"
    second_veto = "x Alpha removed Attic\n2. Alpha removed Belfry\n4. Alpha removed Cove\n5. Alpha removed Old Weir"
    return given(
        match_details=[
            detail("on the cutoff", time=NEW_YEAR_EPOCH_SECONDS, veto=veto),
            detail("online", eventid="11", veto=veto),
            detail(
                "a", time=NEW_YEAR_EPOCH_SECONDS + 1, veto=veto, stats=[line(kd="9-9")]
            ),
            detail(
                "a",
                "Mill",
                time=NEW_YEAR_EPOCH_SECONDS + 1,
                stats=[line(kd="10-1"), line("21", "2", kd="-"), line(None, None)],
            ),
            detail(
                "b",
                eventid="12",
                time=NEW_YEAR_EPOCH_SECONDS + 2 * SECONDS_PER_DAY,
                veto=second_veto,
                **LOST,
            ),
            detail("b", "Docks", eventid="unknown", stats=[line(kd="7-7")], **LOST),
            detail(
                "c",
                "Mill",
                id2="1",
                stats=[line(kd="20-3"), line("12", players="No Nick", kd="5-5")],
            ),
        ],
        match_results=[
            result(id1="3", id2="1", name2="As Guest"),
            result(name1="As Host", id2="3", row_no=1),
        ],
        tournaments=EVENTS,
        matchups=[
            make_request(1, "1", "2"),
            make_request(2, "1", "1", date(2017, 1, 2)),
            make_request(3, "unknown", "nobody"),
        ],
    )


def test_scouting_report(scouted):
    expected = [
        ("1", "As Host", "removed", "Belfry", 1, 2, 1.5),
        ("1", "As Host", "removed", "Cove", 2, 1, 4.0),
        ("1", "As Host", "removed", "Attic", 3, 0, None),
        ("1", "As Host", "picked", "Mill", 1, 1, 3.0),
        ("1", "As Host", "won", "Mill", 1, 2, 2 / 3),
        ("1", "As Host", "won", "all", 2, 1, 1 / 2),
        ("2", None, "removed", "Weir", 1, 1, 2.0),
        ("2", None, "won", "Docks", 1, 1, 1.0),
        ("2", None, "won", "all", 2, 1, 1 / 2),
    ]
    scouted(
        "scouting_report",
        "id name section map rank n value",
        expected,
        teams=["1", "2"],
        after=CUTOFF,
    )


def test_scouting_players_filters_to_maps_won_by_anchor_team(scouted):
    expected = [
        ("Mill", 1, "1", "As Host", 2, 15.0, 50**0.5, 10.0, 12.5, 15.0, 17.5, 20.0),
        ("Mill", 1, "2", None, 0, None, None, None, None, None, None, None),
        ("all", 2, "1", "As Host", 1, 9.0, None, 9.0, 9.0, 9.0, 9.0, 9.0),
    ]
    columns = "map map_rank tid team_name n mean std min q1 median q3 max"
    scouted(
        "scouting_players",
        columns,
        expected,
        "metric = 'k'",
        teams=["2", "1"],
        after=CUTOFF,
    )
    scouted(
        "scouting_players",
        columns,
        expected[1:2],
        "metric = 'k'",
        teams=["2"],
        after=CUTOFF,
        anchor="1",
    )


def test_matchup_map_reports(scouted):
    expected = [
        (1, "all", 2, 1, 0.5, 2, 1, 0.5),
        (1, "Mill", 3, 2, 2 / 3, 1, 0, 0.0),
        (1, "Docks", 1, 0, 0.0, 1, 1, 1.0),
        (2, "all", 1, 0, 0.0, 1, 0, 0.0),
    ]
    scouted(
        "matchup_map_reports",
        "request_id map a_played a_won a_rate b_played b_won b_rate",
        expected,
    )


def test_matchup_veto_reports(scouted):
    expected = [
        (1, "1", "removed", "Belfry", 2, 1.5, 1),
        (1, "1", "removed", "Cove", 1, 4.0, 2),
        (1, "1", "removed", "Attic", 0, None, 3),
        (1, "1", "picked", "Mill", 1, 3.0, 1),
        (1, "2", "removed", "Weir", 1, 2.0, 1),
        (2, "1", "removed", "Belfry", 1, 2.0, 1),
        (2, "1", "removed", "Cove", 1, 4.0, 2),
        (2, "1", "removed", "Attic", 0, None, 3),
    ]
    scouted(
        "matchup_veto_reports", "request_id id action map n mean_pos rank", expected
    )


def test_matchup_player_reports(scouted):
    expected = [
        (1, "1", "Mill", "11", 2, 15.0, 2.0),
        (1, "1", "Mill", "12", 1, 5.0, 5.0),
        (1, "1", "Docks", "11", 1, 7.0, 7.0),
        (1, "2", "Mill", "21", 1, None, None),
    ]
    scouted(
        "matchup_player_reports", "request_id id map pid maps mean_k mean_d", expected
    )


def test_common_opponents(given):
    matches = [
        detail("each other"),
        detail("a", id2="3"),
        detail("a", id2="3"),
        detail("b", id2="3", **TIED),
        detail("c", id1="3", **LOST),
        detail("only 1 meets 4 in time", id2="4"),
        detail("on the cutoff", id1="4", time=NEW_YEAR_EPOCH_SECONDS),
    ]
    assert_query = given(
        match_details=matches,
        matchups=[
            make_request(1, "1", "2"),
            make_request(2, "1", "1"),
            make_request(3, "1", "9"),
        ],
    )
    expected = [(1, 1, 2, 1, 1, 1), (2, 3, 4, 3, 4, 3), (3, 0, 0, 0, 0, 0)]
    assert_query(
        "common_opponents",
        "request_id opponents a_played a_won b_played b_won",
        expected,
    )


def test_head_to_head_orders_team_and_match_ids_lexicographically(given):
    matches = [
        detail("10", id1="9", id2="10", time=5),
        detail("9", id1="10", id2="9", time=5),
        detail("9", id1="10", id2="9", time=6, **LOST),
        detail("8", id1="9", id2="10", time=4, t2="won:2"),
        detail("7", time=1),
        detail("6", time=2, **TIED),
        detail("5", id2="1"),
    ]
    expected = [("10", "9", 3, 1, 1, 1, 4, 5, "10"), ("1", "2", 2, 1, 0, 1, 1, 2, None)]
    columns = (
        "team_a team_b played a_won b_won undecided first_time last_time last_winner"
    )
    given(match_details=matches)("head_to_head", columns, expected)


def test_team_form_windows_cover_ten_matches_and_exactly_ninety_days(given):
    matches = [
        detail("a", time=0),
        *(detail(f"b{index}", time=1, **LOST) for index in range(9)),
        detail("c", time=90 * SECONDS_PER_DAY),
        detail("d", time=90 * SECONDS_PER_DAY, **TIED),
        detail("e", time=90 * SECONDS_PER_DAY + 1),
    ]
    expected = [
        ("a", True, 0, 0, 0, 0, None),
        ("c", True, 10, 1, 10, 1, 90 * SECONDS_PER_DAY - 1),
        ("d", False, 10, 1, 10, 1, 0),
        ("e", True, 10, 1, 11, 1, 1),
    ]
    columns = "mid won last10_played last10_won days90_played days90_won rest_seconds"
    given(match_details=matches)(
        "team_form", columns, expected, "id = '1' AND mid NOT LIKE 'b%'"
    )


def test_team_streaks_end_on_draw_and_report_earliest_longest_streak(given):
    matches = [
        detail(str(time), time=time, **outcome)
        for time, outcome in enumerate([{}, {}, TIED, {}, {}, TIED, {}])
    ]
    expected = [("1", 7, 2, "0", "1", 1), ("2", 7, 0, None, None, 0)]
    given(match_details=matches)(
        "team_streaks", "id played longest from_mid to_mid ongoing", expected
    )


def test_lineup_contains_distinct_players_across_series_rows(given):
    matches = [
        detail("a", time=1, stats=[line("9"), line("10"), line("9"), line(None)]),
        detail("b", time=2, stats=[line("10")], **LOST),
        detail("b", time=3, stats=[line("9")]),
        detail("b", "Mill", stats=[line("stand-in")]),
        detail("c", time=4, stats=[line("9"), line("7", "another team")]),
    ]
    expected = [("1", "10,9", 2, 2, 1, 1, 2), ("1", "9", 1, 1, 1, 4, 4)]
    given(match_details=matches)(
        "lineup_records",
        "id lineup n_players played won first_time last_time",
        expected,
    )


def test_pick_outcomes(given):
    series = detail(
        veto="1. Alpha picked Mill\n2. Alpha picked Weir\n3. Bravo picked Weir\n4. Nobody picked Cove"
    )
    maps = [
        detail(map="Mill"),
        detail(map="Mill", **TIED),
        detail(map="Weir", **LOST),
        detail(map="Cove"),
    ]
    expected = [
        ("1", "Mill", "own", 2, 1, 0.5),
        ("2", "Mill", "opponent", 2, 0, 0.0),
        ("1", "Weir", "own", 1, 0, 0.0),
        ("2", "Weir", "own", 1, 1, 1.0),
        ("1", "Cove", "none", 1, 1, 1.0),
        ("2", "Cove", "none", 1, 0, 0.0),
    ]
    given(match_details=[series, series, *maps])(
        "pick_outcomes", "id map picked_by played won rate", expected
    )


def test_tournament_standings_share_rank_on_ties_and_skip_next_rank(given):
    matches = [
        detail("a", id2="3"),
        detail("b", id1="3", **LOST),
        detail("c", **TIED),
        detail("d", eventid="99"),
    ]
    assert_query = given(
        match_details=matches,
        tournaments=[tournament(row_no=5, name="Renamed"), tournament(row_no=4)],
    )
    expected = [
        ("10", "1", "Renamed", 2, 1, 0, 1),
        ("10", "2", "Renamed", 2, 1, 0, 1),
        ("10", "3", "Renamed", 2, 0, 2, 3),
        ("99", "1", None, 1, 1, 0, 1),
        ("99", "2", None, 1, 0, 1, 2),
    ]
    assert_query(
        "tournament_standings", "eventid id event_name played won lost rank", expected
    )


def test_prize_totals_exclude_non_cash_prizes(given):
    tournaments = [
        tournament("10", row_no=0, prize=999),
        tournament("10", row_no=1, prize=100),
        tournament("11", row_no=2, prize=0, flag="Orvia"),
        tournament("12", row_no=3, prize=-1, timestamp=NEW_YEAR_EPOCH_SECONDS - 1),
    ]
    results = [
        result("a"),
        result("a"),
        result("b"),
        result("a", eventid="12"),
        result("c", eventid=None),
    ]
    expected = [
        (3, 2017, "Intl. LAN", "Myrkelia", 1, 1, 100, 2),
        (3, 2017, "Intl. LAN", "Orvia", 1, 1, 0, 0),
        (3, 2016, "Intl. LAN", "Myrkelia", 1, 0, 0, 1),
        (2, 2017, "Intl. LAN", None, 2, 2, 100, 2),
        (2, 2016, "Intl. LAN", None, 1, 0, 0, 1),
        (1, 2017, None, None, 2, 2, 100, 2),
        (1, 2016, None, None, 1, 0, 0, 1),
        (0, None, None, None, 3, 2, 100, 3),
    ]
    columns = "level year type flag n_tournaments n_cash prize_total n_matches"
    given(tournaments=tournaments, match_results=results)(
        "prize_totals", columns, expected
    )


def test_select_results(given):
    results = [
        result("a", row_no=0, timestamp=NEW_YEAR_EPOCH_SECONDS - 1, eventid=None),
        result("a", row_no=1, timestamp=NEW_YEAR_EPOCH_SECONDS, eventid="11"),
        result(
            "b",
            row_no=2,
            timestamp=NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY - 1,
            eventid="12",
            id2="3",
        ),
        result("c", row_no=3, timestamp=NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY),
    ]
    matches = [
        detail("a", demoid="1"),
        detail("a", "Mill"),
        detail("a", "Mill"),
        detail("b", "Mill", stats=[line()]),
    ]
    searches = {
        "day": ResultSearch(date_from=CUTOFF, date_to=CUTOFF),
        "across rows": ResultSearch(online=False, map="Mill", with_demo=True),
        "online": ResultSearch(online=True),
        "player": ResultSearch(team="3", player="11", with_stats=True),
        "none": ResultSearch(tournament="10", with_stats=True),
    }
    expected = [
        ("day", 1),
        ("day", 2),
        ("across rows", 0),
        ("online", 1),
        ("player", 2),
    ]
    assert_query = given(
        match_results=results, match_details=matches, tournaments=EVENTS
    )
    assert_query("select_results", "search row_no", expected, searches=searches)


def test_select_tournaments(given):
    tournaments = [
        tournament(str(10 + row_no), row_no=row_no, prize=prize)
        for row_no, prize in enumerate([-1, 0, 100, 101])
    ]
    matches = [
        detail(),
        detail(map="Mill", id2="3", stats=[line()]),
        detail(eventid="11"),
    ]
    searches = {
        "small": TournamentSearch(prize_max=100),
        "large": TournamentSearch(
            prize_min=101, types=["Intl. LAN"], date_from=CUTOFF, date_to=CUTOFF
        ),
        "across rows": TournamentSearch(team="2", player="11"),
        "none": TournamentSearch(types=["intl. lan"]),
    }
    expected = [("small", 1), ("small", 2), ("large", 3), ("across rows", 0)]
    given(tournaments=tournaments, match_details=matches)(
        "select_tournaments", "search row_no", expected, searches=searches
    )


def test_audit_match_details(given):
    valid_stats = [line(f"{team}{slot}", team) for team in "12" for slot in range(5)]
    round_scores = {"t1": "won:19;ct:8;t:7;ot:4", "t2": "lost:15;t:7;ct:8"}
    invalid_stats = [
        line("10", kd="-"),
        line("11", plus_minus="+8"),
        line("12", kd="22-15"),
        *valid_stats[3:9],
    ]
    matches = [
        detail("clean", stats=valid_stats),
        detail("clean", "Mill", stats=valid_stats, **round_scores),
        detail("faulty", stats=valid_stats),
        detail(
            "faulty",
            "Mill",
            stats=invalid_stats,
            **round_scores | {"t2": "lost:16;t:7;ct:8"},
        ),
        *[detail("bare")] * 3,
    ]
    issues = ["squad_size", "unreadable_kd", "plus_minus", "round_sum", "kill_totals"]
    expected = [
        ("bare", "repeated_series", 2),
        ("bare", "no_scoreboard", 3),
        *(("faulty", issue, 1) for issue in issues),
    ]
    given(match_details=matches)("audit_match_details", "mid issue n", expected)


def test_reconcile_results_details(given):
    results = [
        result("corrected", row_no=1),
        result("corrected", row_no=0, score="0 - 2"),
        result("listed only"),
        result("swapped", id1="2", id2="1", score="1 - 2"),
        result("moved", timestamp=0, eventid="11"),
        result("unscored", score="-", eventid=None),
    ]
    matches = [
        *map(detail, ["corrected", "swapped", "moved"]),
        detail("unscored", t1="", t2=""),
    ]
    expected = [
        ("listed only", "no_details"),
        ("swapped", "teams"),
        ("swapped", "score"),
        ("moved", "time"),
        ("moved", "tournament"),
        ("stray", "no_result"),
        ("stray", "unknown_tournament"),
    ]
    assert_query = given(
        match_results=results,
        match_details=[*matches, detail("stray", eventid="99")],
        tournaments=EVENTS,
    )
    assert_query("reconcile_results_details", "mid issue", expected)


def test_analyze_team_counts_self_match_twice(scouted):
    expected = [("1", "Docks", 1, 7.0, 7.0), ("1", "Mill", 5, 12.0, 10.0)]
    scouted(
        "analyze_team", "id map n mean median", expected, "metric = 'k'", teams=["1"]
    )


def test_team_successions_link_ids_by_roster_unless_predecessor_is_still_active(given):
    lineups = [
        (1, "9", list("abcde")),
        (2, "9.svg", ["a", "a", "b", None]),
        (2, "9", None),
        (2, "8", list("abcde")),
        (3, "7", list("abcxy")),
        (4, "plays on", list("fghij")),
        (5, "takes its squad", list("fghij")),
        (6, "plays on", []),
        (7, "too few", list("de")),
    ]
    assert_query = given(
        early_lineups=[
            {"time": time, "tid": tid, "pids": pids} for time, tid, pids in lineups * 2
        ],
        match_details=[detail(time=8, stats=[line(pid) for pid in "bcxyz"])],
    )
    expected = [
        ("9", 1, 2, None, None, "9", 1),
        ("8", 2, 2, "9", 5, "9", 2),
        ("7", 3, 3, "8", 3, "9", 3),
        ("1", 8, 8, "7", 4, "9", 4),
        ("2", 8, 8, None, None, "2", 1),
        ("plays on", 4, 6, None, None, "plays on", 1),
        ("takes its squad", 5, 5, None, None, "takes its squad", 1),
        ("too few", 7, 7, None, None, "too few", 1),
    ]
    assert_query(
        "team_successions",
        "id first_time last_time predecessor shared club_id generation",
        expected,
    )


def test_team_search_uses_one_name_and_history_retains_all_names(given):
    assert_query = given(
        match_results=[
            result(
                "a",
                row_no=1,
                id1="1",
                name1="ØRVEXA",
                id2="2",
                name2="Red Fox",
                timestamp=NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
            ),
            result(
                "b",
                row_no=2,
                id1="2",
                name1="Foxes",
                id2="3",
                name2="Quill",
                timestamp=NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
            ),
            result(
                "c",
                row_no=3,
                id1="1",
                name1="Quill",
                id2="4",
                name2="Orvexa",
                timestamp=NEW_YEAR_EPOCH_SECONDS,
            ),
            result(
                "c",
                row_no=4,
                id1="1",
                name1="Quill",
                id2="4",
                name2="Orvexa",
                timestamp=NEW_YEAR_EPOCH_SECONDS,
            ),
        ]
    )
    first_day = datetime(2017, 1, 1)
    second_day = datetime(2017, 1, 2)
    expected_teams = [
        ("1", "ØRVEXA", first_day, second_day),
        ("3", "Quill", second_day, second_day),
    ]
    assert_query("search_teams", "id name first_seen last_seen", expected_teams)
    assert_query(
        "team_name_history",
        "id name n_matches last_seen is_latest n_teams",
        [
            ("1", "ØRVEXA", 1, second_day, True, 1),
            ("1", "Quill", 1, first_day, False, 2),
            ("2", "Foxes", 1, second_day, True, 1),
            ("2", "Red Fox", 1, second_day, False, 1),
            ("3", "Quill", 1, second_day, True, 2),
            ("4", "Orvexa", 1, first_day, True, 1),
        ],
    )


def test_crawl_plan_and_request_urls(given):
    assert_query = given(
        match_results=[
            result("7", timestamp=NEW_YEAR_EPOCH_SECONDS - 1),
            *(result("07", row_no=n, timestamp=0) for n in (1, 2)),
        ],
        match_details=[
            *[detail("7", demoid="a b")] * 2,
            detail("7", "Mill", demoid="9"),
            detail("8"),
        ],
    )
    base_url = "https://arena.example"
    tomorrow = date(2020, 2, 29)
    assert_query(
        "plan_next_crawl",
        "kind newest date_to url",
        [
            (
                "results",
                NEW_YEAR_EPOCH_SECONDS - 1,
                tomorrow,
                f"{base_url}/results?&startDate=2016-12-31&endDate=2020-02-29",
            ),
            (
                "tournaments",
                None,
                tomorrow,
                f"{base_url}/events/archive?&endDate=2020-02-29",
            ),
        ],
        today=date(2020, 2, 28),
    )
    assert_query(
        "match_requests", "matchid url", [("07", f"{base_url}/matches/07/aaaa")]
    )
    assert_query(
        "demo_requests",
        "mid demoid url",
        [("7", "a b", f"{base_url}/download/demo/a b")],
    )


def test_team_perspective_normalizes_team_to_side_one(given):
    sides = {"a": ("1", "2"), "b": ("2", "1"), "c": ("1", "1"), "d": ("01", "2")}
    assert_query = given(
        match_details=[
            detail(mid, id1=id1, id2=id2) for mid, (id1, id2) in sides.items()
        ]
    )
    original = ("Alpha", "won:2", "lost:1")
    swapped = ("Bravo", "lost:1", "won:2")
    expected = [
        ("a", "1", "2", *original),
        ("b", "1", "2", *swapped),
        ("c", "1", "1", *original),
        ("c", "1", "1", *swapped),
    ]
    assert_query("team_perspective", "mid id1 id2 name1 t1 t2", expected, team="1")


def test_veto_stats_and_monthly_map_pool_trends(given):
    february = NEW_YEAR_EPOCH_SECONDS + 31 * SECONDS_PER_DAY
    april = NEW_YEAR_EPOCH_SECONDS + 90 * SECONDS_PER_DAY
    assert_query = given(
        match_details=[
            detail(
                veto="1. Alpha removed Weir\n4. Alpha removed Weir\nx alpha picked Mill\n3. Red Fox picked Weir"
            ),
            detail(map="Mill", veto="9. Alpha removed Weir"),
            *(
                detail(map=name, time=february)
                for name in ("Mill", "Weir", "Weir", "Weir")
            ),
            detail(map="Mill", time=april),
        ]
    )
    expected_vetoes = [
        ("Alpha", "Weir", "removed", 2, 2.5),
        ("alpha", "Mill", "picked", 0, None),
    ]
    assert_query("veto_stats", "team map action pos_count pos_mean", expected_vetoes)
    assert_query(
        "map_pool_trends",
        "month map played picked removed share prev_share",
        [
            (date(2017, 1, 1), "Mill", 1, 1, 0, 1.0, None),
            (date(2017, 1, 1), "Weir", 0, 0, 2, 0.0, None),
            (date(2017, 2, 1), "Mill", 1, 0, 0, 0.25, 1.0),
            (date(2017, 2, 1), "Weir", 3, 0, 0, 0.75, 0.0),
            (date(2017, 4, 1), "Mill", 1, 0, 0, 1.0, None),
        ],
    )


def test_map_side_balance_and_team_role_strengths(given):
    scores = [
        ("won:16;ct:10;t:6", "lost:9;t:5;ct:4"),
        ("lost:17;ct:8;t:7;ot:2", "won:19;t:7;ct:8;ot:4"),
        ("won:1;ct:1", "lost:0"),
    ]
    assert_query = given(
        match_details=[
            detail(),
            *(detail(map="Mill", t1=score1, t2=score2) for score1, score2 in scores),
        ]
    )
    assert_query(
        "map_side_balance",
        "map quarter played overtimes ct_rounds t_rounds ct_share ct_starts ct_start_wins",
        [("Mill", date(2017, 1, 1), 3, 1, 30, 25, 30 / 55, 3, 2)],
    )
    assert_query(
        "team_role_strengths",
        "id map played ct_share t_share overtimes overtime_wins",
        [
            ("1", "Mill", 3, 18 / 30, 13 / 25, 1, 0),
            ("2", "Mill", 3, 12 / 25, 12 / 30, 1, 1),
        ],
    )


def test_player_form_online_split_and_scoreboard_coverage(given):
    def make_map_detail(day: int, eventid: str, *stat_lines: dict) -> dict:
        return detail(
            map="Mill",
            time=NEW_YEAR_EPOCH_SECONDS + day * SECONDS_PER_DAY,
            eventid=eventid,
            stats=list(stat_lines),
        )

    assert_query = given(
        match_details=[
            make_map_detail(
                0, "11", line(rating="1", adr="80"), line(rating="2", adr="-")
            ),
            make_map_detail(
                89,
                "12",
                line(rating="3", adr="60"),
                line(rating="-", other=[{"name": "hs", "value": "4"}]),
            ),
            make_map_detail(90, "unknown", line(rating="5", adr="31.5")),
        ],
        tournaments=[*EVENTS, tournament("11", type="Online", row_no=3)],
    )
    expected_form = [
        (date(2017, 1, 1), 2, 1.5, 2, 1.5),
        (date(2017, 3, 31), 1, 3.0, 3, 2.0),
        (date(2017, 4, 1), 1, 5.0, 2, 4.0),
    ]
    assert_query("player_form", "day maps day_rating maps_90 rating_90", expected_form)
    assert_query(
        "player_online_split",
        "pid online_maps offline_maps online_rating offline_rating online_adr offline_adr",
        [("11", 2, 3, 1.5, 4.0, 80.0, 60.0)],
    )
    expected_coverage = [
        (date(2017, 1, 1), "adr", 1, 0.5),
        (date(2017, 3, 1), "rating", 1, 0.5),
        (date(2017, 3, 1), "hs", 1, 0.5),
    ]
    assert_query(
        "scoreboard_coverage",
        "month cell n share",
        expected_coverage,
        where="share < 1",
    )


def test_player_stints_and_directory_handle_temporary_team_change(given):
    appearances = [
        ("a", 10, "1", "Sam\nace"),
        ("a", 10, "1", "Sam\nace"),
        ("10", 20, "1", "Sam\nzed"),
    ]
    appearances += [("9", 20, "2", "Sam\nbee"), ("b", 30, "1", "Sam Lee")]
    series = [
        detail(mid, time=time, stats=[line(tid=tid, players=name)])
        for mid, time, tid, name in appearances
    ]
    assert_query = given(
        match_details=[*series, detail(map="Mill", time=40, stats=[line(tid="3")])]
    )
    assert_query(
        "player_stints",
        "stint tid first_time last_time appearances prev_tid",
        [(1, "1", 10, 20, 2, None), (2, "2", 20, 20, 1, "1"), (3, "1", 30, 30, 1, "2")],
    )
    first_and_last_seen = [datetime(1970, 1, 1, second=second) for second in (10, 30)]
    assert_query(
        "player_directory",
        "pid name nick tid first_seen last_seen",
        [("11", "Sam Lee", "zed", "1", *first_and_last_seen)],
    )


def test_top_five_players_require_three_maps_and_detect_ties_exactly(given):
    ratings_by_player = {
        "9": "0.1 0.2 0.3",
        "10": "0.3 0.2 0.1",
        "1": "9 9 -",
        "2": "1 1 1 5",
        "3": "0 0 0",
        "4": "1 1 1",
    }
    stat_lines = [
        line(pid, rating=rating, kd="2-x")
        for pid, ratings in ratings_by_player.items()
        for rating in ratings.split()
    ]
    assert_query = given(
        match_details=[
            detail(map="Mill", stats=stat_lines + [line("30", rating="0")] * 3),
            detail(stats=stat_lines),
        ]
    )
    expected = [
        (1, "2", 4, 2.0, 8),
        (2, "4", 3, 1.0, 6),
        (3, "10", 3, 0.2, 6),
        (4, "9", 3, 0.2, 6),
        (5, "3", 3, 0.0, 6),
    ]
    assert_query(
        "tournament_top_players",
        "rank pid maps mean_rating kills deaths",
        [(*row, 0) for row in expected],
    )
