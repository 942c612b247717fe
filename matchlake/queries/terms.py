"""Shared DuckDB SQL expressions and subqueries for match sides, scoreboard lines, veto steps and match outcomes."""

_WHITESPACE_PATTERN = r"[\s\x0b\x85\pZ]*"


def number(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)){_WHITESPACE_PATTERN}$', 1) AS DOUBLE)"


def to_integer(expr: str) -> str:
    return (
        f"CASE WHEN {number(expr)} % 1 = 0 THEN try_cast({number(expr)} AS INTEGER) END"
    )


def to_timestamp(epoch_seconds: str) -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


def month(epoch_seconds: str) -> str:
    return f"date_trunc('month', {to_timestamp(epoch_seconds)})::DATE"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def latest_rows(table: str, key: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no DESC) = 1)"


def unpivot_metrics(lines_sql: str) -> str:
    """Build a subquery that unpivots each scoreboard line into five rows with ``metric`` and ``value`` columns."""
    return f"""(
        SELECT *, unnest(['adr', 'k', 'd', 'kast', 'rating']) AS metric, unnest([adr, k, d, kast, rating]) AS value
        FROM {lines_sql})"""


def _score_for_role(role: str) -> str:
    return to_integer(
        f"list_filter(tokens[2:], lambda token: token[1] = '{role}')[-1][2]"
    )


IS_ONLINE = (
    "coalesce(eventid IN (SELECT id FROM tournaments WHERE type = 'Online'), false)"
)
IS_SHORTLISTED = f"time > epoch(DATE '2017-01-01') AND NOT {IS_ONLINE}"

STATISTICS = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max"""


def decode_score(encoded_score: str) -> str:
    """Build an expression that parses an encoded score string into a struct."""
    return f"""list_transform(
        [list_transform(string_split(nullif({encoded_score}, ''), ';'), lambda token: string_split(token, ':'))],
        lambda tokens: struct_pack(
            result := tokens[1][1],
            score := {to_integer("tokens[1][2]")},
            start := CASE WHEN tokens[2][1] IN ('ct', 't') THEN tokens[2][1] WHEN len(tokens) > 1 THEN '?' END,
            ct := {_score_for_role("ct")}, t := {_score_for_role("t")}, ot := {_score_for_role("ot")}))[1]"""


SIDES = f"""(
    SELECT mid, map, time, eventid, stats, id, unnest({decode_score("packed")})
    FROM (SELECT *, unnest([id1, id2]) AS id, unnest([t1, t2]) AS packed FROM match_details))"""

LINES = f"""(
    SELECT * EXCLUDE (line, sid, stats), sid AS row_sid, line.sid, line.tid, line.pid, line.other,
        string_split(line.players, chr(10))[1] AS name, string_split(line.players, chr(10))[2] AS nick,
        {to_integer("string_split(line.kd, '-')[1]")} AS k, {to_integer("string_split(line.kd, '-')[2]")} AS d,
        {to_integer("line.plus_minus")} AS plus_minus, {number("line.adr")} AS adr,
        {number("replace(line.kast, '%', '')")} AS kast, {number("line.rating")} AS rating
    FROM (SELECT *, unnest(stats) AS line FROM match_details))"""

STEPS = f"""(
    SELECT mid, time, eventid, {to_integer("words[1]")} AS pos, words[2] AS team, words[3] AS action, words[4] AS map,
        CASE words[2] WHEN name1 THEN id1 WHEN name2 THEN id2 END AS id
    FROM (
        SELECT *, string_split(unnest(string_split(veto, chr(10))), ' ') AS words
        FROM match_details WHERE map = 'all')
    WHERE len(words) = 4)"""

MEETINGS = """(
    SELECT mid, time, eventid, id1, id2,
        CASE WHEN won1 AND NOT won2 THEN id1 WHEN won2 AND NOT won1 THEN id2 END AS winner
    FROM (
        SELECT *, regexp_matches(t1, '^won([:;]|$)') AS won1, regexp_matches(t2, '^won([:;]|$)') AS won2
        FROM match_details WHERE map = 'all'
        QUALIFY row_number() OVER (PARTITION BY mid ORDER BY time, eventid, id1, id2, t1, t2) = 1)
    WHERE id1 <> id2)"""

TEAM_MEETINGS = f"""(
    SELECT *, winner IS NOT DISTINCT FROM id AS won, winner IS NOT DISTINCT FROM opponent AS lost
    FROM (
        SELECT mid, time, eventid, winner, unnest([id1, id2]) AS id, unnest([id2, id1]) AS opponent
        FROM {MEETINGS}))"""

APPEARANCES = """(
    SELECT row_no, matchid, timestamp, unnest([1, 2]) AS side, unnest([id1, id2]) AS id, unnest([name1, name2]) AS name
    FROM match_results)"""

FIRST_AND_LAST_SEEN = f"{to_timestamp('min(timestamp)')} AS first_seen, {to_timestamp('max(timestamp)')} AS last_seen"

TEAM_NAMES = f"(SELECT id, first(name ORDER BY side, row_no) AS name, {FIRST_AND_LAST_SEEN} FROM {APPEARANCES} GROUP BY id)"
