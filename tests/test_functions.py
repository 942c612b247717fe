"""Tests for the column expressions that parse scraped text. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from matchlake.functions.dates import (
    last_date_before,
    midnight_epoch_seconds,
    millis_to_seconds,
    utc_date,
    utc_month,
)
from matchlake.functions.scores import decode_scores
from matchlake.functions.text import (
    integer,
    long_integer,
    number,
    segment,
    drop_last_chars,
)
from matchlake.sources.scratch import create_small_table


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts expression results for each input. Runs with ANSI mode on and off."""

    def assert_cases(build_expressions, cases, input_type="string"):
        input_df = create_small_table(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert {
            row[0]: row[1:]
            for row in input_df.select(
                "value", *build_expressions(F.col("value"))
            ).collect()
        } == cases

    configure({"spark.sql.ansi.enabled": request.param})
    return assert_cases


def test_parses_numeric_strings(check):
    invalid_values = [
        None,
        "",
        "-",
        ".",
        "+",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "0x10",
        "1.2.3",
        "1 2",
        "--1",
        "٣",
        "\x017",
    ]
    cases = {
        "+7": (7.0, 7, 7),
        "-09": (-9.0, -9, -9),
        "1.": (1.0, 1, None),
        "2.00": (2.0, 2, None),
        ".5": (0.5, None, None),
        "\xa0 88.5\n": (88.5, None, None),
        "1.00000000000000000001": (1.0, None, None),
        "-2147483648": (-(2.0**31), -(2**31), -(2**31)),
        "2147483648": (2.0**31, None, 2**31),
        "9223372036854775808": (2.0**63, None, None),
    }
    check(
        lambda text: [number(text), integer(text), long_integer(text)],
        cases | dict.fromkeys(invalid_values, (None,) * 3),
    )


def test_extracts_url_segments(check):
    cases = {
        "/matches/100/recap": ("100", "100", "r"),
        "https://img.example/10.png": ("img.example", "img.example", "10"),
        "a/": (None, "a", ""),
        "bare": (None, None, ""),
        None: (None, None, None),
    }
    check(
        lambda url: [
            segment(url, 2),
            segment(url, -2),
            drop_last_chars(segment(url, -1), 4),
        ],
        cases,
    )


def test_decodes_scores(check):
    cases = {
        "won:2": ("won", 2, None, None, None, None),
        "lost:17;t:8;ct:7;ot:2": ("lost", 17, "t", 7, 8, 2),
        "won:22;ct:7;t:8;ot:3;ot:4": ("won", 22, "ct", 7, 8, 4),
        "won:16;x:9;t:7": ("won", 16, "?", None, 7, None),
        "won:16;ct:9;ct": ("won", 16, "ct", None, None, None),
        "t:4:5;": ("t", 4, "?", None, None, None),
        "lost:-": ("lost", None, None, None, None, None),
        ":3": ("", 3, None, None, None, None),
        "": (None,) * 6,
    }
    check(decode_scores, cases)


def test_date_functions_use_utc(check):
    midnight = midnight_epoch_seconds(date(2017, 3, 1))
    february = date(2017, 2, 28)
    march = date(2017, 3, 1)
    cases = {
        midnight - 1: (february, date(2017, 2, 1), february),
        midnight: (march, march, february),
        midnight + 1: (march, march, march),
        -1: (date(1969, 12, 31), date(1969, 12, 1), date(1969, 12, 31)),
    }
    check(
        lambda seconds: [
            utc_date(seconds),
            utc_month(seconds),
            last_date_before(seconds),
        ],
        cases,
        "long",
    )


def test_millis_to_seconds_uses_floor_division(check):
    cases = {
        1999: (1,),
        0: (0,),
        -1: (-1,),
        -1000: (-1,),
        2**63 - 1: ((2**63 - 1) // 1000,),
        -(2**63): (-(2**63) // 1000,),
    }
    check(lambda millis: [millis_to_seconds(millis)], cases, "long")
