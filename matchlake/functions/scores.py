"""Packed scores: ``label:value`` tokens joined by ``;``, such as ``lost:17;t:8;ct:7;ot:2``.

The first token is a side's outcome and total. The others are what it scored in each role, in the
order in which it played them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.text import integer, piece

OVERTIME = "ot"


def _label(token: Column) -> Column:
    return F.substring_index(token, ":", 1)


def _value(token: Column) -> Column:
    return integer(piece(token, ":", 1))


def parse_result(packed: Column) -> Column:
    """Return the result, such as ``won``, ``lost`` or ``tie``, or null for an empty string."""
    return F.when(packed != "", _label(F.substring_index(packed, ";", 1)))


def parse_score(packed: Column) -> Column:
    """Return the team's total score."""
    return _value(F.substring_index(packed, ";", 1))


def parse_starting_role(packed: Column) -> Column:
    """Return the starting role: ``ct``, ``t``, ``?`` for any other label, or null if there is no second token."""
    label = _label(piece(packed, ";", 1))
    return F.when(label.isin("ct", "t"), label).when(packed.contains(";"), "?")


def parse_role_score(packed: Column, role: str) -> Column:
    """Return the team's score for ``ct``, ``t`` or ``ot``. If a label is repeated, its last token is used."""
    return integer(F.regexp_extract(packed, rf"(?s)\A.*;{role}(?::([^:;]*)|;|\z)", 1))


def decode_scores(packed: Column) -> list[Column]:
    """Decode a packed score into the columns ``result, score, start, ct, t, ot``."""
    return [
        parse_result(packed).alias("result"),
        parse_score(packed).alias("score"),
        parse_starting_role(packed).alias("start"),
        *(parse_role_score(packed, role).alias(role) for role in ("ct", "t", OVERTIME)),
    ]
