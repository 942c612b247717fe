"""Parse numbers and ids from the site's text. Malformed input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_WHOLE_NUMBER = r"[+-]?(?:[0-9]+(?:\.0*)?|\.0+)"
_DIGITS = r"[+-]?[0-9]+"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only text that matches ``pattern``; a plain cast would also accept ``NaN``, ``1e3`` and ``1d``."""
    padded_pattern = rf"\A\p{{IsWhite_Space}}*{pattern}\p{{IsWhite_Space}}*\z"
    # The cast already ignores ASCII whitespace. Trimming other whitespace is slow, so it is only a fallback.
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(
        text.rlike(padded_pattern),
        F.coalesce(text.try_cast(data_type), stripped.try_cast(data_type)),
    )


def number(text: Column) -> Column:
    """Parse a double: an optional sign and digits with at most one decimal point, e.g. ``+7``, ``1.`` or ``88.5``."""
    return _cast_if_matches(text, _NUMBER, "double")


def integer(text: Column) -> Column:
    """Parse a whole number as a 32-bit integer. For example, the veto position ``1.`` parses as 1."""
    return _cast_if_matches(text, _WHOLE_NUMBER, "double").try_cast("int")


def long_integer(text: Column) -> Column:
    """Parse a 64-bit integer: an optional sign and digits, with no decimal point."""
    return _cast_if_matches(text, _DIGITS, "bigint")


def piece(text: Column, separator: str, index: int) -> Column:
    """Split the text on a separator character and return the part at ``index``, or null if out of range.

    The index is zero-based, and negative values count from the end.
    This avoids ``split``, which is several times slower and would run on most scoreboard cells.
    """
    direction, n_skipped = (1, index) if index >= 0 else (-1, -index - 1)
    truncated = F.substring_index(text, separator, direction * (n_skipped + 1))
    if not n_skipped:
        return truncated
    return F.when(
        text.like(f"%{separator}" * n_skipped + "%"),
        F.substring_index(truncated, separator, -direction),
    )


def segment(url: Column, index: int) -> Column:
    """Return the URL segment at a zero-based index. Negative indices count from the end."""
    return piece(url, "/", index)


def drop_last_chars(text: Column, n_chars: int) -> Column:
    """Remove the last ``n_chars`` characters, returning an empty string if none remain."""
    return F.left(text, F.length(text) - n_chars)
