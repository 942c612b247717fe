"""Explicit schemas for the crawl inputs and the three stored tables.

Ids from the source site are always strings, and its timestamps are epoch seconds.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()

# The ``map`` value that marks a match-level summary row.
SERIES = "all"

# Scoreboard cells with a dedicated struct field: field name -> cell name on the source site.
NAMED_CELLS = {
    "players": "players",
    "kd": "kd",
    "plus_minus": "plus-minus",
    "adr": "adr",
    "kast": "kast",
    "rating": "rating",
}


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


NAME_VALUE_PAIRS = ArrayType(struct_of(name=TEXT, value=TEXT))

SCOREBOARD_LINE = struct_of(
    sid=TEXT,
    tid=TEXT,
    pid=TEXT,
    **dict.fromkeys(NAMED_CELLS, TEXT),
    other=NAME_VALUE_PAIRS
)

SCHEMAS = {
    "match_results": struct_of(
        row_no=LONG,
        matchid=TEXT,
        timestamp=LONG,
        id1=TEXT,
        name1=TEXT,
        id2=TEXT,
        name2=TEXT,
        score=TEXT,
        eventid=TEXT,
        eventname=TEXT,
        extra=TEXT,
    ),
    "tournaments": struct_of(
        row_no=LONG,
        id=TEXT,
        name=TEXT,
        teams=TEXT,
        prize=LONG,
        type=TEXT,
        flag=TEXT,
        loc=TEXT,
        timestamp=LONG,
    ),
    "match_details": struct_of(
        mid=TEXT,
        map=TEXT,
        id1=TEXT,
        name1=TEXT,
        id2=TEXT,
        name2=TEXT,
        t1=TEXT,
        t2=TEXT,
        time=LONG,
        eventid=TEXT,
        demoid=TEXT,
        mapinfo=TEXT,
        veto=TEXT,
        advstats=BooleanType(),
        sid=TEXT,
        stats=ArrayType(SCOREBOARD_LINE),
    ),
    "early_lineups": struct_of(
        row_no=LONG, mid=TEXT, time=LONG, tid=TEXT, name=TEXT, pids=ArrayType(TEXT)
    ),
    "blocked_ids": struct_of(id=TEXT, kind=TEXT),
    "matchups": struct_of(
        request_id=LONG, team_a=TEXT, team_b=TEXT, after_date=DateType()
    ),
    "listings": struct_of(
        listing_id=LONG,
        kind=TEXT,
        batch=LONG,
        date_from=DateType(),
        date_to=DateType(),
        params=NAME_VALUE_PAIRS,
    ),
    "listing_pages": struct_of(
        fetch_id=LONG,
        kind=TEXT,
        batch=LONG,
        listing_id=LONG,
        page_offset=IntegerType(),
        fetched_at=TimestampType(),
        html=TEXT,
    ),
    "match_pages": struct_of(
        fetch_id=LONG, mid=TEXT, batch=LONG, fetched_at=TimestampType(), html=TEXT
    ),
}

DETAIL_COLUMNS = SCHEMAS["match_details"].fieldNames()
