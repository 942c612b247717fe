"""Listing definitions and URL patterns for the crawled site."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import SCHEMAS

# Path templates relative to the base URL. The site requires the last segment of a match URL but ignores its value.
MATCH_PATH = "/matches/%s/aaaa"
DEMO_PATH = "/download/demo/%s"


@dataclass(frozen=True)
class ListingKind:
    """A paginated listing on the site and the target table for its entries."""

    name: str
    table: str
    key: str
    page_size: int
    path: str

    @property
    def fields(self) -> list[str]:
        """The fields of a listing entry: all target table columns except ``row_no``."""
        return [name for name in SCHEMAS[self.table].fieldNames() if name != "row_no"]


RESULTS = ListingKind(
    "results", table="match_results", key="matchid", page_size=100, path="/results?"
)
TOURNAMENTS = ListingKind(
    "tournaments", table="tournaments", key="id", page_size=50, path="/events/archive?"
)
LISTING_KINDS = (RESULTS, TOURNAMENTS)

# Target table for parsed match pages.
DETAILS = "match_details"
STORED_TABLES = (RESULTS.table, TOURNAMENTS.table, DETAILS)


def lookup_by_kind(
    get_value: Callable[[ListingKind], Column | str | int],
    kinds: tuple[ListingKind, ...] = LISTING_KINDS,
) -> Column:
    """Map the ``kind`` column to ``get_value`` of the matching listing kind, or null if none matches."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, get_value(kind)) for kind in kinds)
    )
