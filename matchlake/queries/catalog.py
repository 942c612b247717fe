"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchlake.queries import (
    crawl,
    maintenance,
    maps,
    matches,
    models,
    pages,
    players,
    scouting,
    teams,
    tournaments,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        pages,
        crawl,
        maintenance,
        scouting,
        matches,
        teams,
        players,
        maps,
        tournaments,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
