"""Queries that build, update and audit the stored tables. Those that modify a table work on a copy in ``out_dir``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.analysis import audits
from matchlake.functions.dates import utc_month
from matchlake.plans import accounting, backfill, bootstrap, history, publish, refresh
from matchlake.plans.crawl import missing_matches
from matchlake.plans.inventory import monthly_inventory
from matchlake.plans.updates import compact_rows
from matchlake.queries.inputs import (
    output_folder,
    output_store,
    table,
    tables,
    create_working_copy,
)
from matchlake.queries.terms import (
    LINES,
    SIDES,
    STEPS,
    count_if,
    decode_score,
    to_integer,
    latest_rows,
    month,
)
from matchlake.sources.store import Store
from matchlake.sources.tables import write_table
from matchlake.website import DETAILS, RESULTS, STORED_TABLES, TOURNAMENTS, ListingKind


def _refresh_list(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: ListingKind
) -> DataFrame:
    store = create_working_copy(spark, data_dir, out_dir, kind.table)
    refresh.refresh_list(
        store, kind, *tables(spark, data_dir, "listing_pages", "blocked_ids")
    )
    return store.read(kind.table).drop("row_no")


def refresh_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched listings into the results table batch by batch, and return the table."""
    return _refresh_list(spark, data_dir, out_dir, RESULTS)


def refresh_tournaments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched listings into the tournaments table batch by batch, and return the table."""
    return _refresh_list(spark, data_dir, out_dir, TOURNAMENTS)


def refresh_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append listed matches missing from the match table using their fetched pages, and return the table."""
    store = create_working_copy(spark, data_dir, out_dir, RESULTS.table, DETAILS)
    backfill.refresh_matches(store, table(spark, data_dir, "match_pages"))
    return store.read(DETAILS)


def resume_match_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill half of the missing matches, stop, resume in a second run, and return each match's status."""
    results, matches, pages = tables(
        spark, data_dir, RESULTS.table, DETAILS, "match_pages"
    )
    missing = missing_matches(results, matches)
    initial_store = create_working_copy(
        spark, data_dir, out_dir, RESULTS.table, DETAILS
    )
    next(
        backfill.backfill_matches(
            initial_store, pages, portion_matches=math.ceil(missing.count() / 2)
        ),
        None,
    )

    resumed_store = Store(spark, initial_store.root)
    list(backfill.backfill_matches(resumed_store, pages))
    return backfill.backfill_status(missing, resumed_store.read(DETAILS), pages)


def refresh_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the incremental refresh of all three tables, and return its log."""
    store = create_working_copy(spark, data_dir, out_dir, *STORED_TABLES, "blocked_ids")
    return refresh.refresh_all(
        spark,
        f"{data_dir}/listing_pages.parquet",
        f"{data_dir}/match_pages.parquet",
        store.root,
    )


def bootstrap_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the three tables from scratch using the fetched pages, and return their monthly counts."""
    store = output_store(spark, out_dir)
    bootstrap.bootstrap(
        store, *tables(spark, data_dir, "listing_pages", "match_pages", "blocked_ids")
    )
    return monthly_inventory(store)


def fill_missing_scoreboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload matches that lack scoreboards from later pages, and return those matches after the update."""
    store = create_working_copy(spark, data_dir, out_dir, DETAILS)
    return backfill.fill_missing_scoreboards(
        store, table(spark, data_dir, "match_pages")
    )


COMPACT_RESULTS_SQL = f"""
    SELECT * FROM {latest_rows("match_results", "matchid")}
    WHERE matchid NOT IN (SELECT id FROM blocked_ids WHERE kind = 'results')"""


def compact_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the results table, deduplicating by match ID and dropping blocked matches."""
    results, blocked_ids = tables(spark, data_dir, RESULTS.table, "blocked_ids")
    return write_table(
        compact_rows(results, RESULTS, blocked_ids),
        output_folder(spark, out_dir),
        RESULTS.table,
    )


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fetched results and tournaments as new, corrected, unchanged or blocked."""
    return history.preview_refresh(
        *tables(
            spark,
            data_dir,
            "listing_pages",
            "match_results",
            "tournaments",
            "blocked_ids",
        )
    )


def account_for_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit table showing whether the incremental refresh applies each fetched page, and if not, why."""
    fetch_audit = accounting.audit_fetches(
        Store(spark, data_dir),
        *tables(spark, data_dir, "listing_pages", "match_pages", "blocked_ids"),
    )
    return write_table(fetch_audit, output_folder(spark, out_dir), "fetch_account")


def result_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of every result, so that the site's corrections can be traced."""
    versions = history.result_versions(
        *tables(spark, data_dir, "match_results", "listing_pages")
    )
    return write_table(versions, output_folder(spark, out_dir), "result_versions")


def late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving results that an incremental crawl starting from the latest known date would miss."""
    return history.late_results(
        *tables(spark, data_dir, "match_results", "listing_pages")
    )


PUBLISH_ANALYSIS_TABLES_SQL = f"""
    SELECT table_name, {month("time")} AS month, count(*) AS n_rows, count(DISTINCT mid) AS n_matches,
        {count_if("figure IS NULL")} AS n_unread
    FROM (
        SELECT 'team_results' AS table_name, time, mid, score AS figure FROM {SIDES}
        UNION ALL SELECT 'player_stats', time, mid, rating FROM {LINES}
        UNION ALL SELECT 'veto_steps', time, mid, pos FROM {STEPS})
    GROUP BY ALL"""


def publish_analysis_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flat team, player and veto tables by month, rebuild the latest month, and return monthly counts."""
    store = output_store(spark, out_dir)
    matches = table(spark, data_dir, DETAILS)
    publish.publish_flat_tables(store, matches)
    (latest_month,) = matches.select(utc_month(F.max("time"))).first()
    publish.publish_flat_tables(store, matches, latest_month)
    return publish.published_months(store)


RECONCILE_RESULTS_DETAILS_SQL = f"""
    WITH results AS {latest_rows("match_results", "matchid")},
    pairs AS (SELECT d.mid, r, d FROM results r JOIN match_details d ON d.mid = r.matchid AND d.map = 'all')
    SELECT matchid AS mid, 'no_details' AS issue FROM results WHERE matchid NOT IN (SELECT mid FROM match_details)
    UNION SELECT mid, 'no_result' FROM match_details WHERE mid NOT IN (SELECT matchid FROM results)
    UNION SELECT mid, 'unknown_tournament' FROM match_details WHERE eventid NOT IN (SELECT id FROM tournaments)
    UNION SELECT mid, 'teams' FROM pairs WHERE r.id1 <> d.id1 OR r.id2 <> d.id2
    UNION SELECT mid, 'time' FROM pairs WHERE r.timestamp <> d.time
    UNION SELECT mid, 'tournament' FROM pairs WHERE r.eventid <> d.eventid
    UNION SELECT mid, 'score' FROM pairs
    WHERE {to_integer("string_split(r.score, '-')[1]")} IS DISTINCT FROM {decode_score("d.t1")}.score
        OR {to_integer("string_split(r.score, '-')[2]")} IS DISTINCT FROM {decode_score("d.t2")}.score"""


def reconcile_results_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all discrepancies between the three stored tables."""
    return audits.reconcile(
        *tables(spark, data_dir, "match_results", DETAILS, "tournaments")
    )


AUDIT_MATCH_DETAILS_SQL = f"""
    SELECT mid, issue, count(*) AS n FROM (
        SELECT mid, 'repeated_series' AS issue FROM match_details WHERE map = 'all'
            QUALIFY row_number() OVER (PARTITION BY mid) > 1
        UNION ALL SELECT mid, 'no_scoreboard' FROM match_details WHERE len(stats) = 0
        UNION ALL SELECT mid, 'squad_size' FROM {SIDES}
            WHERE len(stats) > 0 AND len(list_filter(stats, lambda line: line.tid = id)) <> 5
        UNION ALL SELECT mid, 'unreadable_kd' FROM {LINES} WHERE k IS NULL OR d IS NULL
        UNION ALL SELECT mid, 'plus_minus' FROM {LINES} WHERE plus_minus <> k::BIGINT - d
        UNION ALL SELECT mid, 'round_sum' FROM {SIDES} WHERE map <> 'all' AND score <> ct::BIGINT + t + coalesce(ot, 0)
        UNION ALL SELECT mid, 'kill_totals' FROM {LINES} WHERE pid IS NOT NULL GROUP BY mid, pid
            HAVING sum(k) FILTER (WHERE map = 'all') <> sum(k) FILTER (WHERE map <> 'all'))
    GROUP BY ALL"""


def audit_match_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the match table and write the findings."""
    findings = audits.audit_match_details(table(spark, data_dir, DETAILS))
    return write_table(findings, output_folder(spark, out_dir), "audit_findings")


SCOREBOARD_COVERAGE_SQL = f"""
    WITH dated AS (SELECT *, {month("time")} AS month FROM {LINES}),
    cells AS (
        SELECT month, unnest(['k', 'd', 'plus_minus', 'adr', 'kast', 'rating']) AS cell,
            unnest([k, d, plus_minus, adr, kast, rating]) IS NOT NULL AS usable
        FROM dated
        UNION ALL SELECT month, pair.name, true FROM (SELECT month, unnest(other) AS pair FROM dated)
        WHERE pair.name IS NOT NULL AND pair.value IS NOT NULL)
    SELECT month, cell, {count_if("usable")} AS n, n / lines AS share
    FROM cells JOIN (SELECT month, count(*) AS lines FROM dated GROUP BY month) USING (month)
    GROUP BY month, cell, lines"""


def scoreboard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each scoreboard field is present and parseable, by month."""
    return audits.scoreboard_coverage(table(spark, data_dir, DETAILS))
