"""End-to-end CLI tests, from page ingestion to reporting."""

from matchlake.cli import main
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    detail,
    make_df,
    listing_fetch,
    match_fetch,
    result,
    write_tables,
)
from tests.support.markup import listing_page, match_page


def test_ingests_pages_and_saves_report(spark, tmp_path, capsys):
    def write_crawl_batch(batch: int, **outcome: str) -> list[str]:
        crawl_dir = write_tables(
            tmp_path / f"crawl{batch}",
            listing_pages=[
                listing_fetch(batch, listing_page([result(str(batch))]), batch=batch)
            ],
            match_pages=[
                match_fetch(
                    batch, match_page(detail(**outcome)), mid=str(batch), batch=batch
                )
            ],
        )
        return [
            f"{crawl_dir}/listing_pages.parquet",
            f"{crawl_dir}/match_pages.parquet",
        ]

    store_dir = str(tmp_path / "store")
    report_dir = str(tmp_path / "report")
    main(["bootstrap", *write_crawl_batch(1), store_dir])
    main(["refresh", *write_crawl_batch(2, t1="lost:0", t2="won:2"), store_dir])
    assert "new_rows" in capsys.readouterr().out

    main(
        [
            "scouting_win_rates",
            store_dir,
            "--teams",
            "1",
            "--after",
            "2016-06-01",
            "--save",
            report_dir,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(report_dir)) == [
        ("1", "all", "lost", 1, 2, 0.5),
        ("1", "all", "won", 1, 2, 0.5),
    ]


def test_select_results_filters_by_cli_options(spark, tmp_path):
    results = [
        result("1"),
        result("2", id2="3"),
        result("3", id2="3", timestamp=0),
        result("4", id2="3"),
    ]
    store_dir = write_tables(
        tmp_path / "tables",
        match_results=results,
        match_details=[detail("2", demoid="5")],
    )
    filter_args = [
        "--team",
        "3",
        "--date-from",
        "2017-01-01",
        "--no-online",
        "--with-demo",
    ]
    main(["select_results", store_dir, *filter_args, "--save", str(tmp_path / "found")])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "found")), "search", "matchid"
    ) == [("search", "2")]


def test_follow_finishes_batch_without_listings_and_consolidate_compacts_table(
    spark, tmp_path
):
    store_dir = write_tables(tmp_path / "store", match_results=[result()])
    input_dirs = [str(tmp_path / name) for name in ("listing_pages", "match_pages")]
    make_df(spark, "listing_pages", []).write.parquet(input_dirs[0])
    make_df(spark, "match_pages", [match_fetch(1, match_page(detail()))]).write.parquet(
        input_dirs[1]
    )
    main(["follow", *input_dirs, store_dir, "--finish"])
    main(
        [
            "consolidate",
            store_dir,
            "--tables",
            "match_details",
            "--save",
            str(tmp_path / "report"),
        ]
    )
    ((*counts, obsolete_bytes, obsolete_dirs),) = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report"))
    )
    assert counts == ["match_details", 2, 1, 1, 1]
    assert (
        obsolete_bytes > 0
        and len(obsolete_dirs) == 2
        and f"{store_dir}/match_details.parquet" in obsolete_dirs
    )
