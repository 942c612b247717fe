"""End-to-end tests for the queries and the corpus pipeline on directories of Parquet tables."""

import re
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm import queries
from matchlake.llm.columns import materialize_step
from matchlake.llm.exact_copies import drop_exact_copies
from matchlake.llm.near_copies import drop_near_copies
from matchlake.llm.secret_scan import mask_secrets
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples

PER_ROW_QUERIES = [
    queries.secret_report,
    queries.repeated_word_report,
    queries.quality_report,
    queries.repeated_byte_report,
    queries.language_model_scores,
    queries.token_round_trip,
    queries.exact_copy_report,
    queries.near_copy_report,
    queries.url_verdicts,
    queries.shard_report,
]
OTHER_QUERIES = [
    queries.packed_pieces,
    queries.spelling_groups,
    queries.conversation_prefixes,
    corpus_pipeline.run,
]


def write_documents(documents_df, data_dir: Path) -> str:
    documents_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    page_columns = {
        "page_id": F.col("doc_id"),
        "url": F.expr("'http://' || left(text, 99)"),
        "html": F.col("text"),
    }
    documents_df.withColumns(page_columns).write.parquet(f"{data_dir}/pages.parquet")
    turn_columns = {
        "conv_id": F.col("doc_id") % 3,
        "turn": F.col("doc_id"),
        "role": F.col("source"),
    }
    documents_df.withColumns(turn_columns).write.parquet(
        f"{data_dir}/conversations.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_documents(
        table(spark, make_edge_case_documents()), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_documents(table(spark, []), tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def broken_folder(spark, tmp_path_factory) -> str:
    """Write a dataset whose texts deliberately end in invalid UTF-8 bytes."""
    malformed_df = table(spark, make_edge_case_documents()).withColumn(
        "text", F.expr("text || string(X'FF20C3')")
    )
    return write_documents(malformed_df, tmp_path_factory.mktemp("broken"))


@pytest.fixture
def workers_without_the_package(monkeypatch) -> None:
    """Fail if a function sent to a worker can only be unpickled with matchlake installed."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, command: tuple) -> bytes:
        # Pickle imports anything it serializes by reference, to verify that it is importable.
        with mock.patch("builtins.__import__", wraps=__import__) as import_spy:
            serialized = original_dumps(serializer, command)
        assert not [
            call.args[0]
            for call in import_spy.call_args_list
            if call.args[0].startswith("matchlake")
        ]
        return serialized

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.mark.parametrize("query", PER_ROW_QUERIES + OTHER_QUERIES)
def test_query_handles_invalid_utf8_and_preserves_schema_on_empty_input(
    spark, tokenizers, workers_without_the_package, broken_folder, empty_folder, query
):
    result, empty_result = (
        query(spark, data_dir).toArrow() for data_dir in (broken_folder, empty_folder)
    )
    assert (
        len(result) == len(make_edge_case_documents())
        if query in PER_ROW_QUERIES
        else len(result) > 0
    )
    assert (len(empty_result), empty_result.schema) == (0, result.schema)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_word_report, queries.REPEATED_WORD_REPORT_SQL),
        (queries.exact_copy_report, queries.EXACT_COPY_REPORT_SQL),
    ],
    ids=["repeated words", "exact copies"],
)
def test_query_matches_reference_sql(spark, odd_folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{odd_folder}/documents.parquet/*.parquet'"
        )
        result = connection.sql(sql)
        columns = result.columns
        assert_same_rows(
            query(spark, odd_folder),
            [dict(zip(columns, row)) for row in result.fetchall()],
        )


def test_secret_scans_and_exact_deduplication_use_no_python_udfs(
    spark, odd_folder, capsys
):
    documents_df = queries.read_documents(spark, odd_folder)
    for scan_df in queries.secret_report(spark, odd_folder), mask_secrets(documents_df):
        scan_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    for dedup_df in queries.exact_copy_report(spark, odd_folder), drop_exact_copies(
        documents_df
    ):
        dedup_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_deduplication_shuffles_text_at_most_once(
    spark, tmp_path, configure, capsys, drop_copies
):
    def count_text_shuffles() -> int:
        deduplicated_df.select("*").explain("formatted")
        return len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[.*\b(?:row|text)#",
                capsys.readouterr().out,
            )
        )

    data_dir = write_documents(
        table(spark, [(i, generate_text(i % 5, 60)) for i in range(9)]), tmp_path
    )
    deduplicated_df = drop_copies(queries.read_documents(spark, data_dir))
    assert count_text_shuffles() == 0
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_text_shuffles() == 1
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(i,) for i in range(5)]


def test_each_pipeline_stage_produces_expected_output(spark, tokenizers, tmp_path):
    # The password is a dummy test value.
    secret_text = generate_text(30, 90) + " password=hunter2hunter2"
    long_text = generate_text(31, 4000)
    clean_docs = [(i, generate_text(i, 90)) for i in range(12)]
    dirty_docs = [
        (20, "too short"),
        (21, generate_text(21, 90).upper()),
        (22, clean_docs[0][1]),
        (23, long_text),
        (24, long_text + " more"),
    ]
    data_dir = write_documents(
        table(
            spark,
            [
                *clean_docs,
                *dirty_docs,
                (25, secret_text),
                (25, secret_text),
                (26, None),
            ],
        ),
        tmp_path,
    )
    documents_df = queries.read_documents(spark, data_dir)
    input_dtypes = documents_df.dtypes
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_step(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in documents_df.collect())[len(clean_docs) :]
        )
    assert ids_by_stage == [[22, 23, 24, 25, 25], [23, 24, 25], [23, 25], [23, 25]]
    expected = [
        *clean_docs,
        (23, long_text),
        (25, secret_text.replace("hunter2hunter2", "[SECRET]")),
    ]
    assert collect_sorted_tuples(documents_df, "doc_id", "text", "n_chars") == sorted(
        ((i, t, len(t)) for i, t in expected), key=repr
    )

    def count_tokens_per_document(packed_df) -> list[tuple]:
        return collect_sorted_tuples(packed_df.groupBy("doc_id").sum("length"))

    assert count_tokens_per_document(
        corpus_pipeline.run(spark, data_dir)
    ) == count_tokens_per_document(queries.pack_documents(documents_df))
