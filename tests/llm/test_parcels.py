"""Tests for shuffling records into buckets, and for the array helpers against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import arrays
from matchlake.llm.parcels import (
    BUCKETS_PER_TASK,
    PAYLOAD_SCHEMA,
    Boxes,
    deserialize_payloads,
)
from tests.llm.corpus import words_of


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_single_and_multi_stage_shuffles_route_records_to_correct_bucket(
    spark, fan_out
):
    buckets = Boxes(20, fan_out)

    def serialize_batches(batches):
        for batch in batches:
            payloads = buckets.post(batch, batch["id"].to_numpy() % buckets.count)
            assert len(payloads) <= fan_out
            yield payloads

    def collect_bucket_ids(bucket):
        return pa.table(
            {
                "box": bucket["box"][:1],
                "ids": [sorted(deserialize_payloads(bucket)["id"].to_pylist())],
            }
        )

    payloads_df = spark.range(1000, numPartitions=4).mapInArrow(
        serialize_batches, PAYLOAD_SCHEMA
    )
    result_df = buckets.deliver(payloads_df).applyInArrow(
        collect_bucket_ids, "box long, ids array<long>"
    )
    assert dict(result_df.collect()) == {
        bucket: list(range(bucket, 1000, 20)) for bucket in range(20)
    }


def test_partition_count_scales_with_bucket_count(spark, capsys):
    grouped = Boxes(30 * BUCKETS_PER_TASK).deliver(
        spark.createDataFrame([], PAYLOAD_SCHEMA)
    )
    grouped.applyInArrow(lambda bucket: bucket, PAYLOAD_SCHEMA).explain()
    assert re.findall(r"hashpartitioning\(box#\w+, (\d+)", capsys.readouterr().out) == [
        "30"
    ]


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_hash_sort_is_stable_when_only_low_bits_differ(values):
    order, sorted_hashes = arrays.sort_hashes(np.array(values, np.uint64))
    assert (order.tolist(), sorted_hashes.tolist()) == (
        sorted(range(len(values)), key=values.__getitem__),
        sorted(values),
    )


def test_row_grouping_handles_hash_collisions(monkeypatch):
    original_hash = arrays.hash_rows
    monkeypatch.setattr(
        arrays,
        "hash_rows",
        lambda columns, seed: original_hash(columns, seed) * np.uint64(seed > 0),
    )
    column = np.array([5, 7, 5, 9, 7])
    order, starts = arrays.group_equal_rows([column])
    assert sorted(map(list, np.split(column[order], np.flatnonzero(starts)[1:]))) == [
        [5, 5],
        [7, 7],
        [9],
    ]


@given(st.lists(st.text(" \t\n\v\x1c\u00a0aé")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words, offsets = arrays.split_words(pa.array(["skipped", *texts])[1:])
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(words_of, texts))
