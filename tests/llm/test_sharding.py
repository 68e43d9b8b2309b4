"""Tests for weighted sharding, minimal data movement on resharding, and contiguous slots."""

import zlib

import pyarrow.parquet as pq
import pytest

from delaycast.llm.queries import document_shards
from delaycast.llm.sharding import (
    assign_shards,
    count_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, edge_case_rows
from tests.support import group_rows, collect_rows, read_table_rows


def assert_contiguous_slots(rows):
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_manifest_covers_all_documents(spark, sample):
    rows = collect_rows(document_shards(spark, sample))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = shard_for_key("id", {3: 1, 5: 2, 8: 5, 9: 0}).alias("shard")
    counts = dict(spark.range(80_000).groupBy(shard_col).count().collect())
    assert counts == pytest.approx({3: 10_000, 5: 20_000, 8: 50_000}, rel=0.03)


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    keys = spark.range(50_000)
    scale_out_moves = count_shard_moves(keys, "id", 4, 5).collect()
    assert {row.target for row in scale_out_moves} == {4}
    assert sum(row.records for row in scale_out_moves) == pytest.approx(
        10_000, rel=0.04
    )
    reduced_weight_moves = count_shard_moves(
        keys, "id", 3, {0: 1, 1: 0.5, 2: 1}
    ).collect()
    assert {row.source for row in reduced_weight_moves} == {1}


def test_slots_for_edge_cases_and_hot_key_are_independent_of_partitioning(
    spark, tmp_path
):
    docs = documents(spark, edge_case_rows()).withColumnRenamed("label", "slot")
    sharded_df = assign_shards(docs, "key", 4, "doc_id", "text")
    rows = collect_rows(sharded_df)
    assert (
        len(rows) == len(edge_case_rows()) and len({row["shard"] for row in rows}) == 1
    )
    assert_contiguous_slots(rows)
    repartitioned_rows = collect_rows(
        assign_shards(docs.repartition(5), "key", 4, "doc_id", "text")
    )
    assert sorted(rows, key=str) == sorted(repartitioned_rows, key=str)
    assert assign_shards(docs.limit(0), "doc_id", 4).collect() == []

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    files = sorted((tmp_path / "shards").glob("*/*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(rows)))


@pytest.mark.parametrize("shards", [0, {1: -1.0}, {1: float("nan")}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError):
        shard_for_key("id", shards)
