"""Shard sizes are proportional to their weights, and resharding moves as few records as possible."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_jvm_only_plan,
    documents,
    make_edge_case_documents,
    query_corpus,
)
from tillflow.llm import queries
from tillflow.llm.ordering import partition_into_ordered_blocks
from tillflow.llm.sharding import (
    assign_shards,
    assign_slots,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 20_000


def count_shard_transitions(
    spark, old_weights: list[float], new_weights: list[float]
) -> Counter:
    shard_cols = (
        shard_for_key(col("id"), weights) for weights in (old_weights, new_weights)
    )
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_cols).collect()))


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_rows([(row.shard, row.slot) for row in rows], expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    transitions = count_shard_transitions(spark, [1, 0, 3, 6], [10, 0, 30, 60])
    fractions = [transitions[shard, shard] / NUM_KEYS for shard in range(4)]
    assert fractions == pytest.approx([0.1, 0, 0.3, 0.6], rel=0.05)


def test_adding_shard_moves_keys_only_to_new_shard(spark):
    moved = {
        (old, new): count
        for (old, new), count in count_shard_transitions(
            spark, [1] * 9, [1] * 10
        ).items()
        if old != new
    }
    assert {new for _, new in moved} == {9}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 10, rel=0.1)


def test_removing_shard_moves_only_its_keys(spark):
    assert {
        old
        for old, new in count_shard_transitions(spark, [1, 1, 1], [1, 0, 1])
        if old != new or new == 1
    } == {1}


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(col("id"), weights)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    sharded_df = assign_slots(
        assign_shards(make_edge_case_documents(spark), "doc_id", [1, 1, 1]), "doc_id"
    )
    assert_contiguous_slots(sharded_df.collect())
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert assign_slots(
        assign_shards(documents(spark, []), "doc_id", [1]), "doc_id"
    ).isEmpty()


def test_shard_manifest_for_sample_corpus(spark, sample_dir):
    manifest_df = queries.document_shards(spark, sample_dir)
    rows = manifest_df.collect()
    docs = query_corpus(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_jvm_only_plan(manifest_df)


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_ordered_blocks_preserve_global_neighbours(spark, count):
    keys = sorted(n**7 - 2**62 for n in range(count))
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key bigint")
    ring = (
        partition_into_ordered_blocks(df, col("key"))
        .sortWithinPartitions("block", "side", "key")
        .collect()
    )
    owned_indices = [i for i, row in enumerate(ring) if row.side == 0]
    actual = [[row.key for row in ring[i - 1 : i + 2]] for i in owned_indices]
    assert actual == [
        [keys[i - 1], key, keys[(i + 1) % count]] for i, key in enumerate(keys)
    ]
