from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from custodymart.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import assert_native_plan, documents, with_clashing_columns
from tests.support.compare import assert_same_rows


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1


def test_assignment_follows_hash_ring_and_skips_only_full_shards(strained):
    keys = strained.range(3000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    result = assign_shards(keys, 6, slack=0.05, virtual_nodes=4)
    assert_native_plan(result)
    rows = result.collect()
    ring = build_hash_ring(6, 4)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(rows) == 3000
        and max(shard_sizes.values()) == 525
        and any(row.hops for row in rows)
    )
    for row in rows:
        start_index = bisect_left([node.point for node in ring], row.hash)
        *skipped, assigned = (
            ring[(start_index + hop) % len(ring)].shard for hop in range(row.hops + 1)
        )
        assert assigned == row.shard and all(
            shard_sizes[shard] == 525 for shard in skipped
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    keys = spark.range(20_011).toDF("doc_id")
    before, after = (
        assign_shards(keys, num_shards).orderBy("doc_id").collect()
        for num_shards in (24, 25)
    )
    assert_balanced_and_contiguous(before, 24)
    assert_balanced_and_contiguous(after, 25)
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after))
        < 2 * len(before) / 25
    )


def test_handles_edge_cases_key_skew_and_column_name_collisions(strained):
    rows = [
        (None, None),
        (None, ""),
        (1, "long " * 200_000),
        (1, "other"),
        *[(7, "same")] * 50,
    ]
    rows += [(doc_id, "text") for doc_id in range(100, 150)]
    docs = with_clashing_columns(documents(strained, rows))
    result = assign_shards(docs, 5).collect()
    assert_balanced_and_contiguous(result, 5)
    assert_same_rows(
        [(row.doc_id, row.text) for row in result if row.rank == "mine"], rows
    )
    assert_same_rows(assign_shards(docs.repartition(3), 5), result)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(40).toDF("doc_id"), 4), str(tmp_path / "shards")
    )
    assert [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    ] == list(range(10))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
