from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from portcullis.llm.sharding import assign_shards, build_hash_ring
from tests.llm.support import corpus, make_edge_case_rows
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("ordinary", "shards"), [(0, 24), (2_000, 7)])
def test_shards_are_balanced_and_rows_skip_only_full_shards(spark, ordinary, shards):
    rows = [
        (n, "hot" if n % 3 == 0 else f"text {n}") for n in range(ordinary)
    ] + make_edge_case_rows()
    sharded = assign_shards(corpus(spark, rows), "text", shards, virtual_nodes=8)
    sharded = sharded.withColumn("hash", xxhash64("text")).collect()
    assert_rows_equal(
        ((row.doc_id, row.text, row.arc) for row in sharded),
        [(*r, "extra") for r in rows],
    )

    shard_sizes = Counter(row.shard for row in sharded)
    assert {shard_sizes[shard] - len(rows) // shards for shard in range(shards)} <= {
        0,
        1,
    }
    assert_rows_equal(
        ((row.shard, row.slot) for row in sharded),
        ((shard, slot) for shard, size in shard_sizes.items() for slot in range(size)),
    )
    positions, ring_shards = zip(*build_hash_ring(shards, 8))
    for row in sharded:
        probe_order = (ring_shards * 2)[bisect_left(positions, row.hash) :]
        assert all(
            shard_sizes[shard] >= len(rows) // shards
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_moves_few_rows_and_equal_keys_are_colocated(spark):
    df = spark.range(12_000).withColumn("key", col("id") % 6_000)
    before, after = (
        assign_shards(df, "key", n, slack=0.05).collect() for n in (10, 11)
    )
    assert max(Counter(row.shard for row in before).values()) <= 1_260
    reassigned = {(row.id, row.shard) for row in after} - {
        (row.id, row.shard) for row in before
    }
    assert len(reassigned) < 2 * 12_000 / 11
    shards_by_key = defaultdict(set)
    for row in before:
        shards_by_key[row.key].add(row.shard)
    assert sum(len(shards) > 1 for shards in shards_by_key.values()) <= 10


def test_plan_has_no_python_operators_or_nested_loop_joins(spark):
    plan = (
        assign_shards(spark.range(9), "id", 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "RDD", "NestedLoop")
        if keyword in plan
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(corpus(spark, []), "doc_id", 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(corpus(spark, []), "doc_id", 0)
