from collections import Counter

import numpy as np
import pytest

from playcast.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_resharding_moves_minimal_rows_to_new_shards(spark):
    docs = spark.range(20_000).toDF("doc_id")
    rows = assign_shards(docs, 40).collect()
    assert_contiguous_slots(rows)
    assert all(400 < size < 600 for size in Counter(row.shard for row in rows).values())
    moves = shard_moves(docs, 40, 50).collect()
    assert {row.new_shard for row in moves} == set(range(40, 50))
    assert len(moves) / 20_000 == pytest.approx(0.2, abs=0.01)
    subset_rows = assign_shards(
        docs.filter("doc_id < 50").selectExpr("int(doc_id) as doc_id"), 40
    ).collect()
    assert {row[:2] for row in subset_rows} <= {row[:2] for row in rows}


def test_hot_key_stays_in_one_shard_and_is_written_in_slot_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(900).selectExpr(
        "id as doc_id", "if(id % 2 = 0, null, string(id)) as host"
    )
    assigned_df = assign_shards(docs, 3, key="host")
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_task=50)
    rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select(*assigned_df.columns, "_metadata.file_path")
        .collect()
    )
    assert sorted(row[:-1] for row in rows) == sorted(assigned_df.collect())
    hot_key_rows = [row for row in rows if row.host is None]
    assert (
        len({row.shard for row in hot_key_rows})
        == 1
        < len({row.file_path for row in hot_key_rows})
    )
    assert all(
        row.slot < next_row.slot
        for row, next_row in zip(rows, rows[1:])
        if row.file_path == next_row.file_path
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_by_doc_id(assign_shards(odd_docs, 3))
    assert {doc_id: row.text or "" for doc_id, row in rows.items()} == EDGE_CASE_TEXTS
    assert sorted(rows[1].asDict()) == sorted(odd_docs.columns)
    assert_contiguous_slots(rows.values())
    assert assign_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
