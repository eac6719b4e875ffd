"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Growing from n to m
shards moves the minimum possible fraction of keys, ``1 - n / m``, and moves them only into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.arrow import column_function
from playcast.llm.corpus import deduplicate_by_doc_id
from playcast.llm.ordering import with_running_total

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard of each 64-bit key. Vectorized: iterates until every key jumps out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_idx] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key.

    Keys are hashed as strings, so widening an integer column does not reassign rows. All nulls count as one key.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @column_function("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    docs: DataFrame, num_shards: int, key: Column | str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its contiguous zero-based index in the shard in seeded random order.

    Documents with equal keys share a shard, and slots are numbered in parallel however large the shard is. Existing
    ``shard`` and ``slot`` columns are replaced; all other columns, including texts and nulls, are unchanged. Rows
    with a null id are skipped, rows are deduplicated by id, and an empty corpus returns no rows.
    """
    docs = (
        deduplicate_by_doc_id(docs)
        .withColumn("shard", shard_for_key(key, num_shards))
        .drop("slot")
    )
    rows = docs.select("doc_id", "shard", F.struct("*").alias("row"))
    return with_running_total(rows, "shard", F.lit(1), seed).selectExpr(
        "row.*", "before as slot"
    )


def shard_moves(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: Column | str = "doc_id"
) -> DataFrame:
    """Return the ``doc_id``, ``shard`` and ``new_shard`` of each row that moves when the shard count changes."""
    assignments = docs.select(
        "doc_id",
        shard_for_key(key, num_shards).alias("shard"),
        shard_for_key(key, new_num_shards).alias("new_shard"),
    )
    return assignments.filter("shard != new_shard")


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_task: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each shard is written in parallel, in ranges of ``rows_per_task`` slots, and every file is sorted by slot.
    """
    repartitioned = sharded_docs.repartition(
        "shard", F.expr(f"slot div {rows_per_task}")
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
