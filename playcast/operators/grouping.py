"""Partitioning helpers and skew-tolerant joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.sources.folders import estimate_file_bytes

FILE_BYTES_PER_SHUFFLE_PARTITION = 4 << 20

_SMALL_SCAN_PARTITIONS = 64


def repartition_small_scan(scan_df: DataFrame, chunk_rows: int = 2048) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work, if most would be idle.

    Larger scans already have enough partitions and are returned unchanged. Rows are assigned in chunks by
    file position, which is deterministic across retries and independent of any key.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() > min(num_cores, _SMALL_SCAN_PARTITIONS):
        return scan_df
    partition_id_sql = f"int(pmod(monotonically_increasing_id() div {chunk_rows}, {num_cores})) as _run"
    return (
        scan_df.selectExpr("*", partition_id_sql)
        .repartitionById(num_cores, "_run")
        .drop("_run")
    )


def scale_shuffle_partitions(rows: DataFrame) -> None:
    """Scale the session's initial shuffle partition count to the size of the DataFrame's input files.

    With a fixed count, the data per task grows with the table. The count is never lowered, because adaptive
    query execution (AQE) coalesces the partitions of smaller shuffles.
    """
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    required_partitions = estimate_file_bytes(rows) // FILE_BYTES_PER_SHUFFLE_PARTITION
    if required_partitions > int(
        conf.get(conf_key, None) or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(conf_key, required_partitions)


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for a summary that ``join_skewed`` will join to detail rows.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle.
    A plain aggregate is already partitioned by the keys and would not be shuffled again, so it
    would pin the hot key to one task. Grouping by a struct of the keys avoids that.
    """
    summary = rows.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return summary.select("_key.*", *summary.columns[1:])


def join_skewed(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary that grows with them, splitting hot keys across tasks.

    No join hint is used, so Spark broadcasts the summary only while it is under the broadcast threshold.
    Above it, both sides are shuffled and AQE, configured by ``session.apply_runtime_settings``, splits skewed partitions.
    """
    return rows.join(summary, list(keys), how)


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 512
) -> DataFrame:
    """Run a salted many-to-many inner join of two DataFrames of distinct rows.

    A hot key's output is far larger than its input, but AQE only measures the input. Both sides of such
    a key are therefore salted into blocks, and each pair of blocks becomes a separate join key.
    """
    dfs_by_side = {"left": left, "right": right}
    tagged_df = left.selectExpr(*keys, "'left' as _from").unionByName(
        right.selectExpr(*keys, "'right' as _from")
    )
    block_counts = (
        F.expr(f"ceil(count_if(_from = '{side}') / {block_rows}) as _{side}_blocks")
        for side in dfs_by_side
    )
    hot_keys_df = aggregate_for_join(tagged_df, keys, *block_counts).filter(
        "_left_blocks * _right_blocks > 1"
    )

    def add_salt(side: str, other_side: str) -> DataFrame:
        columns = dfs_by_side[side].columns
        return join_skewed(dfs_by_side[side], hot_keys_df, keys, "left").selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), coalesce(_{side}_blocks, 1)) as _{side}_block",
            f"explode(sequence(0, coalesce(_{other_side}_blocks, 1) - 1)) as _{other_side}_block",
        )

    salt_columns = ["_left_block", "_right_block"]
    return (
        add_salt("left", "right")
        .join(add_salt("right", "left"), [*keys, *salt_columns])
        .drop(*salt_columns)
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest version per key. Rows with the same key and version must be exact duplicates.

    Unlike a ranking window, this partially aggregates each partition before the shuffle.
    """
    latest_aggs = (
        F.expr(f"max_by({name}, {version}) as {name}")
        for name in rows.columns
        if name not in keys
    )
    return aggregate_for_join(rows, keys, *latest_aggs)
