"""Distributed running totals for groups that are too large to process in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame, group_col: str, size_col: Column, seed: int = 0
) -> DataFrame:
    """Add each row's exclusive running total (``before``) and its group's ``total``.

    Rows within a group are ordered by a seeded hash of ``doc_id``. Each group is split into hash-range buckets, with
    more buckets than shuffle partitions. Only the bucket totals are combined in a single task, and the result does
    not depend on the number of buckets. Null is treated as a regular group key.
    """
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    bucket_key = F.struct(
        F.col(group_col).alias("group"),
        F.shiftright(sort_key, 64 - bucket_bits).alias("range"),
    )
    bucketed_df = df.withColumns({"_cell": bucket_key, "_size": size_col.cast("long")})

    group_window = Window.partitionBy("_cell.group")
    bucket_offsets_df = (
        bucketed_df.groupBy("_cell")
        .agg(F.sum("_size").alias("_size"))
        .select(
            "_cell",
            (
                F.sum("_size").over(group_window.orderBy("_cell.range"))
                - F.col("_size")
            ).alias("_start"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(sort_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_offset = F.col("_start") + F.sum("_size").over(running_window) - F.col("_size")
    return bucketed_df.join(bucket_offsets_df, "_cell").select(
        *df.columns, row_offset.alias("before"), "total"
    )
