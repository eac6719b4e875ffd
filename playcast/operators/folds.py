"""Contiguous cross-validation folds without a global sort."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_FOLDS = 10

_SKETCH_ACCURACY = 10_000


def range_bucket_index(key: str, boundaries: Sequence[int]) -> Column:
    """Return the key's zero-based range bucket, where each boundary is the inclusive start of a new bucket."""
    return F.expr(
        " + ".join(
            ["0", *(f"if({key} >= {boundary}, 1, 0)" for boundary in boundaries)]
        )
    )


def compute_fold_boundaries(
    df: DataFrame, key: str, num_folds: int = DEFAULT_NUM_FOLDS
) -> list[int]:
    """Return the first key of every fold except the first. The key must be a unique, non-null integer.

    Approximate quantiles give a narrow bucket around each boundary, and exact counts give each bucket's
    starting rank. Only the keys in those buckets are sorted, under 0.1% of all keys per bucket.
    """
    keys_df = df.select(key)
    margin = 2 / _SKETCH_ACCURACY
    quantiles = [
        min(1.0, max(0.0, fold / num_folds + sign * margin))
        for fold in range(1, num_folds)
        for sign in (-1, 1)
    ]
    percentile_sql = f"percentile_approx({key}, array({', '.join(map(str, quantiles))}), {_SKETCH_ACCURACY})"
    row_count, edges = keys_df.selectExpr("count(*)", percentile_sql).first()
    fold_size, remainder = divmod(row_count, num_folds)
    ranks = [
        rank
        for fold in range(1, num_folds)
        if (rank := fold * fold_size + min(fold, remainder)) < row_count
    ]
    if not ranks:
        return []

    bucketed_df = keys_df.withColumn("bracket", range_bucket_index(key, edges))
    bucket_sizes = dict(bucketed_df.groupBy("bracket").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(len(edges))), initial=0
        )
    )
    buckets = [bisect_right(offsets, rank) - 1 for rank in ranks]
    predicates = (
        f"bracket = {bucket} and place = {rank - offsets[bucket]}"
        for bucket, rank in zip(buckets, ranks)
    )
    boundaries_df = (
        bucketed_df.filter(F.col("bracket").isin(buckets))
        .selectExpr(
            "*", f"row_number() over (partition by bracket order by {key}) - 1 as place"
        )
        .filter(" or ".join(predicates))
    )
    return sorted(row[key] for row in boundaries_df.collect())


def with_folds(
    df: DataFrame, key: str, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add a ``fold`` column of contiguous key ranges, sized as evenly as possible with larger folds first.

    The key column is scanned three times, so pass a materialized DataFrame. The full rows are not shuffled.
    """
    if num_folds < 2:
        raise ValueError("There must be at least two folds")
    return df.withColumn(
        "fold", range_bucket_index(key, compute_fold_boundaries(df, key, num_folds))
    )
