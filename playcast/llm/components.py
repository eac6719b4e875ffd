"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.grouping import join_skewed, aggregate_for_join
from playcast.sources.folders import materialize


def _min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_parents_df = aggregate_for_join(
        edges_df, ["child"], F.min("parent").alias("least")
    )
    return min_parents_df.withColumnRenamed("child", join_key)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined_df = join_skewed(
        edges_df, _min_parents(edges_df, "parent"), ["parent"], "left"
    )
    return joined_df.selectExpr("child", "coalesce(least, parent) as parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = join_skewed(edges_df, _min_parents(edges_df, "child"), ["child"])
    return joined_df.selectExpr(
        "if(parent = least, child, parent) as child", "least as parent"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) as (node, is_child)"
    )
    unconverged_df = (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(is_child) and count(*) > 1 as tangled"))
        .filter("tangled")
    )
    return unconverged_df.count() == 0


def connected_components(edges_df: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Return one edge from each node to the minimum node of its component, given edges with ``parent < child``.

    The minimum nodes have no row of their own. Each iteration is materialized under ``checkpoint_dir``. The number of
    iterations is logarithmic in the component size, and a node's neighbours are never collected in a single task.
    """
    for iteration in count():
        edges_df = materialize(
            _small_star(_large_star(edges_df)).distinct(),
            f"{checkpoint_dir}/{iteration}",
        )
        if _has_converged(edges_df):
            return edges_df
