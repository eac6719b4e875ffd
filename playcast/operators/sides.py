"""Who carries the ball, and which side each player is on.

A *snapshot* is the rows that share ``keys``: a play of the history or a delivery of the feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.numbers import indicator
from playcast.operators.grouping import (
    join_skewed,
    aggregate_for_join,
    scale_shuffle_partitions,
)

IS_RUSHER_SQL = "player_id = rusher_id"
SIDE_PREDICATES = {"offense": "is_on_offense = 1", "defense": "is_on_offense = 0"}


def side_name() -> Column:
    """``offense`` or ``defense``, from ``is_on_offense``."""
    return F.expr("if(is_on_offense = 1, 'offense', 'defense') as side")


def get_single_rusher_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The given columns of the rusher row, for each snapshot that has exactly one. Repeats count."""
    scale_shuffle_partitions(rows)
    # As one struct the columns are not pruned, so branches of a plan that need different ones share the shuffle.
    values = F.any_value(F.struct(*columns)).alias("_rusher")
    rushers = aggregate_for_join(
        rows.filter(IS_RUSHER_SQL), keys, F.count("*").alias("_rows"), values
    )
    return rushers.filter("_rows = 1").select(*keys, "_rusher.*")


def get_rusher_teams(rows: DataFrame, keys: Sequence[str], *others: str) -> DataFrame:
    """``rusher_team`` and any other columns of the rusher row, for each snapshot that has exactly one."""
    return get_single_rusher_rows(rows, keys, ["team", *others]).withColumnRenamed(
        "team", "rusher_team"
    )


def with_sides(
    rows: DataFrame, keys: Sequence[str], rushers: DataFrame | None = None
) -> DataFrame:
    """Add ``rusher_team`` and ``is_on_offense``, and drop snapshots without exactly one rusher row.

    Pass the ``rushers`` of the raw rows when ``rows`` have been filtered or reduced since.
    """
    sided = join_skewed(
        rows, get_rusher_teams(rows, keys) if rushers is None else rushers, keys
    )
    return sided.withColumn("is_on_offense", indicator("team = rusher_team"))


def split_by_side(sided: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """One table per side, holding the given columns with the side's name as a prefix."""
    return {
        side: sided.filter(on_side).selectExpr(
            *(f"{name} as {side}_{name}" for name in columns)
        )
        for side, on_side in SIDE_PREDICATES.items()
    }


def find_invalid_snapshots(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The snapshots that cannot give a play row, with their ``n_rows`` and the first ``reason`` why not."""
    reason = f"""case
        when count_if({IS_RUSHER_SQL}) = 0 then 'no_rusher'
        when count_if({IS_RUSHER_SQL}) > 1 then 'several_rushers'
        when count_if({IS_RUSHER_SQL} and team is null) > 0 then 'no_offense'
        when count(team) = count(*) and min(team) = max(team) then 'no_defense'
    end as reason"""
    return aggregate_for_join(
        rows, keys, F.expr("count(*) as n_rows"), F.expr(reason)
    ).filter("reason is not null")


def get_quarantined_rows(
    rows: DataFrame, keys: Sequence[str], faults: DataFrame | None = None
) -> DataFrame:
    """The untouched rows of faulty snapshots with the ``reason``, to be repaired and sent again.

    Pass the rows' stored ``snapshot_faults`` as ``faults`` to have the join planned by their true size.
    """
    faults = find_invalid_snapshots(rows, keys) if faults is None else faults
    return join_skewed(rows, faults.drop("n_rows"), keys)
