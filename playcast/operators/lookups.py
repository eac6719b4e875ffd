"""Lookup tables for team codes, derived from historical data, and known playing surfaces."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playcast.functions.text import position_in_list, text_array
from playcast.sources.folders import materialize

MAX_INLINE_ENTRIES = 256


class Lookup:
    """A table mapping unique raw values (``spelling``) to canonical values (``meaning``), both non-null.

    A small lookup is inlined as a literal in the query plan and needs no join. A larger one is
    materialized and joined, so Spark picks the join strategy from its actual size.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.table = table.toDF("spelling", "meaning")
        self.max_inline = max_inline

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookup":
        return cls(spark.read.schema("spelling string, meaning string").parquet(path))

    def save(self, path: str) -> "Lookup":
        """Write the lookup to a new directory and return the saved copy."""
        return Lookup(materialize(self.table, path), self.max_inline)

    @cached_property
    def _inline_entries(self) -> list[Row] | None:
        entries = self.table.take(self.max_inline + 1)
        return sorted(entries) if len(entries) <= self.max_inline else None

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self.table)

    def translate(
        self, df: DataFrame, source_by_target: Mapping[str, str]
    ) -> DataFrame:
        """Set each target column to the lookup value of its source column, or null if there is no match."""
        entries = self._inline_entries
        if entries is not None:
            lookup_keys = [entry.spelling for entry in entries]
            lookup_values = text_array(entry.meaning for entry in entries)
            return df.withColumns(
                {
                    target: F.get(
                        lookup_values, position_in_list(source, lookup_keys) - 1
                    )
                    for target, source in source_by_target.items()
                }
            )
        for target, source in source_by_target.items():
            joined_df = df.join(
                self._stored.toDF("_spelling", "_meaning"),
                F.col(source) == F.col("_spelling"),
                "left",
            )
            df = joined_df.withColumn(target, F.col("_meaning")).drop(
                "_spelling", "_meaning"
            )
        return df


def build_team_code_lookup(tracking_df: DataFrame, aliases_df: DataFrame) -> Lookup:
    """Map each code seen in ``possession_team`` to itself, and any other alias to its team's code."""
    observed_df = tracking_df.selectExpr(
        "possession_team as spelling", "cast(null as string) as alias_of"
    ).dropna(how="all")
    alias_codes_df = aliases_df.selectExpr(
        "alias_code as spelling", "team_code as alias_of"
    )
    candidates_by_code = (
        observed_df.distinct().unionByName(alias_codes_df).groupBy("spelling")
    )
    return Lookup(
        candidates_by_code.agg(
            F.expr("if(count_if(alias_of is null) > 0, spelling, max(alias_of))")
        )
    )


@dataclass(frozen=True)
class Lookups:
    """All reference data needed for cleaning. Fitted on historical data, then applied without refitting."""

    team_codes: Lookup
    surfaces: Lookup

    @classmethod
    def learn(
        cls,
        tracking_df: DataFrame,
        team_aliases_df: DataFrame,
        turf_types_df: DataFrame,
    ) -> "Lookups":
        return cls(
            build_team_code_lookup(tracking_df, team_aliases_df),
            Lookup(turf_types_df.select("turf", "surface")),
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Lookups":
        return cls(
            Lookup.load(spark, f"{directory}/team_codes"),
            Lookup.load(spark, f"{directory}/surfaces"),
        )

    def save(self, directory: str) -> "Lookups":
        """Write both lookups under the directory and return the saved copies."""
        return Lookups(
            self.team_codes.save(f"{directory}/team_codes"),
            self.surfaces.save(f"{directory}/surfaces"),
        )
