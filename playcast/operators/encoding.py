"""Feature encoding: vocabulary fitting, one-hot encoding, vector assembly and standardization."""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.numbers import (
    double_array,
    double_sql,
    posexplode_non_empty,
    one_hot_vector,
)
from playcast.functions.text import position_in_list, text_sql
from playcast.sources.folders import materialize
from playcast.sources.small import collect_at_most, create_small_df

# Each category value adds a dimension to every vector, so higher-cardinality columns are not treated as categorical.
MAX_CATEGORY_VALUES = 100_000
MAX_CATEGORY_VALUES_SETTING = "spark.playcast.maxCategoryValues"

# Differences below this tolerance are treated as floating-point error from upstream sums.
CONSTANT_TOLERANCE = 1e-9

_FEATURE_SCHEMA = "feature_index int, feature string, column_name string, value string, mean double, std double"


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], max_values: int | None = None
) -> dict[str, list[str]]:
    """Collect the distinct non-null values of each string column in a single pass, sorted by code point.

    Raises if the total exceeds ``max_values``, which defaults to the session's ``MAX_CATEGORY_VALUES_SETTING``.
    """
    limit = max_values or int(
        df.sparkSession.conf.get(MAX_CATEGORY_VALUES_SETTING, str(MAX_CATEGORY_VALUES))
    )
    values_df = (
        df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    entries = sorted(
        collect_at_most(values_df, limit, f"distinct values in {', '.join(columns)}")
    )
    return {
        name: [value for column, value in entries if column == name] for name in columns
    }


def one_hot_encode(column: str, vocabulary: Sequence[str]) -> Column:
    """One-hot encode a column against the vocabulary. Null and unseen values encode as all zeros."""
    return one_hot_vector(
        position_in_list(column, vocabulary) - 1, len(vocabulary), "int"
    )


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select only ``keep_columns`` and the expected columns, in order, adding missing expected ones as typed nulls."""
    existing_columns = set(df.columns)
    exprs = (
        name if name in existing_columns else f"cast(null as {dtype}) as {name}"
        for name, dtype in column_types.items()
    )
    return df.selectExpr(*dict.fromkeys([*keep_columns, *exprs]))


def compute_vector_moments(df: DataFrame) -> DataFrame:
    """Compute the ``mean`` and population ``std`` per ``feature_index`` of ``features``, exact for constant features."""
    is_constant_sql = f"max(value) - min(value) < {CONSTANT_TOLERANCE}"
    return (
        df.select(posexplode_non_empty("features", "feature_index", "value"))
        .groupBy("feature_index")
        .agg(
            F.expr(f"if({is_constant_sql}, min(value), avg(value)) as mean"),
            F.expr(f"if({is_constant_sql}, 0, stddev_pop(value)) as std"),
        )
    )


class Feature(NamedTuple):
    """A numeric column, or a one-hot indicator if ``value`` is set. Standardized if ``mean`` and ``std`` are set."""

    name: str
    column: str
    value: str | None = None
    mean: float | None = None
    std: float | None = None

    @property
    def centre(self) -> float:
        return self.mean or 0.0

    @property
    def divisor(self) -> float:
        """The standard deviation, or 1 if it is zero or unset, so constant features are only centred."""
        return self.std or 1.0


def _scaled_numeric_sql(features: Iterable[Feature]) -> str:
    """Build SQL for an array of scaled numeric columns."""
    exprs = (
        f"(coalesce(double({feature.column}), 0D) - {double_sql(feature.centre)}) / {double_sql(feature.divisor)}"
        for feature in features
    )
    return f"array({', '.join(exprs)})"


def _scaled_indicators_sql(column: str, features: Iterable[Feature]) -> str:
    """Build SQL for an array of a column's scaled indicators, using a single literal to keep the query plan small."""
    levels = [
        {
            "value": feature.value,
            "hit": (1 - feature.centre) / feature.divisor,
            "miss": (0 - feature.centre) / feature.divisor,
        }
        for feature in features
    ]
    levels_sql = f"from_json({text_sql(json.dumps(levels))}, 'array<struct<value: string, hit: double, miss: double>>')"
    return f"transform({levels_sql}, _level -> if({column} = _level.value, _level.hit, _level.miss))"


class Encoder:
    """A fitted feature vector layout, applied identically to any DataFrame without refitting."""

    def __init__(self, features: Sequence[Feature]):
        self.features = list(features)

    @classmethod
    def of(
        cls, numeric_columns: Sequence[str], vocabularies: Mapping[str, Sequence[str]]
    ) -> "Encoder":
        """Create an unscaled encoder with its features sorted by name in code point order."""
        indicators = (
            Feature(f"{column}_{value}", column, value)
            for column, values in vocabularies.items()
            for value in values
        )
        return cls(
            sorted(
                [*(Feature(name, name) for name in numeric_columns), *indicators],
                key=lambda feature: feature.name,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Encoder":
        feature_rows = (
            spark.read.schema(_FEATURE_SCHEMA)
            .parquet(f"{directory}/features")
            .collect()
        )
        return cls([Feature(*row[1:]) for row in sorted(feature_rows)])

    def save(self, spark: SparkSession, directory: str) -> DataFrame:
        """Write ``table`` under the directory and return the materialized DataFrame."""
        return materialize(self.table(spark), f"{directory}/features")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its index, name, source and moments."""
        return create_small_df(
            spark,
            [(index, *feature) for index, feature in enumerate(self.features)],
            _FEATURE_SCHEMA,
        )

    def standardized(self, df: DataFrame) -> "Encoder":
        """Return an encoder with the same layout that scales features to zero mean and unit variance over ``df``."""
        unscaled = Encoder([Feature(*feature[:3]) for feature in self.features])
        moments = {
            index: (mean, std)
            for index, mean, std in compute_vector_moments(
                unscaled.encode(df)
            ).collect()
        }
        return Encoder(
            [
                Feature(*feature[:3], *moments.get(index, ()))
                for index, feature in enumerate(self.features)
            ]
        )

    def encode(self, df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return ``keep_columns`` and ``features``. Null or missing numbers count as 0; unseen values set no indicator."""
        column_types = {
            feature.column: "double" if feature.value is None else "string"
            for feature in self.features
        }
        groups = groupby(
            self.features,
            lambda feature: None if feature.value is None else feature.column,
        )
        arrays = (
            (
                _scaled_indicators_sql(category, group)
                if category
                else _scaled_numeric_sql(group)
            )
            for category, group in groups
        )
        return conform_to_schema(df, column_types, keep_columns).selectExpr(
            *keep_columns, f"concat({', '.join(arrays)}) as features"
        )

    def unscale(self, index_column: str, value_column: str) -> Column:
        """Invert the scaling of ``value_column``, using the feature index in ``index_column``."""
        divisors = double_array(feature.divisor for feature in self.features)
        means = double_array(feature.centre for feature in self.features)
        return F.col(value_column) * F.get(divisors, index_column) + F.get(
            means, index_column
        )
