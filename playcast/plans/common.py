"""Helpers shared by several queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from playcast.jobs import training
from playcast.operators.lookups import Lookups
from playcast.operators.matrix import TooFewPlaysError
from playcast.session import Query
from playcast.sources.folders import make_unique_path
from playcast.sources.inputs import Inputs
from playcast.sources.small import create_small_df

DELIVERY_FORECAST_SCHEMA = "batch_id bigint, play_id bigint, cdf array<double>"


def build_lookups(inputs: Inputs) -> Lookups:
    """Build the lookups from the historical tracking data. Each one is computed lazily."""
    return Lookups.learn(inputs.tracking, inputs.team_aliases, inputs.turf_types)


def train_and_save_ensemble(inputs: Inputs) -> str:
    """Train the ensemble on the historical tracking data and return the path of the saved model."""
    model_path = make_unique_path(inputs.spark, "model")
    training.train_ensemble(inputs.tracking, build_lookups(inputs), model_path)
    return model_path


def empty_if_too_few_plays(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame when its training job raises ``TooFewPlaysError``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except TooFewPlaysError:
                return create_small_df(spark, [], schema)

        return wrapper

    return decorator
