"""Queries that validate, score, blend and publish forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.distributions import cumulative
from playcast.functions.numbers import posexplode_non_empty
from playcast.functions.text import text_array
from playcast.jobs import publishing
from playcast.operators import blending, forecasts
from playcast.operators.grouping import join_skewed
from playcast.operators.results import get_latest_situation, get_ground_truth
from playcast.session import query
from playcast.sources import forecast_files
from playcast.sources.folders import make_unique_path
from playcast.sources.inputs import Inputs
from playcast.sources.schemas import PLAY_KEY


@query
def validate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts by status: wrong shape, incomplete, negative, not normalized, or valid."""
    return forecasts.count_defects(Inputs(spark, data_dir).forecasts)


@query
def pmf_to_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable forecast from a PMF to a CDF over yards gained."""
    usable_df = forecasts.usable(Inputs(spark, data_dir).forecasts)
    return usable_df.select(*forecasts.FORECAST_KEY, cumulative("pmf").alias("cdf"))


@query
def crps_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable forecast's CRPS against the play's result, to find a model's largest errors."""
    inputs = Inputs(spark, data_dir)
    return forecasts.score(inputs.forecasts, get_ground_truth(inputs.results)).select(
        *forecasts.FORECAST_KEY, "yards", "crps"
    )


@query
def crps_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean continuous ranked probability score (CRPS). Lower is better."""
    return forecasts.mean_scores(crps_by_play(spark, data_dir))


@query
def crps_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean CRPS by down and formation, both taken from the play's latest delivery."""
    situations_df = get_latest_situation(
        Inputs(spark, data_dir).feed, "down", "offense_formation"
    )
    joined_df = join_skewed(
        crps_by_play(spark, data_dir), situations_df, PLAY_KEY, "left"
    )
    return forecasts.mean_scores(joined_df, "down", "offense_formation")


@query
def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five models by mean CRPS."""
    return forecasts.best_models(
        crps_by_model(spark, data_dir), publishing.TOP_MODEL_COUNT
    )


@query
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their common plays, to distinguish a real lead from noise or easier plays."""
    inputs = Inputs(spark, data_dir)
    return blending.head_to_head(inputs.forecasts, get_ground_truth(inputs.results))


@query
def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all usable forecasts for each play."""
    return blending.mean_pmf(Inputs(spark, data_dir).forecasts)


@query
def best_five_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five models and the CDF of their mean forecast for each play."""
    inputs = Inputs(spark, data_dir)
    return publishing.write_best_blend(
        inputs.forecasts, inputs.results, make_unique_path(spark, "best-models")
    )


@query
def write_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each play's mean forecast as a CSV line and return the published values in long format."""
    published_df = publishing.publish_mean_forecasts(
        Inputs(spark, data_dir).forecasts, make_unique_path(spark, "published")
    )
    exploded_df = published_df.select(
        "play_id", posexplode_non_empty("cdf", "place", "chance")
    )
    column_name = F.get(text_array(forecast_files.YARD_COLUMNS), "place").alias(
        "column_name"
    )
    return exploded_df.select(
        "play_id", column_name, F.col("chance").alias("probability")
    )


@query
def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mean forecast of the top k models for increasing k, to help choose the ensemble size."""
    inputs = Inputs(spark, data_dir)
    return blending.size_curve(inputs.forecasts, get_ground_truth(inputs.results))


@query
def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model weights that optimize the blend's score, and compare the result with equal weights."""
    inputs = Inputs(spark, data_dir)
    return blending.fit_weights(inputs.forecasts, get_ground_truth(inputs.results))


@query
def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed frequencies in ten probability bins."""
    inputs = Inputs(spark, data_dir)
    return forecasts.calibration(inputs.forecasts, get_ground_truth(inputs.results))


@query
def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forecast as three quantiles and the probabilities of a loss and of a first down."""
    inputs = Inputs(spark, data_dir)
    return forecasts.summarize(
        inputs.forecasts, get_latest_situation(inputs.feed, "distance")
    )
