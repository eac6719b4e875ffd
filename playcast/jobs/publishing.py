"""Jobs that publish blended forecasts from external models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.distributions import cumulative
from playcast.operators.blending import mean_pmf
from playcast.operators.forecasts import best_models, mean_scores, score
from playcast.operators.results import get_ground_truth
from playcast.sources.forecast_files import read_forecast_files, write_forecast_files
from playcast.sources.tables import overwrite_table

TOP_MODEL_COUNT = 5


def _blend_to_cdf(forecasts_df: DataFrame) -> DataFrame:
    return mean_pmf(forecasts_df).select(
        "play_id", "n_models", cumulative("pmf").alias("cdf")
    )


def write_best_blend(
    forecasts_df: DataFrame,
    results_df: DataFrame,
    output: str,
    top_k: int = TOP_MODEL_COUNT,
) -> DataFrame:
    """Write the ``top_k`` best models to ``<output>/models``, then write and return their blended forecast per play."""
    top_models_df = overwrite_table(
        best_models(
            mean_scores(score(forecasts_df, get_ground_truth(results_df))), top_k
        ),
        f"{output}/models",
    )
    top_forecasts_df = forecasts_df.join(
        F.broadcast(top_models_df), "model_name", "left_semi"
    )
    return overwrite_table(_blend_to_cdf(top_forecasts_df), f"{output}/forecasts")


def publish_mean_forecasts(forecasts_df: DataFrame, path: str) -> DataFrame:
    """Publish the blend of all models as CSV, and return the forecasts read back from those files."""
    write_forecast_files(_blend_to_cdf(forecasts_df), path)
    return read_forecast_files(forecasts_df.sparkSession, path)
