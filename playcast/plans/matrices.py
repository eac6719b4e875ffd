"""Queries that convert plays into model inputs: feature vectors, targets and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.distributions import point_mass, yard_bin
from playcast.functions.text import text_array
from playcast.jobs.features import write_training_matrix, materialize_training_plays
from playcast.jobs.model import Model
from playcast.operators import encoding, matrix
from playcast.operators.correlations import correlate_features
from playcast.operators.folds import DEFAULT_NUM_FOLDS, with_folds
from playcast.operators.outcomes import play_outcomes
from playcast.operators.plays import flatten_array_columns
from playcast.plans.common import build_lookups
from playcast.plans.plays import distinct_outcomes
from playcast.session import query
from playcast.sources.folders import materialize, make_unique_path, scratch_folder
from playcast.sources.inputs import Inputs
from playcast.sources.schemas import DELIVERY_KEY


def _fit_and_encode_feed(inputs: Inputs) -> tuple[encoding.Encoder, DataFrame]:
    """Fit the lookups and encoder on the history, save and reload them, and use them to encode the feed."""
    spark = inputs.spark
    model_path = make_unique_path(inputs.spark, "encoding")
    with scratch_folder(spark, "plays") as scratch_path:
        plays_df = materialize_training_plays(
            inputs.tracking, build_lookups(inputs).save(model_path), scratch_path
        )
        matrix.fit_encoder(plays_df).save(spark, model_path)
    model = Model(spark, model_path)
    return model.encoder, model.encoder.encode(
        flatten_array_columns(model.plays(inputs.feed)), DELIVERY_KEY
    )


@query
def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save formation and position vocabularies from the history, then one-hot encode each feed row."""
    inputs = Inputs(spark, data_dir)
    vector_columns = {
        "offense_formation": "formation_vector",
        "player_position": "position_vector",
    }
    vocabularies = encoding.fit_vocabularies(inputs.tracking, list(vector_columns))
    encoding.Encoder.of([], vocabularies).save(
        spark, make_unique_path(spark, "vocabularies")
    )
    indicators = (
        encoding.one_hot_encode(src, vocabularies[src]).alias(dst)
        for src, dst in vector_columns.items()
    )
    return inputs.feed.select(*DELIVERY_KEY, "player_id", *vector_columns, *indicators)


@query
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training play's unscaled feature vector and save the feature order."""
    inputs = Inputs(spark, data_dir)
    plays_df = materialize_training_plays(inputs.tracking, build_lookups(inputs))
    encoder = matrix.build_unscaled_encoder(plays_df)
    encoder.save(spark, make_unique_path(spark, "layout"))
    return encoder.encode(plays_df, ["play_id", "yards"])


@query
def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, and return each feature's index, name, mean, standard deviation and divisor."""
    inputs = Inputs(spark, data_dir)
    with scratch_folder(spark, "plays") as scratch_path:
        plays_df = materialize_training_plays(
            inputs.tracking, build_lookups(inputs), scratch_path
        )
        encoder_df = matrix.fit_encoder(plays_df).save(
            spark, make_unique_path(spark, "encoding")
        )
    fitted_df = encoder_df.filter("mean is not null")
    return fitted_df.selectExpr(
        "feature_index", "feature", "mean", "std", "if(std = 0, 1, std) as divisor"
    )


@query
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the features with each other and with yards gained, to detect redundancy and target leakage."""
    inputs = Inputs(spark, data_dir)
    return correlate_features(
        materialize_training_plays(inputs.tracking, build_lookups(inputs))
    )


@query
def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each training play's scaled features, target and fold, along with the fitted encoding state."""
    inputs = Inputs(spark, data_dir)
    return write_training_matrix(
        inputs.tracking, build_lookups(inputs), make_unique_path(spark, "matrix")
    )


@query
def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feed delivery's feature vector, using the feature order and scaling from training."""
    _, vectors_df = _fit_and_encode_feed(Inputs(spark, data_dir))
    return vectors_df


@query
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed feature's mean and standard deviation on the training scale; 0 and 1 indicate no drift."""
    encoder, vectors_df = _fit_and_encode_feed(Inputs(spark, data_dir))
    name = F.get(
        text_array(
            feature.name for feature in encoder.features if feature.mean is not None
        ),
        "feature_index",
    )
    drift_df = (
        encoding.compute_vector_moments(vectors_df)
        .filter(name.isNotNull())
        .select("feature_index", name, "mean", "std")
    )
    return drift_df.toDF("feature_index", "feature", "mean_shift", "spread_ratio")


@query
def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each play's yards as a bin index and as a one-hot target distribution."""
    yards = F.col("yards")
    return distinct_outcomes(spark, data_dir).withColumns(
        {"bin_index": yard_bin(yards), "target": point_mass(yards)}
    )


@query
def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all plays into ten contiguous folds, ordered by play ID."""
    return with_folds(
        materialize(Inputs(spark, data_dir).tracking.select("play_id").distinct()),
        "play_id",
    )


@query
def histogram_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's CRPS using the out-of-fold yards histogram, as a baseline for the models."""
    plays_df = with_folds(
        materialize(play_outcomes(Inputs(spark, data_dir).tracking)), "play_id"
    )
    crps = matrix.out_of_fold_histogram_crps(
        matrix.count_outcomes(plays_df, DEFAULT_NUM_FOLDS)
    )
    fold_scores_df = plays_df.groupBy("fold").agg(
        F.count("*").alias("plays"), F.avg(crps).alias("crps")
    )
    return fold_scores_df.selectExpr("*", "avg(crps) over () as mean_crps")
