"""Compare and blend the forecasts of several models: equal weights, top-k ensembles and fitted weights."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.football import YARD_BINS
from playcast.functions.arrow import column_function, to_list_array, to_matrix
from playcast.functions.distributions import (
    compute_crps,
    compute_cdf_errors,
    is_usable_pmf,
)
from playcast.functions.text import position_in_list, text_array
from playcast.operators import forecasts as forecast_ops
from playcast.sources.folders import materialize
from playcast.sources.small import collect_at_most, create_small_df

# Model comparisons collect one forecast per model into a single row, so the model count must be bounded.
MAX_MODELS = 2_000

# Collecting the forecasts of this many models produces a row of about 400 kB.
MAX_COLLECTED_MODELS = 256

# Weights are optimized until their score is provably within this relative tolerance of the minimum.
WEIGHT_TOLERANCE = 1e-6


def _collect_forecasts_by_play(forecasts: DataFrame, model_col: str) -> DataFrame:
    """Collect each play's valid ``forecasts``, sorted by ``model_col``. Deduplicates before the single shuffle."""
    forecasts_agg = F.expr(
        f"sort_array(collect_set(struct({model_col}, pmf))) as forecasts"
    )
    return forecasts.filter(is_usable_pmf("pmf")).groupBy("play_id").agg(forecasts_agg)


@column_function("array<double>")
def _average_pmf_lists(pmfs: pa.Array) -> pa.Array:
    counts = pmfs.value_lengths().to_numpy()
    sums = np.add.reduceat(
        to_matrix(pmfs.flatten(), YARD_BINS), np.cumsum(counts) - counts
    )
    return to_list_array(sums / counts[:, None])


def mean_pmf(
    forecasts: DataFrame, max_collected_models: int = MAX_COLLECTED_MODELS
) -> DataFrame:
    """Return the element-wise mean ``pmf`` of each play's valid forecasts, and their count ``n_models``.

    With at most ``max_collected_models`` models, a play's forecasts are collected into one row and averaged.
    Otherwise they are summed incrementally, which costs a second shuffle but never holds them in memory together.
    """
    if forecasts.select("model_name").distinct().count() <= max_collected_models:
        return _collect_forecasts_by_play(forecasts, "model_name").select(
            "play_id",
            F.size("forecasts").alias("n_models"),
            _average_pmf_lists("forecasts.pmf").alias("pmf"),
        )
    sum_exprs = ", ".join(f"sum(pmf[{i}])" for i in range(YARD_BINS))
    by_play = forecast_ops.usable(forecasts).groupBy("play_id")
    return by_play.agg(
        F.expr("int(count(*)) as n_models"), F.expr(f"array({sum_exprs}) as sums")
    ).selectExpr(
        "play_id", "n_models", "transform(sums, total -> total / n_models) as pmf"
    )


def _join_forecasts_to_labels(
    forecasts: DataFrame, truths: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return ``yards`` and the valid ``forecasts`` of each labeled play. ``place`` is the zero-based model index."""
    indexed_df = forecasts.withColumn(
        "place", position_in_list("model_name", models) - 1
    ).filter("place >= 0")
    return (
        _collect_forecasts_by_play(indexed_df, "place")
        .join(truths, "play_id")
        .select("yards", "forecasts")
    )


def _unpack_forecast_batch(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch from ``_join_forecasts_to_labels`` into each forecast's row index, model index and pmf."""
    forecasts = batch["forecasts"].flatten()
    row_idx = batch["forecasts"].value_parent_indices().to_numpy()
    return (
        row_idx,
        forecasts.field("place").to_numpy(),
        to_matrix(forecasts.field("pmf"), YARD_BINS),
    )


def size_curve(
    forecasts: DataFrame, truths: DataFrame, max_models: int = MAX_MODELS
) -> DataFrame:
    """Return the CRPS of the equal-weight blend of the top ``n_models``, for every ensemble size."""
    ranking_df = forecast_ops.best_models(
        forecast_ops.mean_scores(forecast_ops.score(forecasts, truths)), max_models + 1
    )
    models = [
        row.model_name
        for row in sorted(collect_at_most(ranking_df, max_models, "models"))
    ]

    def score_blends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        play_counts = np.zeros(len(models), np.int64)
        crps_sums = np.zeros(len(models))
        for batch in batches:
            row_idx, model_idx, pmfs = _unpack_forecast_batch(batch)
            pmf_sums = np.zeros((len(batch), YARD_BINS))
            model_counts = np.zeros((len(batch), 1))
            for rank in range(len(models)):
                model_mask = model_idx == rank
                pmf_sums[row_idx[model_mask]] += pmfs[model_mask]
                model_counts[row_idx[model_mask]] += 1
                covered = np.flatnonzero(model_counts)
                play_counts[rank] += len(covered)
                crps_sums[rank] += compute_crps(
                    pmf_sums[covered] / model_counts[covered],
                    batch["yards"].to_numpy()[covered],
                ).sum()
        yield pa.record_batch(
            {
                "n_models": np.arange(len(models), dtype=np.int32) + 1,
                "plays": play_counts,
                "total": crps_sums,
            }
        )

    partial_sums_df = _join_forecasts_to_labels(forecasts, truths, models).mapInArrow(
        score_blends, "n_models int, plays bigint, total double"
    )
    curve_df = partial_sums_df.groupBy("n_models").agg(
        F.expr("sum(plays) as plays"), F.expr("sum(total) / sum(plays) as crps")
    )
    added_model = F.get(text_array(models), F.col("n_models") - 1).alias("added_model")
    return curve_df.select("n_models", added_model, "plays", "crps")


def head_to_head(
    forecasts: DataFrame, truths: DataFrame, max_models: int = MAX_MODELS
) -> DataFrame:
    """For each pair of models, return their mean CRPS on shared plays, the mean difference and its standard error.

    A play's scores are collected into one row. The exploded pairs are aggregated map-side and are never shuffled.
    """
    scores_df = materialize(forecast_ops.score(forecasts, truths))
    collect_at_most(scores_df.select("model_name").distinct(), max_models, "models")
    play_scores_df = scores_df.groupBy("play_id").agg(
        F.expr("sort_array(collect_list(struct(model_name, crps))) as scores")
    )
    pairs_df = play_scores_df.selectExpr(
        "scores", "posexplode(scores) as (place, a)"
    ).selectExpr("a", "explode(slice(scores, place + 2, size(scores))) as b")
    return pairs_df.groupBy(
        F.expr("a.model_name as model_a"), F.expr("b.model_name as model_b")
    ).agg(
        F.count("*").alias("plays"),
        F.avg("a.crps").alias("crps_a"),
        F.avg("b.crps").alias("crps_b"),
        F.expr("avg(a.crps - b.crps) as mean_difference"),
        F.expr("stddev_samp(a.crps - b.crps) / sqrt(count(*)) as std_error"),
    )


def minimize_quadratic_on_simplex(
    gram: np.ndarray, tolerance: float = WEIGHT_TOLERANCE
) -> np.ndarray:
    """Find non-negative weights that sum to 1 and minimize ``w @ gram @ w``, using pairwise Frank-Wolfe steps.

    Each step moves weight from the active model with the largest gradient to the model with the smallest. The
    duality gap bounds the distance to the optimum, so using it as the stopping criterion guarantees the tolerance.
    """
    weights = np.zeros(len(gram))
    weights[gram.diagonal().argmin()] = 1.0
    while True:
        gradient = gram @ weights
        objective = weights @ gradient
        toward = gradient.argmin()
        away = np.where(weights > 0, gradient, -np.inf).argmax()
        if 2 * (objective - gradient[toward]) <= tolerance * objective:
            return weights / weights.sum()
        curvature = gram[toward, toward] - 2 * gram[toward, away] + gram[away, away]
        step_size = (
            min(weights[away], (gradient[away] - gradient[toward]) / curvature)
            if curvature > 0
            else weights[away]
        )
        weights[toward] += step_size
        weights[away] -= step_size


def fit_weights(
    forecasts: DataFrame, truths: DataFrame, max_models: int = MAX_MODELS
) -> DataFrame:
    """Fit the model weights that minimize the CRPS of the blended CDF on the plays that every model forecast.

    The CRPS is a quadratic form in the weights. One pass computes the Gram matrix of the models' errors,
    and the optimization then runs on the driver using only that small matrix.
    """
    model_names_df = (
        forecasts.filter(is_usable_pmf("pmf")).select("model_name").distinct()
    )
    models = sorted(
        name for (name,) in collect_at_most(model_names_df, max_models, "models")
    )
    n_models = len(models)

    def sum_error_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_plays = 0
        products = np.zeros((n_models, n_models))
        for batch in filter(len, batches):
            row_idx, model_idx, pmfs = _unpack_forecast_batch(batch)
            pmfs_by_model = pmfs[np.lexsort((row_idx, model_idx))].reshape(
                n_models, len(batch), YARD_BINS
            )
            errors = compute_cdf_errors(
                pmfs_by_model, batch["yards"].to_numpy()
            ).reshape(n_models, -1)
            n_plays = n_plays + len(batch)
            products = products + errors @ errors.T / YARD_BINS
        if n_plays:
            yield pa.record_batch({"plays": [n_plays], "products": [products.ravel()]})

    complete_plays_df = _join_forecasts_to_labels(forecasts, truths, models).filter(
        f"size(forecasts) = {n_models}"
    )
    partial_sums_df = complete_plays_df.mapInArrow(
        sum_error_products, "plays bigint, products array<double>"
    )
    by_cell = partial_sums_df.selectExpr(
        "plays", "posexplode(products) as (cell, product)"
    ).groupBy("cell")
    cell_means = sorted(
        by_cell.agg(F.sum("plays"), F.expr("sum(product) / sum(plays)")).collect()
    )
    rows = []
    if cell_means:
        n_plays = cell_means[0][1]
        gram = np.reshape([mean for _, _, mean in cell_means], (n_models, n_models))
        weights = minimize_quadratic_on_simplex(gram)
        blend_scores = gram.mean(), weights @ gram @ weights
        rows = [
            (model, weights[i], n_plays, gram[i, i], *blend_scores)
            for i, model in enumerate(models)
        ]
    schema = "model_name string, weight double, plays bigint, model_crps double, equal_crps double, blend_crps double"
    return create_small_df(forecasts.sparkSession, rows, schema)
