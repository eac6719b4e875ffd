"""Test forecast scoring and blending."""

from itertools import product

import numpy as np
import pytest

from playcast.functions.distributions import cumulative
from playcast.operators import blending
from playcast.plans.forecasts import fit_blend_weights
from playcast.sources.folders import materialize
from playcast.sources.schemas import MODEL_FORECASTS, to_ddl
from playcast.sources.small import create_small_df
from tests.builders import make_forecast, make_df, pmf
from tests.compare import run_named_statement


def make_ground_truth_df(spark, yards_by_play):
    return create_small_df(spark, yards_by_play.items(), "play_id bigint, yards int")


def test_clipping_does_not_affect_running_sum(spark):
    forecasts_df = make_df(
        spark,
        [make_forecast(1, "m", {-99: 0.25, -98: 1.0, -97: -0.5})],
        MODEL_FORECASTS,
    )
    assert forecasts_df.select(cumulative("pmf")).first()[0][:4] == [
        0.25,
        1.0,
        0.75,
        0.75,
    ]


@pytest.mark.parametrize(
    ("gathered_models", "shuffles"), [(3, 1), (2, 2)], ids=["gathered", "summed"]
)
def test_mean_pmf_deduplicates_across_partitions_and_skips_invalid_forecasts(
    spark, capsys, gathered_models, shuffles
):
    rows = [(1, "a", pmf({0: 1.0}))] * 40 + [
        (1, "b", pmf({0: 0.5, 2: 1.0})),
        (1, "c", None),
        (2, "c", [1.0]),
    ]
    rows += [(play_id, "a", pmf({7: 0.3})) for play_id in range(3, 600)] * 2
    forecasts_df = materialize(
        create_small_df(spark, rows, to_ddl(MODEL_FORECASTS)).repartition(4)
    )
    means_df = blending.mean_pmf(forecasts_df, gathered_models)
    means_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    single_model_rows = [(play_id, 1, pmf({7: 0.3})) for play_id in range(3, 600)]
    assert sorted(means_df.collect()) == [
        (1, 2, pmf({0: 0.75, 2: 0.5})),
        *single_model_rows,
    ]


def test_fitted_weights_minimize_crps(spark, tiny_dir):
    weight_rows = sorted(fit_blend_weights(spark, tiny_dir).collect())
    cdfs = {
        (row["play_id"], row["model_name"]): row["cdf"]
        for row in run_named_statement("pmf_to_cdf", tiny_dir).to_pylist()
    }
    errors = np.array(
        [
            [
                np.array(cdfs[truth["play_id"], row.model_name])
                - (truth["yards"] <= np.arange(-99, 100))
                for row in weight_rows
            ]
            for truth in run_named_statement("truths", tiny_dir).to_pylist()
            if all((truth["play_id"], row.model_name) in cdfs for row in weight_rows)
        ]
    )

    def compute_crps(weights):
        return np.mean(np.einsum("m,pmn->pn", weights, errors) ** 2)

    weights = np.array([row.weight for row in weight_rows])
    one_hot_weights = np.eye(len(weight_rows))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert [row.model_crps for row in weight_rows] == pytest.approx(
        [compute_crps(one_hot) for one_hot in one_hot_weights]
    )
    assert weight_rows[0][-2:] == pytest.approx(
        (compute_crps(one_hot_weights.mean(axis=0)), compute_crps(weights))
    )
    assert weight_rows[0].plays == len(errors)
    for one_hot, step in product(one_hot_weights, (1e-3, 1e-2, 0.1, 1)):
        assert compute_crps(weights) <= compute_crps(
            (1 - step) * weights + step * one_hot
        ) * (1 + 1e-6)


@pytest.mark.parametrize(
    ("gram", "lowest"),
    [
        ([[2.0]], 2),
        ([[1, 1], [1, 1]], 1),
        ([[3, 0], [0, 0]], 0),
        ([[1, 0, 1], [0, 3, 0], [1, 0, 1]], 0.75),
    ],
    ids=["one model", "twins", "a perfect model", "twins and another"],
)
def test_weights_for_degenerate_models(gram, lowest):
    weights = blending.minimize_quadratic_on_simplex(np.array(gram, float))
    assert weights @ gram @ weights == pytest.approx(lowest)


def test_weights_are_empty_when_no_play_is_covered_by_all_models(spark, empty_dir):
    forecasts_df = make_df(
        spark,
        [make_forecast(1, "a", {0: 1.0}), make_forecast(2, "b", {0: 1.0})],
        MODEL_FORECASTS,
    )
    assert (
        blending.fit_weights(
            forecasts_df, make_ground_truth_df(spark, {1: 0, 2: 0})
        ).count()
        == 0
    )
    assert fit_blend_weights(spark, empty_dir).count() == 0
