"""Test reports against hand-computed results on a small synthetic dataset, and check the tables that queries save."""

from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playcast.cli import get_named_queries
from playcast.operators import audits, blending
from playcast.operators.encoding import Encoder
from playcast.operators.results import get_ground_truth
from playcast.sources.exports import HEADER
from playcast.sources.inputs import Inputs
from playcast.sources.tables import StoredTable
from tests.builders import (
    LINEUP,
    make_csv_line,
    make_delivery,
    make_forecast,
    make_df,
    make_play,
    result,
    update_player,
)
from tests.compare import TABLES

ROWS = {
    "tracking": [
        *make_play(1, yards=2, distance=4),
        *make_play(2, yards=2, distance=8, stadium_type="Dome"),
        *update_player(make_play(3, yards=11, distance=8), 5, down=2),
        *make_play(4, yards=5, distance=4, defenders_in_box=None),
        make_play(4, yards=5, distance=4, defenders_in_box=None)[-1],
    ],
    "tracking_feed": [
        *make_delivery(1, make_play(10, distance=3)),
        *make_delivery(2, make_play(11, distance=13)),
    ],
    "tracking_csv": [
        {"line_id": line_id, "file_name": "a", "line_text": line}
        for line_id, line in enumerate(
            [
                HEADER,
                make_csv_line(down="2.5"),
                make_csv_line(down="NA", season="next"),
                "cut,short",
            ]
        )
    ],
    "play_results": [result(1, 10, 2), result(2, 11, 4)],
    "model_forecasts": [
        *[make_forecast(10, "sure", {2: 1.0})] * 2,
        make_forecast(11, "sure", {2: 1.0}),
        *(make_forecast(play_id, "torn", {-2: 0.25, 4: 0.75}) for play_id in (10, 11)),
        make_forecast(10, "wild", {12: 1.0}),
    ],
    "team_aliases": [{"alias_code": "BBB", "team_code": "BBB"}],
    "turf_types": [{"turf": "Grass", "surface": "Natural"}],
}


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("by-hand")
    for name in TABLES:
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(ROWS[name], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def report(spark, data_dir):
    return lambda name: sorted(
        get_named_queries()[name](spark, data_dir).collect(), key=str
    )


@pytest.fixture
def saved_by(spark, report):
    """Return a function that runs a query and returns the directory it created with the given prefix."""

    def run_and_get_output_dir(query_name, prefix):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_dirs = set(checkpoint_dir.glob(f"{prefix}-*"))
        report(query_name)
        (output_dir,) = set(checkpoint_dir.glob(f"{prefix}-*")) - existing_dirs
        return str(output_dir)

    return run_and_get_output_dir


def test_validate_plays_flags_inconsistent_and_duplicate_rows(report):
    assert report("validate_plays") == [
        (1, 22, 22, 0, 1, 11, 11, 0, True),
        (2, 22, 22, 0, 1, 11, 11, 0, True),
        (3, 22, 22, 0, 1, 11, 11, 1, False),
        (4, 23, 22, 1, 1, 11, 12, 0, False),
    ]


@pytest.mark.parametrize("oversized_rows", [0, 22, 1_000])
def test_audit_handles_edge_cases_regardless_of_oversized_threshold(
    spark, monkeypatch, oversized_rows
):
    monkeypatch.setattr(audits, "_OVERSIZED_PLAY_ROWS", oversized_rows)
    rows = [
        *make_play(None),
        *make_play(1, player_id=None, team=None, turf=None),
        *make_play(2) * 2,
        *make_play(3, x=None, humidity=0.0),
        make_play(3, x=nan, humidity=-0.0)[0],
        make_play(3, x=1.0, humidity=0.0)[0],
        *update_player(make_play(4, turf=""), 5, turf=None, down=2, temperature=nan),
        *make_play(5),
    ]
    assert sorted(audits.audit_plays(make_df(spark, rows)).collect()) == [
        (1, 22, 0, 0, 0, 0, 0, 0, False),
        (2, 44, 22, 22, 2, 22, 22, 0, False),
        (3, 24, 22, 1, 3, 13, 11, 0, False),
        (4, 22, 22, 0, 1, 11, 11, 3, False),
        (5, 22, 22, 0, 1, 11, 11, 0, True),
    ]
    assert audits.audit_plays(make_df(spark, [])).collect() == []


def test_rusher_summary_aggregates_per_rusher(report):
    assert report("rusher_summary") == [
        (0, 4, 4, 20, 5, 3.5, 1, pytest.approx((44 * 5 + 6.25) / 45))
    ]


def test_yards_distribution_is_computed_per_situation(report):
    assert report("yards_distribution") == [
        (1, 7, 11, 1, 1 / 3, 1),
        (1, 7, 2, 2, 2 / 3, 2 / 3),
        (1, None, 5, 1, 1, 1),
    ]


def test_unmapped_labels_lists_only_values_without_a_mapping_rule(report):
    assert report("unmapped_labels") == [("stadium_type", "Dome", 22, 1)]


def test_single_value_widens_inferred_column_type(report):
    types = {row.column_name: row[1:] for row in report("infer_csv_types")}
    assert (types["down"], types["season"]) == (
        (1, 0, 1, 0, "double"),
        (0, 1, 0, 1, "string"),
    )
    assert (types["yards"], types["wind_speed"]) == (
        (0, 2, 0, 0, "bigint"),
        (0, 2, 0, 0, "string"),
    )


def test_feature_drift_is_scaled_by_training_stddev(report):
    drift = {row.feature: row[2:] for row in report("feature_drift")}
    assert (drift["distance"], drift["season"]) == (pytest.approx((1, 2.5)), (0, 0))


def test_feature_correlations_cover_feature_pairs_and_yards(report):
    correlations = {row[:2]: row.correlation for row in report("feature_correlations")}
    assert correlations["distance", "yards"] == pytest.approx(12 / (16 * 54) ** 0.5)
    assert correlations[
        "defense_defenders_in_box", "offense_defenders_in_box"
    ] == pytest.approx(1)
    assert correlations["season", "yards"] is None


def test_forecast_summary_computes_statistics_per_forecast(report):
    assert report("forecast_summary")[:2] == [
        (10, "sure", 2, 2, 2, 0, 3, 0),
        (10, "torn", -2, 4, 4, 0.25, 3, 0.75),
    ]


def test_ensemble_size_curve_starts_with_best_model(report):
    curve = [(*row[:3], 199 * row.crps) for row in report("ensemble_size_curve")]
    assert curve[:2] == [
        (1, "torn", 2, pytest.approx(0.875)),
        (2, "sure", 2, pytest.approx((22 + 54) / 128)),
    ]


def test_compare_models_uses_only_shared_plays(report):
    sure_vs_torn, sure_vs_wild, _ = report("compare_models")
    assert [199 * value for value in sure_vs_torn[3:]] == pytest.approx(
        [1, 0.875, 0.125, 1.5]
    )
    assert sure_vs_wild == (
        "sure",
        "wild",
        1,
        0,
        pytest.approx(10 / 199),
        pytest.approx(-10 / 199),
        None,
    )


@pytest.mark.parametrize(
    "compare", [blending.size_curve, blending.fit_weights, blending.head_to_head]
)
def test_exceeding_max_models_raises_instead_of_truncating(spark, data_dir, compare):
    inputs = Inputs(spark, data_dir)
    with pytest.raises(ValueError, match="more than 2 models"):
        compare(inputs.forecasts, get_ground_truth(inputs.results), max_models=2)


def test_vocabularies_and_feature_order_are_saved(spark, saved_by):
    vocabularies = Encoder.load(spark, saved_by("one_hot", "vocabularies")).features
    assert [feature.value for feature in vocabularies] == [
        "SHOTGUN",
        *sorted(set(LINEUP)),
    ]
    names = [
        feature.name
        for feature in Encoder.load(
            spark, saved_by("assemble_features", "layout")
        ).features
    ]
    assert (
        names == sorted(names)
        and len(names) == 128 + 3
        and "rusher_position_RB" in names
    )


def test_best_models_are_saved_with_scores(spark, saved_by):
    models = (
        StoredTable(spark, f"{saved_by('best_five_forecast', 'best-models')}/models")
        .read()
        .collect()
    )
    scores = [(row.model_name, round(199 * row.crps, 9)) for row in sorted(models)]
    assert scores == [("torn", 0.875), ("sure", 1), ("wild", 10)]


def test_each_side_is_saved_with_prefixed_columns(spark, saved_by):
    output_dir = saved_by("split_sides", "sides")
    for side, expected_count in (("offense", 44), ("defense", 45)):
        side_df = StoredTable(spark, f"{output_dir}/{side}").read()
        assert side_df.count() == expected_count and f"{side}_speed" in side_df.columns
        assert all(name.startswith(f"{side}_") for name in side_df.columns)
