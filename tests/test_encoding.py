import random

import numpy as np
import pytest

from playcast.operators import encoding
from playcast.operators.encoding import Encoder
from playcast.operators.folds import with_folds
from playcast.sources.small import create_small_df

SCHEMA = "rising int, level double, kind string"


@pytest.fixture(scope="module")
def history(spark):
    return create_small_df(
        spark, [(1, 0.1, "a"), (2, 0.1, "B"), (3, 0.1, None)], SCHEMA
    )


@pytest.fixture(scope="module")
def encoder(history):
    return Encoder.of(
        ["rising", "level"], encoding.fit_vocabularies(history, ["kind"])
    ).standardized(history)


def collect_feature_vectors(encoder, df):
    return np.array([row.features for row in encoder.encode(df).collect()])


def test_features_are_sorted_by_name_and_scaled_by_population_stddev(encoder, history):
    assert [feature.name for feature in encoder.features] == [
        "kind_B",
        "kind_a",
        "level",
        "rising",
    ]
    scaled = collect_feature_vectors(encoder, history)
    assert scaled[:, 3] == pytest.approx([-1.224745, 0, 1.224745])
    assert scaled[:, 2].tolist() == [0, 0, 0]


def test_unseen_categories_and_missing_columns_are_encoded_like_nulls(spark, encoder):
    null_vectors = collect_feature_vectors(
        encoder, create_small_df(spark, [(2, None, None)], SCHEMA)
    )
    assert null_vectors[0] == pytest.approx([-(0.5**0.5), -(0.5**0.5), -0.1, 0])
    assert (
        collect_feature_vectors(
            encoder, create_small_df(spark, [(2, 0.0, "new")], SCHEMA)
        )
        == null_vectors
    ).all()
    assert (
        collect_feature_vectors(
            encoder, create_small_df(spark, [(9, 2)], "unexpected int, rising int")
        )
        == null_vectors
    ).all()


def test_one_hot_encodes_high_cardinality_column(spark):
    df = spark.range(3_000).selectExpr("id", "lpad(string(id), 4, '0') as kind")
    encoded_df = Encoder.of([], encoding.fit_vocabularies(df, ["kind"])).encode(
        df, ["id"]
    )
    assert (
        encoded_df.filter(
            "size(features) = 3000 and array_position(features, 1D) = id + 1"
        ).count()
        == 3_000
    )


def test_encoder_save_load_round_trip(spark, encoder, tmp_path):
    encoder.save(spark, str(tmp_path))
    assert Encoder.load(spark, str(tmp_path)).features == encoder.features


def test_exceeding_cardinality_limit_raises_instead_of_truncating(history, configure):
    configure({encoding.MAX_CATEGORY_VALUES_SETTING: "1"})
    assert len(encoding.fit_vocabularies(history, ["kind"], max_values=100)["kind"]) > 1
    with pytest.raises(ValueError, match="more than 1 distinct values in kind"):
        encoding.fit_vocabularies(history, ["kind"])


@pytest.mark.parametrize("plays", [0, 1, 7, 10, 23, 60_001])
def test_folds_are_contiguous_and_balanced(spark, plays):
    rng = random.Random(plays)
    keys = [
        2**63 - 1 - i if i % 3 else -(i**3) for i in rng.sample(range(plays), plays)
    ]
    folds_df = with_folds(
        create_small_df(spark, [[key] for key in keys], "key bigint").repartition(5),
        "key",
    )
    expected_folds = np.array_split(np.array(sorted(keys), np.int64), 10)
    assert dict(folds_df.collect()) == {
        key: fold
        for fold, fold_keys in enumerate(expected_folds)
        for key in fold_keys.tolist()
    }
