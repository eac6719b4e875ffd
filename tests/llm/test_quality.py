import random
import re

import numpy as np
import pyarrow as pa
import pytest

from playcast.llm.attention import ForwardPass, Training, initialize_weights
from playcast.llm.passage_features import Bags, extract_passage_features
from playcast.llm.quality import (
    QualityModel,
    SampleLimits,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from playcast.sources.small import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, corpus, generate_words

SHORT_TRAINING = Training(steps=300)


def make_document(seed, num_passages, corrupted_index=None):
    """Generate synthetic text in 64-word passages, corrupting the passage at ``corrupted_index`` if given."""
    words = generate_words(seed, 64 * num_passages)
    return " ".join(
        f"{word}#{seed}" if position // 64 == corrupted_index else word
        for position, word in enumerate(words)
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which each document with an odd ID has exactly one corrupted passage."""
    passage_counts = random.Random(0).choices(range(2, 9), k=200)
    return corpus(
        spark,
        [
            make_document(seed, size, seed % size if seed % 2 else None)
            for seed, size in enumerate(passage_counts)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(150)]
        + [(150, None), (151, 7), (None, 1), (999, 0)],
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels, training=SHORT_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = initialize_weights(5, 0.5, Training(hidden=4, gates=3))
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    bags = Bags(rng.normal(size=(8, 5)), np.array([1, 4, 3]))
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, perturbation):
        score = ForwardPass(weights | {name: weights[name] + perturbation}, bags).score
        return -np.log(np.where(targets == 1, score, 1 - score)).mean()

    for name, gradient in ForwardPass(weights, bags).gradients(targets).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )


def test_classifies_held_out_documents_by_single_corrupted_passage(docs, model):
    scores_df = score_quality(docs.filter("doc_id >= 150"), model)
    assert all(
        row.predicted == 1 - doc_id % 2
        for doc_id, row in collect_by_doc_id(scores_df).items()
    )


def test_attention_finds_corrupted_passage_at_end_of_long_text(model):
    forward_pass = ForwardPass(
        model.weights,
        extract_passage_features(
            pa.array([make_document(777, 40), make_document(777, 40, 39)]), 64
        ),
    )
    assert forward_pass.attention[-1] > 0.5
    assert forward_pass.score[0] > 0.7 > 0.3 > forward_pass.score[1]


def test_model_is_independent_of_row_order_and_round_trips_through_save(
    spark, docs, labels, model, tmp_path
):
    train_quality_model(
        docs.repartition(5), labels.union(labels), training=SHORT_TRAINING
    ).save(spark, str(tmp_path))
    loaded_model = QualityModel.load(spark, str(tmp_path))
    assert all(
        np.array_equal(loaded_model.weights[name], value)
        for name, value in model.weights.items()
    )


@pytest.mark.parametrize(
    "limits, seen", [(SampleLimits(documents=3), 3), (SampleLimits(passages=9), 4)]
)
def test_training_sample_respects_limits(spark, limits, seen):
    docs = corpus(spark, [make_document(seed, 2) for seed in range(10)])
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(10)]),
        limits=limits,
    )
    assert score_quality(docs, model).first().score == pytest.approx(
        (seen + 1) / (seen + 2)
    )


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, labels, plan_of
):
    model = train_quality_model(odd_docs, labels, training=Training(steps=20, batch=4))
    scores_df = score_quality(odd_docs, model)
    assert len(re.findall("ArrowEvalPython|Exchange", plan_of(scores_df))) == 1
    rows = scores_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) == 1
    filtered_df = drop_low_quality(odd_docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        sum(row.predicted for row in rows),
    )
    untrained_model = train_quality_model(no_docs, labels)
    assert score_quality(no_docs, untrained_model).collect() == []
    assert {
        row.score for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.5}
