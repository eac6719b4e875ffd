import math
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playcast.llm.mixing import (
    PERIOD,
    Mixture,
    TemperedWeighting,
    mix_sources,
    select_mixed_documents,
    schedule_period,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id


def assert_proportional_to_weights(source_order, weights):
    slot_counts = Counter()
    for num_slots, source in enumerate(source_order, 1):
        slot_counts[source] += 1
        assert all(
            abs(
                slot_counts[name]
                - Fraction(weights[name] * num_slots, sum(weights.values()))
            )
            < 1
            for name in weights
        )


@pytest.fixture
def docs(spark):
    source_expr = (
        "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' end as source"
    )
    return spark.range(600).selectExpr(
        "id as doc_id", "repeat('é', int(id * 7 % 90)) as text", source_expr
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(weights):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    slot_counts = [0] * len(weights)
    schedule = list(schedule_period(weights))
    for slot, source, block_index, release, deadline in schedule:
        windows = [
            (math.floor(count / share), math.ceil((count + 1) / share))
            for count, share in zip(slot_counts, shares)
        ]
        assert (deadline, source) == min(
            (end, index) for index, (start, end) in enumerate(windows) if start <= slot
        )
        assert (block_index, release) == (slot_counts[source], windows[source][0])
        assert release <= slot < deadline
        slot_counts[source] += 1
    assert_proportional_to_weights(
        [source for _, source, *_ in schedule], dict(enumerate(weights))
    )


def test_stream_is_contiguous_and_proportional_when_small_source_is_upsampled(docs):
    mixture = Mixture(
        {"web": 2, "books": 3, None: 4}, periods=15, block_size=100, epochs=3
    )
    pieces = mix_sources(docs, mixture).collect()
    stream = sorted(
        (piece for piece in pieces if piece.selected), key=lambda piece: piece.position
    )
    end_positions = [piece.position + piece.length for piece in stream]
    assert [0, *end_positions] == [*(piece.position for piece in stream), 15 * 9 * 100]
    assert all(
        piece.release <= piece.slot == piece.position // 100 < piece.deadline
        for piece in pieces
    )
    assert_proportional_to_weights(
        {piece.slot: piece.source for piece in stream}.values(), mixture.weights
    )
    assert {piece.source for piece in pieces if piece.epoch} == {None}
    doc_sizes = Counter()
    for piece in pieces:
        doc_sizes[piece.doc_id] += piece.length * (piece.epoch == 0)
    assert doc_sizes == {doc_id: doc_id * 7 % 90 + 1 for doc_id in range(600)}
    ordered_doc_ids = [
        row.doc_id
        for row in select_mixed_documents(docs.repartition(5), mixture).collect()
    ]
    assert ordered_doc_ids == [piece.doc_id for piece in stream if piece.start == 0]


def test_tempered_weighting_retains_small_sources_and_downsamples_largest(
    docs, no_broadcasts
):
    source_sizes = Counter()
    selected_sizes = Counter()
    for piece in mix_sources(docs, TemperedWeighting(block_size=100)).collect():
        source_sizes[piece.source] += piece.length
        selected_sizes[piece.source] += piece.length * piece.selected
    assert (selected_sizes["books"], selected_sizes[None]) == (
        source_sizes["books"],
        source_sizes[None],
    )
    assert selected_sizes["web"] == pytest.approx(
        math.sqrt(source_sizes["web"] * source_sizes.total() / 3), abs=100
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(docs, TemperedWeighting(period=2))


def test_small_sources_are_fully_retained_with_large_block_count(spark):
    sizes = {"web": 90_001, "books": 20_003, "news": 367, "notes": 5, "memo": 1}
    docs = spark.createDataFrame(
        [
            (doc_id, "x" * (size - 1), source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        "doc_id long, text string, source string",
    )
    stream = (
        mix_sources(docs, TemperedWeighting(block_size=1))
        .filter("selected")
        .orderBy("slot")
        .collect()
    )
    weights = sizes | {
        "web": math.ceil(math.sqrt(sizes["web"] * sum(sizes.values()) / len(sizes)))
    }
    assert Counter(piece.source for piece in stream) == weights
    assert len(stream) > 3 * PERIOD
    assert [piece.slot for piece in stream] == list(range(len(stream)))
    assert all(piece.release <= piece.slot < piece.deadline for piece in stream)
    assert_proportional_to_weights([piece.source for piece in stream], weights)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_can_resume_from_any_slot(weights):
    full_schedule = list(schedule_period(weights))
    with patch("playcast.llm.mixing._SLOTS_AT_ONCE", 7):
        for start in range(len(full_schedule)):
            assert (
                list(schedule_period(weights, start, start + 30))
                == full_schedule[start : start + 30]
            )


def test_shares_reduce_to_smallest_integer_weights():
    mixture = Mixture.of_shares({"a": 0.7, "b": 0.3, "c": 0}, size=2500, block_size=100)
    assert mixture == Mixture({"a": 7, "b": 3}, 3, 100)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    pieces = mix_sources(
        odd_docs, Mixture({"web": 1, "absent": 1}, periods=1000)
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(content) + 1 for content in EDGE_CASE_TEXTS.values()
    )
    assert all(
        piece.selected == (piece.source == "web") == (piece.slot is not None)
        for piece in pieces
    )
    mixed_df = select_mixed_documents(odd_docs, TemperedWeighting(exponent=1))
    assert mixed_df.columns == odd_docs.columns
    assert set(collect_by_doc_id(mixed_df)) == set(EDGE_CASE_TEXTS)
    assert select_mixed_documents(no_docs).collect() == []
