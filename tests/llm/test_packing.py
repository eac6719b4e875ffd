import os
import pickle
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playcast.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    min_bins_lower_bound,
)
from playcast.llm.packing import SequencePacker, assemble_sequences, pack_documents
from playcast.llm.queries import load_word_vocabulary
from playcast.llm.tokens import ID_TYPE, Vocabulary, tokenize_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, text


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using bitmask dynamic programming to cover every item order."""
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        predecessors = (
            (best[mask ^ 1 << index], size)
            for index, size in enumerate(sizes)
            if mask >> index & 1
        )
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for (bins, load), size in predecessors
            )
        )
    return best[-1][0]


def assert_pieces_preserve_token_ids(pieces, texts, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = []
    for doc_id, content in sorted(texts.items()):
        ids = [
            *tokenizer.encode(content, add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start : start + capacity]),
                    ids[start : start + capacity],
                )
            )
    actual = [(*row[:4], np.frombuffer(row.ids, ID_TYPE).tolist()) for row in pieces]
    assert sorted(actual) == expected


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.integers(15, 55), min_size=1, max_size=11),
    st.lists(st.integers(1, 100), max_size=2),
)
def test_bin_completion_finds_optimal_bin_count(medium_sizes, extra_sizes):
    sizes = medium_sizes + extra_sizes
    bins = pack_by_bin_completion(sizes, 100, steps=10**6)
    assert sorted(sum(bins, [])) == sorted(sizes)
    assert all(sum(bin_items) <= 100 for bin_items in bins)
    assert (
        min_bins_lower_bound(sizes, 100) <= len(bins) == optimal_bin_count(sizes, 100)
    )


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_beats_best_fit_on_triplets_and_falls_back_with_zero_steps(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 490), rng.randint(251, 255)) for _ in range(12)]
    sizes = [size for pair in pairs for size in (*pair, 1000 - sum(pair))]
    assert (
        len(pack_by_bin_completion(sizes, 1000, steps=10**6))
        == 12
        < len(best_fit_decreasing(sizes, 1000))
    )
    assert pack_by_bin_completion(sizes, 1000, steps=0) == best_fit_decreasing(
        sizes, 1000
    )


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    fragments = [
        *"aJZé.,!?:'1 \t\n\x1c\x85\u00a0\u2003\u030cİΣक़水🙂",
        "'s",
        "...",
        "<|endoftext|>",
        "word",
        " ",
    ]
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id % 30)) for doc_id in range(3000)
    }
    pieces = tokenize_documents(
        corpus(spark, texts), load_word_vocabulary(), 16
    ).collect()
    assert_pieces_preserve_token_ids(pieces, texts, load_word_vocabulary(), 16)


def test_broadcast_tokenizer_does_not_require_package_on_workers(spark, monkeypatch):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert (
        tokenize_documents(corpus(spark, ["one"]), load_word_vocabulary(), 4).count()
        == 1
    )
    assert len(payloads) == 1 and b"playcast" not in payloads[0]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "Two  spaces.\nA line", 2: ""}
    vocabulary = Vocabulary(path, end_id=50256)
    assert_pieces_preserve_token_ids(
        tokenize_documents(corpus(spark, texts), vocabulary, 4).collect(),
        texts,
        vocabulary,
        4,
    )
    with pytest.raises(ValueError, match="each word"):
        tokenize_documents(
            corpus(spark, texts), Vocabulary(path, 50256, wordwise=True), 4
        )


def test_sequences_are_contiguous_nearly_full_and_independent_of_row_order(
    spark, no_broadcasts
):
    docs = corpus(spark, [text(seed, seed * 13 % 70) for seed in range(500)])
    packer = SequencePacker(capacity=256, group_pieces=200)
    packed_df = pack_documents(docs, load_word_vocabulary(), packer)
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        assert sequence.offsets == list(
            accumulate((piece.length for piece in sequence_pieces[:-1]), initial=0)
        )
        assert sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
        assert len(sequence.ids) <= 256 * ID_TYPE.itemsize
    assert len(sequences) <= sum(piece.length for piece in pieces) / 256 * 1.04
    assert sorted(packer.place(packed_df.repartition(7)).collect()) == sorted(pieces)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_pieces_preserve_token_ids(
        pack_documents(odd_docs, load_word_vocabulary()).collect(),
        EDGE_CASE_TEXTS,
        load_word_vocabulary(),
        4096,
    )
    assert pack_documents(no_docs, load_word_vocabulary()).collect() == []
