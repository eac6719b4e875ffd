"""Tests that passage search optimizations match the unoptimized search. All texts and edits are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playcast.llm import passages, recurring, screening
from playcast.llm.bounds import max_passage_lengths, may_align
from playcast.llm.passages import PassageSettings, find_repeated_passages
from playcast.sources.folders import list_directory, get_shared_root
from tests.llm.corpora import corpus, replace_words, generate_words
from tests.llm.test_passages import embed_passages


def test_common_phrase_yields_candidate_pairs_only_for_shared_passages(
    spark, monkeypatch
):
    phrase = generate_words(700, 14)
    suffix = generate_words(701, 36)
    texts = {doc_id: embed_passages(doc_id, phrase) for doc_id in range(200)}
    # Every fourth word of the suffix is replaced, so the passage's only seeds are in the common phrase.
    texts |= {
        150: embed_passages(150, phrase + suffix),
        170: embed_passages(170, phrase + replace_words(suffix, range(0, 36, 4))),
    }
    original_further = passages._further
    candidate_pairs = []

    def spy_further(spans_df, candidates_df, *args):
        candidate_pairs.extend(candidates_df.collect())
        return original_further(spans_df, candidates_df, *args)

    monkeypatch.setattr(passages, "_further", spy_further)
    rows = find_repeated_passages(corpus(spark, texts).coalesce(2)).collect()
    assert [
        (row.doc_id, row.source_doc_id, row.n_words, row.edits) for row in rows
    ] == [(170, 150, 50, 9)]
    assert candidate_pairs == [(170, 150)]


def test_screening_with_small_tiles_and_buckets_matches_all_pairs_search(
    spark, monkeypatch
):
    rng = random.Random(1)
    phrases = [generate_words(710 + index, 8 + 5 * index) for index in range(6)]

    def sample_fragment():
        return rng.choice(
            [
                *phrases,
                ["ha"] * rng.randrange(45),
                generate_words(rng.randrange(800, 9999), 3),
            ]
        )

    docs = corpus(
        spark,
        {
            doc_id: " ".join(word for _ in range(7) for word in sample_fragment())
            for doc_id in range(40)
        },
    )
    monkeypatch.setattr(screening, "PIECES_PER_BLOCK", 32)
    monkeypatch.setattr(recurring, "PLACES_PER_BUCKET", 500)
    screened_rows = sorted(find_repeated_passages(docs).collect())
    all_pairs_df = (
        docs.select("doc_id")
        .crossJoin(docs.selectExpr("doc_id as source_id"))
        .filter("source_id < doc_id")
    )
    monkeypatch.setattr(passages, "possible_pairs", lambda *_: all_pairs_df)
    assert len(screened_rows) > 20 and screened_rows == sorted(
        find_repeated_passages(docs).collect()
    )


def test_screening_skips_duplicate_pieces_and_already_paired_documents(monkeypatch):
    words = np.arange(2, 82, dtype=np.uint16)
    batch_sizes = []
    variants = [
        np.append(words, np.uint16(100 + index)).tobytes() for index in range(40)
    ]
    # Shares enough bigrams to be a candidate, but in an order that cannot be aligned.
    reordered = words.reshape(-1, 4)[::-1].tobytes()
    pieces = [(1, False, piece) for piece in variants] + [
        (2, True, piece) for piece in variants
    ]
    pieces += [(doc_id, True, reordered) for doc_id in range(3, 30)] + [
        (29, True, variants[0])
    ]
    bucket = pa.table(
        dict(zip(("doc_id", "asks", "words"), zip(*pieces)), tile=[0] * len(pieces))
    )

    def spy_may_align(query_codes, *args):
        batch_sizes.append(len(query_codes))
        return may_align(query_codes, *args)

    monkeypatch.setattr(screening, "may_align", spy_may_align)
    pairs = screening._screen_bucket(bucket, PassageSettings()).to_pylist()
    assert {(pair["doc_id"], pair["source_id"]) for pair in pairs} == {(2, 1), (29, 1)}
    assert sum(batch_sizes) < 100


def test_tiles_and_sources_are_batched_and_intermediate_tables_are_deleted(
    spark, monkeypatch, no_broadcasts
):
    words = generate_words(720, 60)
    copies = (
        [
            f"own{doc_id}" if position % 7 == 5 else word
            for position, word in enumerate(words)
        ]
        for doc_id in range(8)
    )
    docs = corpus(spark, dict(enumerate(map(" ".join, copies)))).coalesce(2)
    original_in_tiles = screening._in_tiles
    original_with_both_texts = passages._with_both_texts
    batch_sizes = []
    pair_batches = []

    def spy_in_tiles(pieces, directory):
        assert list_directory(spark, directory) == ["pieces"]
        table_prefixes = {
            name.split("-")[0] for name in list_directory(spark, get_shared_root(spark))
        }
        assert not table_prefixes & {"chains", "recurring", "places", "pieces"}
        for tiles_df in original_in_tiles(pieces, directory):
            batch_sizes.append(tiles_df.count())
            yield tiles_df

    def spy_with_both_texts(*args):
        for pairs_df in original_with_both_texts(*args):
            pair_batches.append(pairs_df.select("doc_id", "source_id").collect())
            yield pairs_df

    monkeypatch.setattr(screening, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(screening, "PIECES_PER_BLOCK", 3)
    monkeypatch.setattr(screening, "SEATS_PER_TURN", 20)
    monkeypatch.setattr(passages, "_with_both_texts", spy_with_both_texts)
    monkeypatch.setattr(passages, "SOURCE_BYTES_PER_TURN", 1)
    actual = sorted(
        find_repeated_passages(docs)
        .select("doc_id", "source_doc_id", "n_words", "edits")
        .collect()
    )
    assert actual == [(doc_id, 0, 60, 8) for doc_id in range(1, 8)]
    assert max(batch_sizes) < sum(batch_sizes) and max(map(len, pair_batches)) < 28
    sorted_pairs = sorted(sum(pair_batches, []), key=lambda pair: pair.doc_id)
    assert sorted_pairs == [
        (doc_id, source_id) for doc_id in range(8) for source_id in range(doc_id)
    ]


@pytest.mark.parametrize(
    "settings", [PassageSettings(), PassageSettings(30, 0.7), PassageSettings(60, 0.93)]
)
def test_passages_at_max_edit_distance_pass_all_pruning_bounds(settings, monkeypatch):
    rng = np.random.default_rng(2)
    seed_length = settings.short_seed_words

    def get_ngrams(words, size):
        return [tuple(words[start : start + size]) for start in range(len(words))]

    for _ in range(60):
        source = rng.integers(
            2, 60, rng.integers(settings.min_words, 2 * settings.min_words)
        ).tolist()
        query = list(source)
        for position in sorted(
            rng.choice(range(1, len(query) - 1), settings.max_edits(len(query)), False),
            reverse=True,
        ):
            source[position : position + 1] = [[], [99], [99, source[position]]][
                rng.integers(3)
            ]
        unmatched_masks = {
            size: np.array(
                [
                    ngram not in get_ngrams(source, size)
                    for ngram in get_ngrams(query, size)
                ]
            )
            for size in (2, seed_length)
        }
        remaining_words = np.arange(len(query), 0, -1)
        assert max_passage_lengths(
            unmatched_masks, remaining_words, settings.sizes, settings.min_identity
        )[0] == len(query)
        codes = [np.array([words], np.uint16) for words in (query, source)]
        assert may_align(*codes, settings.min_words, settings.min_identity)

        source_ngrams = get_ngrams(source, seed_length)
        seeds = [
            (position, source_ngrams.index(ngram))
            for position, ngram in enumerate(get_ngrams(query, seed_length))
            if ngram in source_ngrams
            for _ in "ab"
        ]
        word_buffers = [
            memoryview(np.array(words, np.uint64)) for words in (query, source)
        ]
        alignments = []
        for threshold in (0, len(seeds)):
            monkeypatch.setattr(passages, "_FEW_RUNS", threshold)
            alignments.append(
                list(passages._qualifying_alignments(*word_buffers, seeds, settings))
            )
        assert alignments[0] == alignments[1] != []
