import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playcast.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from playcast.llm.minhash import Banding, hash_ngram_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    replace_words,
    jaccard,
    ngrams,
    generate_words,
    text,
)


def exact_similar_pairs(texts):
    ngram_sets = {doc_id: ngrams(content) for doc_id, content in sorted(texts.items())}
    similarities = {
        (left, right): jaccard(ngram_sets[left], ngram_sets[right])
        for left, right in combinations(ngram_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force(texts):
    edges = exact_similar_pairs(texts)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in edges:
        clusters.update(
            dict.fromkeys(
                clusters[left] | clusters[right], clusters[left] | clusters[right]
            )
        )
    return {
        doc_id: (doc_id, min(clusters[doc_id]), sum(doc_id in pair for pair in edges))
        for doc_id in texts
    }


@pytest.fixture(scope="module")
def texts():
    """Loose and tight clusters, a transitive chain, pairs on both sides of the threshold, duplicates and unrelated texts."""
    rng = random.Random(0)
    loose = [
        replace_words(generate_words(1, 150), rng.sample(range(150), i % 4), i % 30)
        for i in range(70)
    ]
    tight = [
        replace_words(generate_words(2, 300), [rng.randrange(300)], i)
        for i in range(40)
    ]
    chain = [generate_words(3, 400)[start : start + 100] for start in range(0, 300, 8)]
    borderline = [
        generate_words(4, 104),
        generate_words(4, 84),
        generate_words(5, 104),
        generate_words(5, 83),
        ["Same", "few"],
        ["same", "FEW"],
        ["few"],
    ]
    repetitive = [["ha"] * 9, ["ha"] * 90, ["ha"] * 3]
    word_lists = [
        *loose,
        *tight,
        *chain,
        *borderline,
        *repetitive,
        *(generate_words(seed, 50) for seed in range(10, 40)),
    ]
    return dict(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 > Banding(21, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    left_sets = hash_ngram_sets(pa.array(text(seed, 104) for seed in range(500)), 5)
    right_sets = hash_ngram_sets(pa.array(text(seed, 84) for seed in range(500)), 5)
    collisions = Banding(24, 5).hashes(left_sets) == Banding(24, 5).hashes(right_sets)
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.015)
    assert np.var(collisions.sum(axis=1)) == pytest.approx(
        24 * 0.8**5 * (1 - 0.8**5), rel=0.25
    )


def test_clusters_and_edge_counts_match_brute_force(spark, texts):
    assert collect_by_doc_id(similarity_classes(corpus(spark, texts))) == brute_force(
        texts
    )


def test_small_blocks_and_shuffle_joins_match_brute_force(spark, texts, no_broadcasts):
    settings = JoinSettings(block_documents=12, block_ngrams=2500)
    assert collect_by_doc_id(
        similarity_classes(corpus(spark, texts), settings)
    ) == brute_force(texts)


def test_deduplication_with_small_blocks_keeps_min_doc_id_per_cluster(spark, texts):
    deduped_df = drop_near_duplicates(
        corpus(spark, texts), JoinSettings(block_documents=8)
    )
    assert set(collect_by_doc_id(deduped_df)) == {
        class_id for _, class_id, _ in brute_force(texts).values()
    }


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*args):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr("playcast.llm.jaccard.tile_forest", fail_if_called)
    near_duplicates = [
        " ".join(replace_words(generate_words(1, 300), [i % 300], i))
        for i in range(3000)
    ]
    assert {
        row[1:] for row in similarity_classes(corpus(spark, near_duplicates)).collect()
    } == {(0, 2999)}


def test_similar_pairs_include_each_edge_between_distinct_ngram_sets_once(spark, texts):
    edges = exact_similar_pairs(texts)
    canonical_ids = {
        right: left
        for (left, right), similarity in reversed(edges.items())
        if similarity == 1
    }
    expected = [
        (*pair, value)
        for pair, value in edges.items()
        if not canonical_ids.keys() & set(pair)
    ]
    expected += [(left, right, 1.0) for right, left in canonical_ids.items()]
    assert sorted(
        find_similar_pairs(
            corpus(spark, texts), JoinSettings(block_documents=20)
        ).collect()
    ) == sorted(expected)


def test_handles_edge_cases(odd_docs, no_docs):
    expected = brute_force(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(similarity_classes(odd_docs)) == expected
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert set(collect_by_doc_id(deduped_df)) == {
        class_id for _, class_id, _ in expected.values()
    }
    assert similarity_classes(no_docs).collect() == []
