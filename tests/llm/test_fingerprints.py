import re
import statistics

import pytest
from pyspark.sql import functions as F

from playcast.llm.fingerprints import (
    Fingerprinter,
    fingerprint_to_hex,
    fingerprint_documents,
)
from playcast.sources.small import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, jaccard, ngrams, text


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = create_small_df(spark, pairs, "ours string, theirs string")
    fingerprints_df = pairs_df.select(
        *(
            fingerprinter.fingerprint(F.col(name)).alias(name)
            for name in pairs_df.columns
        )
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprinter.likeness(F.col("ours"), F.col("theirs"))
        ).collect()
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("words", [12, 900], ids=["sparse", "dense"])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, words):
    pairs = [
        (text(n, words), f"{text(n, words * 5 // 6)} {text(n + 500, words // 6)}")
        for n in range(60)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*map(ngrams, pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.02
    assert statistics.pstdev(errors) < 0.07


def test_similarity_is_one_for_identical_tokens_and_near_zero_for_unrelated_texts(
    spark,
):
    matching_pairs = [
        (text(1, 50), "\n" + text(1, 50).replace(" ", "\t ")),
        ("Two Words", "two words"),
        (None, " "),
    ]
    unrelated_pairs = [
        (text(1, 50), text(2, 50)),
        ("one", "two"),
        ("one", ""),
        ("a b", "b a"),
        ("ab c", "a bc"),
    ]
    estimates = estimate_similarities(
        spark, Fingerprinter(), matching_pairs + unrelated_pairs
    )
    assert estimates[:3] == [1, 1, 1]
    assert all(0 <= value < 0.03 for value in estimates[3:])


def test_bins_keep_min_hash_and_densification_is_uniform_and_consistent(spark):
    fingerprinter = Fingerprinter()
    hashes_df = corpus(spark, [text(1, 8), text(1, 40)]).select(
        "doc_id", fingerprinter.shingle_hashes(F.col("text")).alias("hashes")
    )
    minima_df = hashes_df.withColumn(
        "minima", fingerprinter.bin_minima(F.col("hashes"))
    )
    prefix_row, full_row = sorted(
        minima_df.withColumn(
            "dense", fingerprinter.densified(F.col("minima"))
        ).collect()
    )
    for row in (prefix_row, full_row):
        assert row.minima == [
            min((h for h in row.hashes if h >> 56 == bin_id), default=None)
            for bin_id in range(-128, 128)
        ]
        assert all(
            bin_min in (None, dense_value)
            for bin_min, dense_value in zip(row.minima, row.dense)
        )
    assert all(40 < prefix_row.dense.count(value) < 90 for value in prefix_row.hashes)
    assert all(
        left == right
        for left, right in zip(prefix_row.dense, full_row.dense)
        if right in prefix_row.hashes
    )


def test_handles_edge_cases(odd_docs, no_docs, plan_of):
    fingerprints_df = fingerprint_documents(odd_docs)
    assert not re.search("Python|Arrow|Exchange", plan_of(fingerprints_df))
    rows = fingerprints_df.select(
        "doc_id", fingerprint_to_hex(F.col("fingerprint"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(re.fullmatch("[0-9a-f]{512}", hex_string) for _, hex_string in rows)
    by_id = dict(rows)
    assert (
        by_id[-(2**63)]
        == by_id[-5]
        == by_id[0]
        != by_id[1]
        == by_id[2]
        != by_id[4]
        == by_id[2**63 - 1]
    )
    assert fingerprint_documents(no_docs).collect() == []
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
