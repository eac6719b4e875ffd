import random

import pytest

from playcast.llm.bloom import BloomPair
from playcast.llm.lines import drop_repeated_lines
from playcast.sources.folders import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, text


def brute_force(texts):
    first_doc_id_by_key, expected = {}, {}
    for doc_id, content in sorted(texts.items()):
        lines = content.split("\n")
        keys = [
            line.strip(" \t\n\x0b\x0c\r").encode().lower().decode() for line in lines
        ]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id] = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return expected


def make_shuffled_line_texts():
    common_lines = [
        "Share this page",
        " SHARE this PAGE\r",
        "Élan vital here",
        "élan vital here",
        "nine char",
        "ten chars!",
    ]
    common_lines += [
        "",
        "🙂" * 9,
        "🙂" * 10,
        "\u00a0Share this page",
        *(text(seed, 6) for seed in range(30)),
    ]
    rng = random.Random(0)
    sampled_lines = (
        [*rng.choices(common_lines, k=4), text(100 + doc_id, 8)][: 3 + doc_id % 3]
        for doc_id in range(90)
    )
    return dict(enumerate(map("\n".join, sampled_lines)))


@pytest.mark.parametrize("bits_per_line", [16, 0.01], ids=["sized", "saturated"])
def test_line_deduplication_is_exact_despite_bloom_filter_false_positives(
    spark, bits_per_line
):
    texts = make_shuffled_line_texts()
    assert collect_by_doc_id(
        drop_repeated_lines(corpus(spark, texts), bits_per_line=bits_per_line)
    ) == brute_force(texts)


def test_texts_are_shuffled_once_when_broadcast_is_disabled(
    spark, no_broadcasts, plan_of
):
    texts = make_shuffled_line_texts()
    cleaned_df = drop_repeated_lines(materialize(corpus(spark, texts)))
    assert collect_by_doc_id(cleaned_df) == brute_force(texts)
    assert "ReusedExchange [doc_id" in plan_of(cleaned_df)
    assert "Broadcast" not in plan_of(cleaned_df)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark, tmp_path):
    ids_df = (
        spark.range(0, 400_000, 1, 1)
        .union(spark.range(0, 2000, 1, 3))
        .union(spark.range(9000).selectExpr("0L"))
    )
    hashes_df = ids_df.selectExpr("id", "xxhash64(id) as hash")
    filters = BloomPair.for_count(400_000, 16)
    candidates_df = filters.suspects(
        hashes_df, filters.seen_twice(hashes_df), str(tmp_path / "filter")
    )
    candidate_ids = set(candidates_df.toArrow()["id"].to_pylist())
    assert candidate_ids >= set(range(2000))
    assert len(candidate_ids) < 2000 + 400_000 // 100


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_by_doc_id(drop_repeated_lines(odd_docs)) == brute_force(
        EDGE_CASE_TEXTS
    )
    assert drop_repeated_lines(no_docs).collect() == []
