import hashlib
import re

import pytest
from pyspark.sql import functions as F

from playcast.llm.recipes import (
    Chunker,
    chunk_recipes,
    drop_exact_duplicates,
    exact_copies,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, text

SMALL_CHUNKS = {"min_bytes": 8, "max_bytes": 64, "window": 4}


def brute_force(texts):
    normalized_texts = {
        doc_id: re.sub("[ \t-\r]", "", content) for doc_id, content in texts.items()
    }
    expected = {}
    for doc_id, content in normalized_texts.items():
        group = [
            other_id
            for other_id in normalized_texts
            if normalized_texts[other_id] == content
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        expected[doc_id] = (
            doc_id,
            keep_id,
            len(group),
            keep_id == doc_id,
            hashlib.sha256(content.encode()).hexdigest(),
        )
    return expected


@pytest.mark.parametrize(
    "chunker",
    [Chunker(), Chunker(**SMALL_CHUNKS, hash_bits=1)],
    ids=["wide", "colliding"],
)
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, no_broadcasts, chunker
):
    first, second = text(1, 400), text(2, 400)
    variants = [
        first,
        first,
        first.replace(" ", "\t \r\n"),
        first.upper(),
        first + "\u00a0",
        first + second,
        second + first,
    ]
    texts = dict(enumerate([*variants, first[:-1], *"abcdefgh", "a ", "🙂  ", " 🙂"]))
    assert collect_by_doc_id(
        exact_copies(corpus(spark, texts), chunker)
    ) == brute_force(texts)


def test_variant_numbers_disambiguate_colliding_chunk_identifiers(spark):
    recipes = collect_by_doc_id(
        chunk_recipes(corpus(spark, list("abcdea")), Chunker(hash_bits=1))
    )
    assert len({str(row.identifiers) for row in recipes.values()}) <= 2
    assert len({str((row.identifiers, row.variants)) for row in recipes.values()}) == 5


def test_each_text_is_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"text number {doc_id % 3}"

    duplicates_df = exact_copies(
        spark.range(0, 9, 1, 2).select(
            F.col("id").alias("doc_id"), read_text("id").alias("text")
        )
    )
    assert {
        doc_id: row.keep_id for doc_id, row in collect_by_doc_id(duplicates_df).items()
    } == {i: i % 3 for i in range(9)}
    assert read_count.value == 9


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    original = text(3, 8000)
    texts = [original, "an inserted opening " + original, "水" * 5000]
    rows = collect_by_doc_id(
        corpus(spark, texts).select(
            "doc_id", Chunker().chunks(F.col("text")).alias("chunks")
        )
    )
    for doc_id, row in rows.items():
        assert "".join(row.chunks).encode("latin-1") == texts[doc_id].encode()
        assert all(256 <= len(chunk) <= 4096 for chunk in row.chunks[:-1])
    assert len(rows[0].chunks) > 40
    assert len(set(rows[1].chunks) - set(rows[0].chunks)) <= 2


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, plan_of):
    duplicates_df = exact_copies(odd_docs)
    expected = brute_force(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(duplicates_df) == expected
    assert not re.search("Python|Arrow|Window", plan_of(duplicates_df))
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert set(collect_by_doc_id(deduplicated_df)) == {
        row[1] for row in expected.values()
    }
    assert exact_copies(no_docs).collect() == []
