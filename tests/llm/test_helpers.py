import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playcast.llm.components import connected_components
from playcast.llm.corpus import (
    BROADCAST_LIMIT_SETTING,
    deduplicate_by_doc_id,
    fits_broadcast,
)
from playcast.llm.ordering import with_running_total
from playcast.llm.words import Words, slice_batches
from playcast.sources.small import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab\x00é水🙂 \t\n\x0b", max_size=40), min_size=1, max_size=6))
def test_word_offsets_are_correct_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(["left out", *texts])[1:])
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    spans = zip(
        text_indices,
        words.code_points(text_indices, words.starts),
        words.code_points(text_indices, words.ends),
    )
    tokens = [texts[index][start:end] for index, start, end in spans]
    assert tokens == " ".join(texts).split()
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_slices_preserve_rows_and_stay_under_byte_limit_excluding_last_row():
    texts = ["x" * size for size in (0, 0, 30, 500, 60, 60, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(batch[:-1])) < 100 for batch in slices)


def test_deduplication_keeps_one_full_row_per_doc_id(odd_docs):
    deduped_df = deduplicate_by_doc_id(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert {
        doc_id: row.text or "" for doc_id, row in collect_by_doc_id(deduped_df).items()
    } == EDGE_CASE_TEXTS


def test_broadcast_size_estimate_includes_arrays_and_strings(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "5000"})
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(
        spark.range(10).selectExpr("id", "sequence(1, 100) as numbers")
    )
    assert not fits_broadcast(
        spark.range(10).selectExpr("array(struct(repeat('x', 1000) as text)) as texts")
    )


def test_running_totals_are_contiguous_and_independent_of_partition_count(
    spark, configure
):
    df = spark.range(600).selectExpr(
        "id as doc_id", "if(id % 3 = 0, null, id % 7) as kind", "id % 5 + 1 as weight"
    )
    rows = with_running_total(df, "kind", F.col("weight")).collect()
    running_totals = {}
    for row in sorted(rows, key=lambda row: row.before):
        assert row.before == running_totals.get(row.kind, 0)
        running_totals[row.kind] = row.before + row.weight
    assert all(row.total == running_totals[row.kind] for row in rows)
    configure({"spark.sql.shuffle.partitions": "37"})
    assert set(with_running_total(df, "kind", F.col("weight")).collect()) == set(rows)


def test_path_and_star_graphs_each_form_one_connected_component(spark, tmp_path):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 540)
    ]
    roots = connected_components(
        create_small_df(spark, edges, "child long, parent long"), str(tmp_path)
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 540), 999], 500
    )
    assert len(list(tmp_path.iterdir())) <= 8
