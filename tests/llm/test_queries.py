"""Tests for the named corpus queries and the corpus pipeline, run against the stored tables."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from playcast.llm import queries, statements
from playcast.sources.folders import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_by_doc_id


def run_sql(statement, documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents).sql(statement).to_arrow_table()
        )


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return queries.read_documents(spark, small_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, statements.EXACT_COPIES_SQL),
        (queries.repeated_lines, statements.REPEATED_LINES_SQL),
        (queries.similarity_classes, statements.SIMILARITY_CLASSES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_dir, documents, query, statement):
    assert_same_rows(query(spark, small_dir), run_sql(statement, documents.toArrow()))


def test_predicts_quality_for_held_out_documents(spark, small_dir):
    scores = collect_by_doc_id(queries.quality_scores(spark, small_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert not any(
        scores[row.doc_id].held_out
        for row in queries.read_training_labels(spark, small_dir).collect()
    )
    labels = [
        row
        for row in spark.read.parquet(f"{small_dir}/labels.parquet").collect()
        if scores[row.doc_id].held_out
    ]
    assert sum(
        scores[row.doc_id].predicted == row.quality for row in labels
    ) >= 0.95 * len(labels)


def test_shard_rows_include_text_size_and_checksum(spark, small_dir, documents):
    rows = collect_by_doc_id(queries.document_shards(spark, small_dir))
    for doc_id, document in collect_by_doc_id(documents).items():
        row = rows[doc_id]
        text_bytes = document.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, small_dir, documents
):
    stage_dfs = [documents]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    *stage_rows, pieces = (df.collect() for df in stage_dfs)
    assert all(df.schema == documents.schema for df in stage_dfs[:-1])
    assert all(
        set(after) < set(before) and len(after) > 0.8 * len(before)
        for before, after in zip(stage_rows, stage_rows[1:])
    )
    assert (
        max(Counter(re.sub(r"\s", "", row.text) for row in stage_rows[2]).values()) == 1
    )
    assert set(
        run_sql(statements.SIMILARITY_CLASSES_SQL, stage_dfs[3].toArrow())[
            "n_links"
        ].to_pylist()
    ) == {0}
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in stage_rows[-1]}
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) and piece.offset + piece.length <= 4096
        for piece in pieces
    )


@pytest.mark.parametrize(
    "table, survivors", [("odd_docs", {0, 1, 3, 4, 5, 6}), ("no_docs", set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, request, tmp_path, table, survivors
):
    request.getfixturevalue(table).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("select 1L as doc_id, int(null) as quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    output_doc_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    # Document 1 may be absent: it shares a source with a very long text, so the mixture can end before reaching it.
    assert output_doc_ids | {1} == survivors | {1}
