"""Generate seeds (hashes of word n-grams) and join them to find those shared between documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.words import (
    Words,
    expand_group_indices,
    first_occurrence_mask,
    ngram_hashes,
    slice_batches,
)
from playcast.operators.grouping import join_skewed, aggregate_for_join

_SCHEMA = "doc_id long, at int, seed long, is_first boolean"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _seed_rows(
    rows: pa.RecordBatch, words: Words, ngrams: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(text_idx),
            "at": (starts - words.bounds[text_idx]).astype(np.int32),
            "seed": ngrams[starts].view(np.int64),
            "is_first": first_occurrence_mask(ngrams[starts], text_idx),
        }
    )


def winnowed_seeds(corpus: DataFrame, seed_words: int, window: int) -> DataFrame:
    """Select the minimum of every ``window`` consecutive seeds (Schleimer et al., 2003), with its word offset ``at``.

    Texts that have ``seed_words + window - 1`` consecutive words in common are guaranteed to share a selected seed.
    """

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            words = Words.lower_cased(rows["text"])
            ngrams = ngram_hashes(words.hashes(), seed_words)
            window_min = ngrams & ~_LOW_32_BITS_MASK | np.arange(
                len(ngrams), dtype=np.uint64
            )
            width = 1
            while width < window:
                step = min(width, window - width)
                window_min = np.minimum(window_min[:-step], window_min[step:])
                width = width + step
            starts = (
                window_min[words.runs(seed_words + window - 1)[1]] & _LOW_32_BITS_MASK
            ).view(np.int64)
            yield _seed_rows(
                rows, words, ngrams, starts[np.diff(starts, prepend=-1) > 0]
            )

    return corpus.mapInArrow(winnow, _SCHEMA)


def all_seeds(docs_with_spans: DataFrame, seed_words: int) -> DataFrame:
    """Return every seed within each text's ``spans``, which are sorted ``[start, end)`` word ranges."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            words = Words.lower_cased(rows["text"])
            text_idx, start, end = flatten_spans(rows["spans"])
            span_idx, offset = expand_group_indices(
                np.maximum(
                    np.minimum(end, words.counts[text_idx]) - start - seed_words + 1, 0
                )
            )
            starts = (words.bounds[text_idx] + start)[span_idx] + offset
            yield _seed_rows(
                rows, words, ngram_hashes(words.hashes(), seed_words), starts
            )

    return docs_with_spans.mapInArrow(extract_seeds, _SCHEMA)


def flatten_spans(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of lists of integer structs into an array of row indices followed by one array per field."""
    row_idx, _ = expand_group_indices(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_idx, *(
        field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def span_overlap_mask(spans: pa.Array, bounds: np.ndarray, length: int) -> np.ndarray:
    """Mark each position in the concatenated texts where the next ``length`` words overlap one of the text's spans."""
    text_idx, start, end = flatten_spans(spans)
    return coverage_mask(
        bounds[-1],
        bounds[text_idx] + np.maximum(start - length + 1, 0),
        bounds[text_idx] + end,
    )


def find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Return each document's shared seeds as ``anchors``, a sorted array of (``source_id``, ``at``, ``source_at``).

    A seed's source is its first occurrence in the smallest ``doc_id`` containing it, which may be the document
    itself. A seed in n documents therefore yields n anchors rather than O(n^2) pairs, and a document has at most
    one anchor per word.
    """
    sources = aggregate_for_join(
        seeds.filter("is_first"),
        ["seed"],
        F.min("doc_id").alias("source_id"),
        F.min_by("at", "doc_id").alias("source_at"),
        F.count("*").alias("holders"),
    )
    anchors = join_skewed(seeds, sources.filter("holders > 1"), ["seed"])
    sorted_anchors = F.sort_array(
        F.collect_list(F.struct("source_id", "at", "source_at"))
    )
    return anchors.groupBy("doc_id").agg(sorted_anchors.alias("anchors"))


def find_seed_hits(
    query_seeds: np.ndarray, positions: np.ndarray, source_seeds: np.ndarray
) -> np.ndarray:
    """Pair each of the given ``positions`` in ``query_seeds`` with every position of that seed in ``source_seeds``."""
    order = np.argsort(source_seeds)
    match_starts, match_ends = (
        source_seeds.searchsorted(query_seeds[positions], side, order)
        for side in ("left", "right")
    )
    seed_idx, offset = expand_group_indices(match_ends - match_starts)
    return np.column_stack(
        [positions[seed_idx], order[match_starts[seed_idx] + offset]]
    )
