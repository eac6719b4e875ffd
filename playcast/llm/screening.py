"""Prune the document pairs that share a short seed down to candidates that may share a passage.

A boilerplate phrase in n documents produces O(n^2) pairs, almost none of which share a passage. Each step below
drops only pairs that cannot match:

1. A passage has at least ``min_hits`` seeds within ``reach``, so only such dense occurrences count, in either text.
2. An n-gram found in no earlier document implies an edit, and an isolated phrase is surrounded by too many of them.
3. A passage is found via its rarest seed, so a seed is required only where a passage could have no rarer seed.
4. The remaining segments are compared with every segment containing their seeds, in tiles of bounded size. Tasks
   emit only the pairs that pass.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.bounds import (
    PAIR_TOKEN_COUNT,
    max_passage_lengths,
    may_align,
    bigram_tokens,
    encode_word_hashes,
)
from playcast.llm.recurring import to_occurrences, find_recurring_occurrences
from playcast.llm.seeds import coverage_mask, flatten_spans, span_overlap_mask
from playcast.llm.words import (
    Words,
    expand_group_indices,
    offsets_and_bytes,
    ngram_hashes,
    mix_hash64,
    slice_batches,
)
from playcast.operators.grouping import join_skewed, aggregate_for_join
from playcast.sources.folders import materialize, scratch_folder

if TYPE_CHECKING:
    from playcast.llm.passages import PassageSettings

# Approximate number of segments on each side of a tile: query segments and candidate source segments.
PIECES_PER_BLOCK = 1024

# Segments are replicated across tiles. Each pass shuffles about max(segment count, this value) replicas.
SEATS_PER_TURN = 1 << 18

_BYTES_PER_WORD = 6
_CODE_BYTES_PER_BATCH = 1 << 19
_PIECE_WORDS, _PIECE_GAP = 64, 16
_PAIRS_PER_BATCH = 256
_ENCODED_SCHEMA = (
    "doc_id long, spans array<struct<start: long, end: long>>, words binary"
)
_OCCURRENCES_SCHEMA = "places array<struct<at: long, seed: long, level: long>>"
_SEGMENTS_SCHEMA = "doc_id long, at long, words binary, core binary, seeds array<long>, needed array<long>"


def _all_seed_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for rows in slice_batches(batches):
        words = Words.lower_cased(rows["text"])
        text_idx, starts = words.runs(length)
        seeds = ngram_hashes(words.hashes(), length)
        overlaps_span = span_overlap_mask(rows["spans"], words.bounds, length)
        yield to_occurrences(
            seeds[starts],
            rows["doc_id"].to_numpy()[text_idx],
            starts - words.bounds[text_idx],
            ~overlaps_span[starts],
        )


def _find_shared_occurrences(
    docs_with_spans: DataFrame, length: int, path: str
) -> DataFrame:
    """Return all occurrences of ``wanted`` seeds: those found outside a text's ``spans`` and in an earlier document.

    A seed's ``level`` is the floor of log2 of its occurrence count.
    """
    total_bytes = docs_with_spans.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    agg_exprs = (
        "min(doc_id) as first",
        "max(doc_id) filter (where wanted) as last",
        "floor(log2(count(*))) as level",
    )
    columns = "doc_id", "at", "seed", "wanted and doc_id > first as wanted", "level"
    with scratch_folder(docs_with_spans.sparkSession, "recurring") as folder:
        occurrences = find_recurring_occurrences(
            docs_with_spans,
            partial(_all_seed_occurrences, length),
            total_bytes // _BYTES_PER_WORD,
            folder,
        )
        with_seed_stats = join_skewed(
            occurrences,
            aggregate_for_join(occurrences, ["seed"], *map(F.expr, agg_exprs)),
            ["seed"],
        )
        return materialize(
            with_seed_stats.filter("first < last").selectExpr(*columns), path
        )


def _encode_dense_texts(
    settings: "PassageSettings", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the texts that have dense seed occurrences, with encoded ``words`` and only the dense ``places``."""
    for rows in slice_batches(batches):
        words = Words.lower_cased(rows["text"])
        codes = encode_word_hashes(words.hashes())
        text_idx, positions, *other_fields = flatten_spans(rows["places"])
        first = np.arange(len(positions) - settings.min_hits + 1)
        last = first + settings.min_hits - 1
        in_reach = (text_idx[first] == text_idx[last]) & (
            positions[last] - positions[first] <= settings.reach
        )
        is_dense = coverage_mask(len(positions), first[in_reach], last[in_reach] + 1)
        offsets = (
            text_idx[is_dense].searchsorted(np.arange(len(rows) + 1)).astype(np.int32)
        )
        occurrences = pa.StructArray.from_arrays(
            [field[is_dense] for field in (positions, *other_fields)],
            ["at", "seed", "level"],
        )
        encoded = pa.array(
            [codes[start:end].tobytes() for start, end in pairwise(words.bounds)]
        )
        rows = rows.select(["doc_id", "spans"]).append_column("words", encoded)
        yield rows.append_column(
            "places", pa.ListArray.from_arrays(offsets, occurrences)
        ).filter(np.diff(offsets) > 0)


class _EncodedTexts:
    """Concatenated encoded texts. A passage containing an occurrence in ``places`` lies within ``[lows, highs)``."""

    def __init__(self, rows: pa.RecordBatch, reach: int):
        offsets, data = offsets_and_bytes(rows["words"])
        self.ids = rows["doc_id"].to_numpy()
        self.bounds = offsets // 2
        self.words = data.view(np.uint16)
        self.text_of, self.at = expand_group_indices(np.diff(self.bounds))
        self.room = np.diff(self.bounds)[self.text_of] - self.at
        text_idx, positions, self.seeds, self.levels = flatten_spans(rows["places"])
        self.places = self.bounds[text_idx] + positions
        self.lows = np.maximum(self.places - reach, self.bounds[text_idx])
        self.highs = np.minimum(self.places + reach, self.bounds[text_idx + 1])

    def within_reach(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.flatnonzero(
            coverage_mask(len(self.words), self.lows[selection], self.highs[selection])
        )


def _ngrams_in_range(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for rows in slice_batches(batches, _CODE_BYTES_PER_BATCH, "words"):
        encoded = _EncodedTexts(rows, reach)
        starts = encoded.within_reach()
        starts = starts[encoded.room[starts] >= length]
        ngrams = ngram_hashes(mix_hash64(encoded.words), length)
        overlaps_span = span_overlap_mask(rows["spans"], encoded.bounds, length)
        yield to_occurrences(
            ngrams[starts],
            encoded.ids[encoded.text_of[starts]],
            encoded.at[starts],
            ~overlaps_span[starts],
        )


def _find_required_occurrences(
    rows: pa.RecordBatch, encoded: _EncodedTexts, settings: "PassageSettings"
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the occurrences that may be a passage's rarest wanted seed and the words that may be in one."""
    num_words = len(encoded.words)
    seed_length = settings.short_seed_words
    unmatched = {
        n: ~span_overlap_mask(rows["spans"], encoded.bounds, n)
        for n in (settings.shorter_run_words, seed_length)
    }
    text_idx, positions = flatten_spans(rows["held"])
    unmatched[settings.shorter_run_words][encoded.bounds[text_idx] + positions] = False
    is_required = np.zeros(len(encoded.places), bool)
    is_candidate_word = np.zeros(num_words, bool)
    for level in np.unique(encoded.levels[encoded.levels >= 0])[::-1]:
        at_level = encoded.levels == level
        unmatched[seed_length][encoded.places[at_level]] = False
        starts = encoded.within_reach(at_level)
        unmatched_nearby = {n: mask[starts] for n, mask in unmatched.items()}
        max_lengths = max_passage_lengths(
            unmatched_nearby,
            encoded.room[starts],
            settings.sizes,
            settings.min_identity,
        )
        is_covered = coverage_mask(num_words, starts, starts + max_lengths)
        is_required[at_level] = is_covered[encoded.places[at_level]]
        is_candidate_word |= is_covered
    return is_required, is_candidate_word


def _extract_segments(
    settings: "PassageSettings", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group nearby occurrences into segments.

    A segment has its ``seeds``, the ``words`` within their reach, and the ``core`` words around its ``needed`` seeds.
    """
    for rows in slice_batches(batches, _CODE_BYTES_PER_BATCH, "words"):
        encoded = _EncodedTexts(rows, settings.reach)
        is_required, is_candidate_word = _find_required_occurrences(
            rows, encoded, settings
        )
        positions = encoded.places
        text_idx = encoded.text_of[encoded.places]
        is_cluster_start = np.append(
            True, (np.diff(positions) > _PIECE_GAP) | (np.diff(text_idx) > 0)
        )
        segment_in_cluster = (
            positions - np.maximum.accumulate(positions * is_cluster_start)
        ) // _PIECE_WORDS
        segment_starts = np.flatnonzero(
            is_cluster_start | (np.diff(segment_in_cluster, prepend=0) > 0)
        )
        segment_offsets = np.append(segment_starts, len(positions)).astype(np.int32)

        barriers = np.concatenate(
            [[-1], np.flatnonzero(~is_candidate_word), [len(is_candidate_word)]]
        )
        next_barrier = barriers.searchsorted(positions)
        core_starts = np.where(
            is_required,
            np.maximum(encoded.lows, barriers[next_barrier - 1] + 1),
            len(is_candidate_word),
        )
        core_ends = np.where(
            is_required, np.minimum(encoded.highs, barriers[next_barrier]), 0
        )

        def slice_words(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
            spans = zip(
                np.minimum.reduceat(starts, segment_starts).tolist(),
                np.maximum.reduceat(ends, segment_starts).tolist(),
            )
            return [encoded.words[start:end].tobytes() for start, end in spans]

        required_offsets = np.append(0, np.cumsum(is_required)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": encoded.ids[text_idx[segment_starts]],
                "at": encoded.at[positions[segment_starts]],
                "words": slice_words(encoded.lows, encoded.highs),
                "core": slice_words(core_starts, core_ends),
                "seeds": pa.ListArray.from_arrays(segment_offsets, encoded.seeds),
                "needed": pa.ListArray.from_arrays(
                    required_offsets[segment_offsets], encoded.seeds[is_required]
                ),
            }
        )


def _materialize_encoded_texts(
    docs_with_spans: DataFrame, settings: "PassageSettings", path: str
) -> DataFrame:
    sorted_occurrences = F.expr(
        "sort_array(collect_list(struct(at, seed, if(wanted, level, -1)))) as places"
    )
    with scratch_folder(docs_with_spans.sparkSession, "places") as folder:
        occurrences = _find_shared_occurrences(
            docs_with_spans, settings.short_seed_words, folder
        )
        occurrences_by_doc = (
            occurrences.repartition("doc_id").groupBy("doc_id").agg(sorted_occurrences)
        )
        candidate_docs = docs_with_spans.join(
            occurrences_by_doc.filter(F.size("places") >= settings.min_hits).hint(
                "merge"
            ),
            "doc_id",
        )
        return materialize(
            candidate_docs.mapInArrow(
                partial(_encode_dense_texts, settings),
                f"{_ENCODED_SCHEMA}, {_OCCURRENCES_SCHEMA}",
            ),
            path,
        )


def _materialize_segments(
    docs_with_spans: DataFrame, settings: "PassageSettings", path: str
) -> DataFrame:
    """Materialize the segments of all texts. Intermediate tables are deleted once the next stage is written."""
    find_ngrams = partial(_ngrams_in_range, settings.shorter_run_words, settings.reach)
    with scratch_folder(docs_with_spans.sparkSession, "pieces") as folder:
        encoded = _materialize_encoded_texts(
            docs_with_spans, settings, f"{folder}/coded"
        )
        total_bytes = encoded.agg(F.sum(F.octet_length("words"))).first()[0] or 0
        recurring_ngrams = find_recurring_occurrences(
            encoded, find_ngrams, total_bytes // 2, f"{folder}/runs"
        ).filter("wanted")
        ngrams_by_doc = (
            recurring_ngrams.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("at")).alias("held"))
        )
        segments = encoded.join(
            ngrams_by_doc.hint("merge"), "doc_id", "left"
        ).mapInArrow(partial(_extract_segments, settings), _SEGMENTS_SCHEMA)
        return materialize(segments, path)


def _in_tiles(pieces: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Partition segments by ``bucket`` and ``tile``, co-locating each query (``asks``) with all that have its seed.

    The replicated segments can be larger than the input texts, so tiles are yielded in passes and only one pass is
    on disk at a time.
    """
    postings = pieces.selectExpr(
        "doc_id", "at", "false as asks", "explode(array_distinct(seeds)) as seed"
    ).union(
        pieces.selectExpr(
            "doc_id", "at", "true as asks", "explode(array_distinct(needed)) as seed"
        )
    )
    seed_groups = postings.groupBy("seed").agg(
        F.expr("count_if(asks) as askers"),
        F.expr("count_if(not asks) as holders"),
        F.expr("bit_xor(xxhash64(doc_id, at, asks)) as digest"),
    )
    # Seeds from the same phrase often have identical postings, so keep one representative seed.
    seed_groups = (
        seed_groups.filter("askers > 0")
        .groupBy("askers", "holders", "digest")
        .agg(F.min("seed").alias("seed"))
    )
    block_count_exprs = (
        f"ceil({role}s / {PIECES_PER_BLOCK}) as {role}_blocks"
        for role in ("asker", "holder")
    )
    seed_groups = materialize(
        seed_groups.selectExpr("seed", "askers", "holders", *block_count_exprs),
        f"{folder}/groups",
    )
    num_replicas = (
        seed_groups.agg(
            F.expr("sum(askers * holder_blocks + holders * asker_blocks)")
        ).first()[0]
        or 0
    )
    num_passes = math.ceil(num_replicas / max(pieces.count(), SEATS_PER_TURN)) or 1
    num_buckets = (
        num_replicas // (4 * PIECES_PER_BLOCK * num_passes)
        + pieces.sparkSession.sparkContext.defaultParallelism
    )
    assignments = join_skewed(postings, seed_groups, ["seed"]).selectExpr(
        *postings.columns,
        "pmod(xxhash64(doc_id, at), if(asks, asker_blocks, holder_blocks)) as own",
        "explode(sequence(0, if(asks, holder_blocks, asker_blocks) - 1)) as other",
    )
    tile_expr = "xxhash64(seed, if(asks, own, other), if(asks, other, own)) as tile"
    assignments = assignments.selectExpr("doc_id", "at", "asks", tile_expr)
    columns = (
        f"int(pmod(tile, {num_buckets})) as bucket",
        "tile",
        "doc_id",
        "asks",
        "if(asks, core, words) as words",
    )
    for pass_idx in range(num_passes):
        tiled = pieces.join(
            assignments.filter(f"pmod(xxhash64(tile), {num_passes}) = {pass_idx}").hint(
                "merge"
            ),
            ["doc_id", "at"],
        )
        yield tiled.selectExpr(*columns).repartitionById(num_buckets, "bucket")


def _find_pairs_sharing_bigrams(
    bucket: pa.RecordBatch, words: np.ndarray, min_shared_bigrams: int
) -> Iterator[np.ndarray]:
    """Yield (query, source) row pairs from the same tile that share enough bigrams, with the source document earlier."""
    tiles = bucket["tile"].to_numpy()
    doc_ids = bucket["doc_id"].to_numpy()
    num_sources = len(bucket) - bucket["asks"].true_count
    tokens = bigram_tokens(words)
    in_query = np.zeros(PAIR_TOKEN_COUNT, bool)
    tile_bounds = (
        tiles[:num_sources].searchsorted(tiles[num_sources:], side).tolist()
        for side in ("left", "right")
    )
    for query_row, (start, end) in enumerate(zip(*tile_bounds), num_sources):
        earlier_tokens = tokens[
            start : start + doc_ids[start:end].searchsorted(doc_ids[query_row])
        ]
        in_query[tokens[query_row]] = tokens[query_row] > 0
        source_rows = start + np.flatnonzero(
            in_query.take(earlier_tokens).sum(axis=1, dtype=np.int32)
            >= min_shared_bigrams
        )
        in_query[tokens[query_row]] = False
        yield np.array([np.full(len(source_rows), query_row), source_rows], np.int32)


def _check_alignable_pairs(
    words: np.ndarray,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    settings: "PassageSettings",
) -> np.ndarray:
    """Evaluate ``may_align`` once per distinct pair of rows, batching pairs of similar length together."""
    pairs, inverse = np.unique(
        query_rows.astype(np.int64) * len(words) + source_rows, return_inverse=True
    )
    query_rows, source_rows = np.divmod(pairs, len(words))
    is_alignable = np.zeros(len(pairs), bool)
    length_order = np.argsort(
        np.count_nonzero(words, axis=1)[query_rows], kind="stable"
    )
    for start in range(0, len(pairs), _PAIRS_PER_BATCH):
        batch = length_order[start : start + _PAIRS_PER_BATCH]
        is_alignable[batch] = may_align(
            words[query_rows[batch]],
            words[source_rows[batch]],
            settings.min_words,
            settings.min_identity,
        )
    return is_alignable[inverse]


def _screen_bucket(bucket: pa.Table, settings: "PassageSettings") -> pa.Table:
    """Check each document pair's segments in growing batches until one passes. Identical segments are deduplicated."""
    sort_keys = [(name, "ascending") for name in ("asks", "tile", "doc_id")]
    (bucket,) = bucket.sort_by(sort_keys).combine_chunks().to_batches()
    offsets, data = offsets_and_bytes(bucket["words"])
    lengths = np.diff(offsets) // 2
    doc_ids = bucket["doc_id"].to_numpy()
    words = np.zeros((len(bucket), lengths.max()), np.uint16)
    words[np.arange(lengths.max()) < lengths[:, None]] = data.view(np.uint16)
    query_rows, source_rows = np.hstack(
        [
            np.zeros((2, 0), np.int32),
            *_find_pairs_sharing_bigrams(bucket, words, settings.min_word_pairs),
        ]
    )
    _, unique_rows, segment_idx = np.unique(
        bucket["words"].dictionary_encode().indices,
        return_index=True,
        return_inverse=True,
    )
    words, (doc_ids, doc_idx) = words[unique_rows], np.unique(
        doc_ids, return_inverse=True
    )
    doc_pairs, pair_idx, counts = np.unique(
        doc_idx[query_rows] * len(doc_ids) + doc_idx[source_rows],
        return_inverse=True,
        return_counts=True,
    )
    pending = np.argsort(pair_idx, kind="stable")
    rank = expand_group_indices(counts)[1]
    passed = np.zeros(len(doc_pairs), bool)
    rank_limit = 0
    while len(pending):
        rank_limit = (
            4 * rank_limit + 1 if len(pending) > _PAIRS_PER_BATCH else counts.max()
        )
        batch = pending[rank < rank_limit]
        passed[
            pair_idx[
                batch[
                    _check_alignable_pairs(
                        words,
                        segment_idx[query_rows[batch]],
                        segment_idx[source_rows[batch]],
                        settings,
                    )
                ]
            ]
        ] = True
        is_pending = (rank >= rank_limit) & ~passed[pair_idx[pending]]
        pending = pending[is_pending]
        rank = rank[is_pending]
    return pa.table(
        list(doc_ids[np.array(np.divmod(doc_pairs[passed], len(doc_ids)))]),
        ["doc_id", "source_id"],
    )


def possible_pairs(
    docs_with_spans: DataFrame, settings: "PassageSettings", path: str
) -> DataFrame:
    """Materialize each pair of ``doc_id`` and earlier ``source_id`` that may share a passage beyond known ``spans``."""

    def screen(bucket: pa.Table) -> pa.Table:
        return _screen_bucket(bucket, settings)

    with scratch_folder(docs_with_spans.sparkSession, "screening") as folder:
        tiles_by_pass = _in_tiles(
            _materialize_segments(docs_with_spans, settings, f"{folder}/pieces"), folder
        )
        screened = (
            tiles.groupBy("bucket").applyInArrow(screen, "doc_id long, source_id long")
            for tiles in tiles_by_pass
        )
        pairs_by_pass = [
            materialize(pairs.distinct(), f"{folder}/turn-{pass_idx}")
            for pass_idx, pairs in enumerate(screened)
        ]
        return materialize(reduce(DataFrame.union, pairs_by_pass).distinct(), path)
