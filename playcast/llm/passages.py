"""Find and remove exact and near-duplicate passages across documents using collinear chaining.

The first pass joins short seeds (word n-grams) across the corpus and chains the seeds that a document shares with
an earlier one. Only the excerpts around each chain are shuffled for alignment.

Each seed maps to the earliest document containing it, which may have only a fragment of a passage that later
documents share in full. A second pass therefore searches the shared ranges that the first left uncovered, using
every n-gram of ``min_words`` words as a seed. After both passes, no such n-gram remains uncovered in two documents.

These two passes handle close copies in linear time, however many there are, but can miss an edited copy. The final
pass is exhaustive: it uses seeds short enough that any passage keeps several intact, and matches every seed outside
the passages found so far against every earlier document that ``screening`` cannot rule out as a source.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.llm.bounds import screen_seeds, encode_word_hashes
from playcast.llm.chaining import (
    Alignment,
    SeedMatch,
    extend_seeds,
    find_alignments_through_seed,
    build_chains,
)
from playcast.llm.corpus import (
    deduplicate_by_doc_id,
    fits_broadcast,
    materialize_for_join,
    select_texts,
)
from playcast.llm.screening import possible_pairs
from playcast.llm.seeds import (
    find_seed_hits,
    all_seeds,
    flatten_spans,
    find_shared_seeds,
    span_overlap_mask,
    winnowed_seeds,
)
from playcast.llm.words import Words, ngram_hashes, slice_batches
from playcast.operators.grouping import join_skewed
from playcast.session import dropping_used_shuffles
from playcast.sources.folders import materialize, scratch_folder
from playcast.sources.small import to_record_batch

_CHAINS_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, seeds array<array<int>>"
_SPANS_SCHEMA = "doc_id long, start int, end int"
_EXCERPTS_SCHEMA = f"{_SPANS_SCHEMA}, first_char long, text string"
_PASSAGES_SCHEMA = (
    "doc_id long, source_doc_id long, start long, end long, source_start long, source_end long, "
    "first_word long, n_words long, edits long, identity double"
)

# Up to this many seed runs, aligning them directly is faster than screening them first.
_FEW_RUNS = 2
_PAIRS_PER_TASK = 2000

# Source text is shuffled once per pair. Each round shuffles the corpus size in bytes or this value, whichever is larger.
SOURCE_BYTES_PER_TURN = 64 << 20


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and tuning parameters for duplicate passage detection.

    A passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word, and it begins and ends
    on words that match its source. The bounds used by the final pass are derived from this definition alone.

    In the first pass, seeds have ``seed_words`` words, and only the minimum of each ``window`` is joined (winnowing).
    Chaining applies a penalty of ``gap_cost`` per word skipped in either text. An alignment tolerates about
    ``patience`` consecutive edits and may extend ``margin`` words beyond a chain's outermost seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 12
    gap_cost: float = 0.05
    patience: int = 10
    margin: int = 100

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.min_span < self.seed_words
            or not 0 < self.min_identity < 1
        ):
            raise ValueError(
                "Need min_words >= seed_words + 2 * (window - 1) and 0 < min_identity < 1"
            )

    @property
    def min_span(self) -> int:
        """Number of words that the winnowed seeds of the shortest exact passage are guaranteed to span."""
        return self.min_words - 2 * (self.window - 1)

    def max_edits(self, words: int) -> int:
        return math.floor(round(words * (1 - self.min_identity), 9))

    def intact_runs(self, length: int) -> int:
        """Return how many ``length``-word n-grams any passage keeps intact within some ``2 * min_words``-word window."""
        sizes = range(self.min_words, 2 * self.min_words)
        return min(size - length + 1 - length * self.max_edits(size) for size in sizes)

    @cached_property
    def short_seed_words(self) -> int:
        """Maximum seed length for which every passage is guaranteed to contain an intact seed."""
        return max(
            (
                length
                for length in range(1, self.min_words + 1)
                if self.intact_runs(length) > 0
            ),
            default=1,
        )

    @property
    def shorter_run_words(self) -> int:
        """Length of the n-grams that must be mostly intact wherever a passage has no intact short seed."""
        return max(self.short_seed_words - 1, 1)

    @cached_property
    def min_hits(self) -> int:
        return self.intact_runs(self.short_seed_words)

    @cached_property
    def min_word_pairs(self) -> int:
        return self.intact_runs(2)

    @cached_property
    def reach(self) -> int:
        """Word count above which a passage always contains a shorter passage."""
        return math.ceil(2 * self.min_words / self.min_identity)

    @property
    def sizes(self) -> range:
        """Possible lengths of a minimal passage, i.e. one that contains no shorter passage."""
        return range(self.min_words, self.reach + 1)


def _map_to_rows(
    table: DataFrame,
    batch_to_rows: Callable[[pa.RecordBatch], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return table.mapInArrow(
        lambda batches: (
            to_record_batch(batch_to_rows(batch), struct_type) for batch in batches
        ),
        struct_type,
    )


def _run_boundaries(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of the breaks between consecutive items."""
    return np.flatnonzero(np.append(True, breaks)), np.flatnonzero(
        np.append(breaks, True)
    )


def _chain_rows(
    batch: pa.RecordBatch, seed_words: int, settings: PassageSettings
) -> Iterator[tuple]:
    row_idx, source_ids, positions, source_positions = flatten_spans(batch["anchors"])
    doc_ids = batch["doc_id"].to_numpy()[row_idx]
    shifts = source_positions - positions
    is_new_pair = (doc_ids[1:] != doc_ids[:-1]) | (source_ids[1:] != source_ids[:-1])
    first, last = _run_boundaries(
        is_new_pair | (np.diff(shifts) != 0) | (np.diff(positions) > settings.window)
    )
    doc_ids = doc_ids[first]
    source_ids = source_ids[first]
    matches = np.column_stack([positions[first], positions[last], shifts[first]])
    first, last = _run_boundaries(
        (doc_ids[1:] != doc_ids[:-1]) | (source_ids[1:] != source_ids[:-1])
    )
    is_candidate = (doc_ids != source_ids)[first] & (
        matches[last, 1] - matches[first, 0] + seed_words >= settings.min_span
    )

    def get_excerpt_span(first_seed: int, last_seed: int) -> tuple[int, int]:
        return (
            max(first_seed - settings.margin, 0),
            last_seed + seed_words + settings.margin,
        )

    for begin, end in zip(
        first[is_candidate].tolist(), (last[is_candidate] + 1).tolist()
    ):
        pair_matches = list(map(SeedMatch._make, matches[begin:end].tolist()))
        covered_end = 0
        for chain in sorted(
            build_chains(pair_matches, seed_words, settings.gap_cost, settings.margin)
        ):
            head, tail = chain[0], chain[-1]
            if (
                tail.last + seed_words - head.first >= settings.min_span
                and tail.last >= covered_end
            ):
                # Repetitive text produces a chain for every seed; chains that start inside a match are redundant.
                covered_end = max(covered_end, head.last + seed_words)
                doc_span, source_span = get_excerpt_span(
                    head.first, tail.last
                ), get_excerpt_span(head.first + head.shift, tail.last + tail.shift)
                seeds = [
                    (seed - doc_span[0], seed + match.shift - source_span[0])
                    for match in chain
                    for seed in match[:2]
                ]
                yield doc_ids[begin], *doc_span, source_ids[begin], *source_span, seeds


def _chain_anchors(
    anchors_df: DataFrame, seed_words: int, settings: PassageSettings
) -> DataFrame:
    """Return each chain's excerpt span in both documents, in words, and its seed offsets within the excerpts."""
    return _map_to_rows(
        anchors_df,
        lambda batch: _chain_rows(batch, seed_words, settings),
        _CHAINS_SCHEMA,
    )


def _split_on_gaps(hits: np.ndarray, column: int, max_gap: int) -> list[np.ndarray]:
    hits = hits[np.argsort(hits[:, column])]
    return np.split(hits, np.flatnonzero(np.diff(hits[:, column]) > max_gap) + 1)


def _cluster_hits(
    hits: np.ndarray, settings: PassageSettings
) -> Iterator[tuple[slice, slice, list]]:
    """Yield clusters of hits that are close in both texts and large enough for a passage, collinear or not."""
    if np.count_nonzero(np.diff(hits[:, 0], prepend=-1)) < settings.min_hits:
        return
    max_gap = 2 * settings.min_words
    for cluster in (
        cluster
        for doc_cluster in _split_on_gaps(hits, 0, max_gap)
        for cluster in _split_on_gaps(doc_cluster, 1, max_gap)
    ):
        if len(cluster) >= settings.min_hits:
            starts = np.maximum(cluster.min(0) - settings.reach, 0)
            ends = cluster.max(0) + settings.short_seed_words + settings.reach
            seeds = (
                cluster[np.lexsort((cluster[:, 0], cluster[:, 1] - cluster[:, 0]))]
                - starts
            )
            first, last = _run_boundaries((np.diff(seeds, axis=0) != 1).any(1))
            runs = sorted(zip(seeds[first].tolist(), seeds[last].tolist()))
            yield *map(slice, starts.tolist(), ends.tolist()), [
                seed for run in runs for seed in run
            ]


def _join_spans(
    corpus: DataFrame, spans_df: DataFrame, path: str | None = None, how: str = "inner"
) -> DataFrame:
    """Join each text to its distinct ``spans``. The array stays small however many documents reference the text."""
    spans_by_doc_df = spans_df.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(struct(start, end))) as spans")
    )
    return corpus.join(materialize_for_join(spans_by_doc_df, path), "doc_id", how)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        words = Words.of(rows["text"])
        text_idx, start, end = flatten_spans(rows["spans"])
        start_byte = words.starts[words.bounds[text_idx] + start]
        end_byte = words.ends[
            words.bounds[text_idx] + np.minimum(end, words.counts[text_idx]) - 1
        ]
        excerpts = [words.data[lo:hi].tobytes() for lo, hi in zip(start_byte, end_byte)]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(text_idx),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
                "first_char": words.code_points(text_idx, start_byte),
                "text": pa.array(excerpts, pa.string()),
            }
        )


def _best_scoring_alignments(
    doc_hashes: memoryview,
    source_hashes: memoryview,
    seeds: Sequence[tuple[int, int]],
    settings: PassageSettings,
) -> Iterator[Alignment]:
    alignments = extend_seeds(
        doc_hashes,
        source_hashes,
        seeds,
        1 / (1 - settings.min_identity),
        settings.patience,
    )
    return (
        alignment
        for alignment in alignments
        if alignment.end - alignment.start >= settings.min_words
    )


def _qualifying_alignments(
    doc_hashes: memoryview,
    source_hashes: memoryview,
    seeds: Sequence[tuple[int, int]],
    settings: PassageSettings,
) -> Iterator[Alignment]:
    """Yield a passage through each seed run that has one, even if an alignment below ``min_words`` scores higher."""

    def remaining_edit_budget(alignment: Alignment) -> int:
        return (
            settings.max_edits(
                max(
                    alignment.end - alignment.start,
                    alignment.source_end - alignment.source_start,
                )
            )
            - alignment.edits
        )

    if (
        sum(map(set(pairwise(source_hashes)).__contains__, pairwise(doc_hashes)))
        < settings.min_word_pairs
    ):
        return
    covered = range(0)
    max_edits = settings.max_edits(settings.reach)
    runs = zip(seeds[::2], seeds[1::2])
    if len(seeds) > 2 * _FEW_RUNS:
        codes = [
            encode_word_hashes(np.asarray(hashes))
            for hashes in (doc_hashes, source_hashes)
        ]
        run_starts = np.array(seeds[::2])
        is_candidate = screen_seeds(
            *codes, run_starts, settings.sizes, settings.min_identity, settings.patience
        )
        runs = compress(runs, is_candidate)
    for first, last in runs:
        if first[0] in covered and last[0] in covered:
            continue
        best = next(
            _best_scoring_alignments(doc_hashes, source_hashes, [first], settings), None
        )
        if best is None:
            candidates = find_alignments_through_seed(
                doc_hashes, source_hashes, *first, settings.min_words, max_edits
            )
            valid_alignments = (
                alignment
                for alignment in candidates
                if remaining_edit_budget(alignment) >= 0
            )
            best = max(
                valid_alignments,
                key=lambda alignment: alignment.end - alignment.start - alignment.edits,
                default=None,
            )
        if best is not None:
            covered = range(best.start, best.end)
            yield best


def _align_batch(rows: pa.RecordBatch, settings: PassageSettings) -> pa.RecordBatch:
    doc_words = Words.lower_cased(rows["text"])
    source_words = Words.lower_cased(rows["source_text"])
    excerpt_hashes = (
        map(memoryview, np.split(words.hashes(), words.bounds[1:-1]))
        for words in (doc_words, source_words)
    )
    alignments = [
        (row_idx, *alignment)
        for row_idx, (doc_hashes, source_hashes, seeds) in enumerate(
            zip(*excerpt_hashes, rows["seeds"].to_pylist())
        )
        for alignment in _best_scoring_alignments(
            doc_hashes, source_hashes, seeds, settings
        )
    ]
    return _to_passage_batch(rows, doc_words, source_words, alignments)


def _to_passage_batch(
    rows: pa.RecordBatch,
    doc_words: Words,
    source_words: Words,
    alignments: Sequence[tuple[int, ...]],
) -> pa.RecordBatch:
    """Convert ``(row index, *alignment)`` tuples to passage rows with offsets relative to the full documents."""
    row_idx, start, end, source_start, source_end, edits = (
        np.array(alignments, np.int64).reshape(-1, 6).T.copy()
    )

    def to_char_offsets(
        words: Words, first_char_col: str, start: np.ndarray, end: np.ndarray
    ) -> list[np.ndarray]:
        byte_offsets = (
            words.starts[words.bounds[row_idx] + start],
            words.ends[words.bounds[row_idx] + end - 1],
        )
        return [
            rows[first_char_col].to_numpy()[row_idx]
            + words.code_points(row_idx, offset)
            for offset in byte_offsets
        ]

    columns = [
        rows["doc_id"].take(row_idx),
        rows["source_id"].take(row_idx),
        *to_char_offsets(doc_words, "first_char", start, end),
        *to_char_offsets(source_words, "source_first_char", source_start, source_end),
        rows["start"].to_numpy()[row_idx] + start,
        end - start,
        edits,
        1 - edits / np.maximum(end - start, source_end - source_start),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _PASSAGES_SCHEMA.split(",")]
    )


def _align_chains(
    corpus: DataFrame, chains_df: DataFrame, settings: PassageSettings, path: str
) -> DataFrame:
    """Extract both excerpts of every chain in a single scan, align them and materialize the resulting passages."""
    with scratch_folder(corpus.sparkSession, "excerpts") as folder:
        source_spans_df = chains_df.select("source_id", "source_start", "source_end")
        spans_df = chains_df.select("doc_id", "start", "end").union(source_spans_df)
        excerpts_df = _join_spans(corpus, spans_df, f"{folder}/spans").mapInArrow(
            _extract_excerpts, _EXCERPTS_SCHEMA
        )
        excerpts_df = materialize(excerpts_df, f"{folder}/excerpts")
        source_excerpts_df = excerpts_df.toDF(
            *source_spans_df.columns, "source_first_char", "source_text"
        )
        excerpt_pairs_df = join_skewed(
            chains_df, source_excerpts_df, source_spans_df.columns
        ).join(excerpts_df, spans_df.columns)
        passages = excerpt_pairs_df.mapInArrow(
            lambda batches: (
                _align_batch(rows, settings) for rows in slice_batches(batches)
            ),
            _PASSAGES_SCHEMA,
        )
        return materialize(passages, path)


def _uncovered_range_rows(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple[int, int, int]]:
    row_idx, _, positions, _ = flatten_spans(batch["anchors"])
    positions = positions[np.lexsort((positions, row_idx))]
    first, last = _run_boundaries(
        (np.diff(row_idx) != 0) | (np.diff(positions) > settings.window)
    )
    starts = np.maximum(positions[first] - settings.window + 1, 0)
    ends = positions[last] + settings.seed_words + settings.window - 1
    is_long_enough = ends - starts >= settings.min_words
    doc_ids = batch["doc_id"].to_pylist()
    covered_spans = batch["found"].to_pylist()
    for i, start, end in zip(
        row_idx[first][is_long_enough].tolist(),
        starts[is_long_enough].tolist(),
        ends[is_long_enough].tolist(),
    ):
        for covered_start, covered_end in [*(covered_spans[i] or ()), (end, end)]:
            if min(covered_start, end) - start >= settings.min_words:
                yield doc_ids[i], start, min(covered_start, end)
            start = max(start, covered_end)


def _find_uncovered_ranges(
    anchors_df: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return word ranges outside all passages whose seeds are all shared, so they may contain an exact duplicate."""
    covered_spans = F.expr(
        "sort_array(collect_set(array(first_word, first_word + n_words))) as found"
    )
    coverage_df = anchors_df.join(
        passages.groupBy("doc_id").agg(covered_spans), "doc_id", "left"
    )
    return _map_to_rows(
        coverage_df, lambda batch: _uncovered_range_rows(batch, settings), _SPANS_SCHEMA
    )


def _materialize_anchors(seeds: DataFrame, path: str) -> DataFrame:
    with scratch_folder(seeds.sparkSession, "seeds") as folder:
        return materialize(find_shared_seeds(materialize(seeds, folder)), path)


def _find_near_duplicate_passages(
    corpus: DataFrame, settings: PassageSettings, path: str
) -> DataFrame:
    """Run the first two passes and materialize their passages, discarding all intermediate data."""
    with scratch_folder(corpus.sparkSession, "chains") as folder:
        anchors_df = _materialize_anchors(
            winnowed_seeds(corpus, settings.seed_words, settings.window),
            f"{folder}/anchors",
        )
        chains_df = materialize(
            _chain_anchors(anchors_df, settings.seed_words, settings),
            f"{folder}/chains",
        )
        first_pass_df = _align_chains(corpus, chains_df, settings, f"{folder}/passages")

        uncovered_df = _join_spans(
            corpus,
            _find_uncovered_ranges(anchors_df, first_pass_df, settings),
            f"{folder}/stretches",
        )
        uncovered_df = materialize(uncovered_df, f"{folder}/unsettled")
        anchors_df = _materialize_anchors(
            all_seeds(uncovered_df, settings.min_words), f"{folder}/long-anchors"
        )
        chains_df = materialize(
            _chain_anchors(anchors_df, settings.min_words, settings),
            f"{folder}/long-chains",
        )
        second_pass_df = _align_chains(
            uncovered_df.drop("spans"), chains_df, settings, f"{folder}/long-passages"
        )
        return materialize(first_pass_df.union(second_pass_df).distinct(), path)


def _drop_redundant_passages(passages: pa.Table) -> pa.Table:
    """Keep a document's ``known`` passages, plus any others that cover a new word when taken in source order."""
    sort_cols = [
        "source_doc_id",
        "first_word",
        "edits",
        "source_start",
        "source_end",
        "n_words",
    ]
    passages = passages.sort_by(
        [("known", "descending"), *((name, "ascending") for name in sort_cols)]
    )
    starts = passages["first_word"].to_numpy()
    ends = starts + passages["n_words"].to_numpy()
    covered = np.zeros(ends.max(), bool)
    keep_mask = []
    for is_known, start, end in zip(passages["known"].to_pylist(), starts, ends):
        keep_mask.append(is_known or not covered[start:end].all())
        covered[start:end] = True
    return passages.filter(pa.array(keep_mask)).drop_columns("known")


def _additional_passage_rows(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that each ``text`` shares with its ``source_text`` through a seed outside its ``spans``.

    An excerpt is skipped if earlier sources already cover every word that the current source could match.
    """
    seed_length = settings.short_seed_words
    id_limits = np.iinfo(np.int64)
    current_doc_id = None
    for rows in (
        sub_batch
        for batch in slice_batches(batches)
        for sub_batch in slice_batches([batch], of="source_text")
    ):
        doc_words, source_words = Words.lower_cased(rows["text"]), Words.lower_cased(
            rows["source_text"]
        )
        hashes = (
            np.split(words.hashes(), words.bounds[1:-1])
            for words in (doc_words, source_words)
        )
        known_masks = (
            np.split(
                span_overlap_mask(rows["spans"], doc_words.bounds, n),
                doc_words.bounds[1:-1],
            )
            for n in (1, seed_length)
        )
        pairs = zip(
            rows["doc_id"].to_pylist(),
            rows["source_id"].to_pylist(),
            *hashes,
            *known_masks,
        )
        alignments = []
        for row_idx, (
            doc_id,
            source_id,
            doc_hashes,
            source_hashes,
            is_known_word,
            is_known_seed,
        ) in enumerate(pairs):
            if doc_id != current_doc_id:
                current_doc_id = doc_id
                seeds = ngram_hashes(doc_hashes, seed_length)
                earliest_source = np.where(is_known_word, id_limits.min, id_limits.max)
            hits = find_seed_hits(
                seeds,
                np.flatnonzero(~is_known_seed[: len(seeds)]),
                ngram_hashes(source_hashes, seed_length),
            )
            for doc_slice, source_slice, runs in _cluster_hits(hits, settings):
                shared_idx = np.flatnonzero(
                    np.isin(
                        encode_word_hashes(doc_hashes[doc_slice]),
                        encode_word_hashes(source_hashes[source_slice]),
                        kind="table",
                    )
                )
                if (
                    earliest_source[doc_slice][shared_idx[0] : shared_idx[-1] + 1].max()
                    < source_id
                ):
                    continue
                for passage in _qualifying_alignments(
                    memoryview(doc_hashes[doc_slice]),
                    memoryview(source_hashes[source_slice]),
                    runs,
                    settings,
                ):
                    passage_sources = earliest_source[doc_slice][
                        passage.start : passage.end
                    ]
                    np.minimum(passage_sources, source_id, out=passage_sources)
                    alignments.append(
                        (
                            row_idx,
                            *np.add(
                                passage,
                                [doc_slice.start] * 2 + [source_slice.start] * 2 + [0],
                            ),
                        )
                    )
        yield _to_passage_batch(rows, doc_words, source_words, alignments)


def _with_both_texts(
    spanned: DataFrame, pairs: DataFrame, folder: str
) -> Iterator[DataFrame]:
    """Join pairs to both texts, earliest source first. Texts too large to broadcast are shuffled in rounds."""
    ids_df = materialize_for_join(
        pairs.selectExpr("explode(array(doc_id, source_id)) as doc_id").distinct(),
        f"{folder}/ids",
    )
    texts_df = materialize(spanned.join(ids_df, "doc_id", "semi"), f"{folder}/paired")
    sources_df = texts_df.selectExpr("doc_id as source_id", "text as source_text")
    num_tasks = pairs.count() // _PAIRS_PER_TASK
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    if fits_broadcast(texts_df):
        source_ids_df = (
            pairs.repartition(num_tasks + num_cores, "doc_id")
            .groupBy("doc_id")
            .agg(F.expr("array_agg(source_id) as ids"))
        )
        sorted_pairs_df = source_ids_df.selectExpr(
            "doc_id", "explode(sort_array(ids)) as source_id"
        )
        yield sorted_pairs_df.join(F.broadcast(sources_df), "source_id").join(
            F.broadcast(texts_df), "doc_id"
        )
        return
    sizes_df = sources_df.selectExpr("source_id", "octet_length(source_text) as size")
    shuffle_bytes = (
        join_skewed(pairs, sizes_df, ["source_id"]).agg(F.sum("size")).first()[0] or 0
    )
    corpus_bytes = spanned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_rounds = (
        math.ceil(shuffle_bytes / max(corpus_bytes, SOURCE_BYTES_PER_TURN)) or 1
    )
    window_clause = (
        "over (partition by doc_id order by source_id rows unbounded preceding)"
    )
    forward_fill_exprs = [
        f"first({name}) {window_clause} as {name}" for name in ("text", "spans")
    ]
    for round_idx in range(num_rounds):
        round_filter = f"pmod(xxhash64(doc_id), {num_rounds}) = {round_idx}"
        with_source_df = join_skewed(
            pairs.filter(round_filter), sources_df, ["source_id"]
        )
        # A document's own row has a null source_id, so it sorts first and its text is forward-filled to its pairs.
        combined_df = with_source_df.unionByName(
            texts_df.filter(round_filter), allowMissingColumns=True
        )
        combined_df = combined_df.repartition(
            num_tasks // num_rounds + num_cores, "doc_id"
        )
        yield combined_df.selectExpr(
            "doc_id", "source_id", "source_text", *forward_fill_exprs
        ).filter("source_id is not null")


def _further(
    spanned: DataFrame, pairs: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Join both texts to each pair and align them. Seed hits can be numerous, so they are never shuffled."""
    round_dfs = []
    for round_idx, text_pairs_df in enumerate(_with_both_texts(spanned, pairs, folder)):
        full_texts_df = text_pairs_df.selectExpr(
            "*", "0 as start", "0 as first_char", "0 as source_first_char"
        )
        additional_df = full_texts_df.mapInArrow(
            lambda batches: _additional_passage_rows(batches, settings),
            _PASSAGES_SCHEMA,
        )
        round_dfs.append(materialize(additional_df, f"{folder}/more-{round_idx}"))
    return reduce(DataFrame.union, round_dfs)


def _add_remaining_passages(
    corpus: DataFrame, known_df: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Return the known passages plus all passages outside them, matching against any part of any earlier text."""
    spans_df = known_df.selectExpr(
        "doc_id", "first_word as start", "first_word + n_words as end"
    )
    spanned = _join_spans(corpus, spans_df, f"{folder}/known", "left")
    additional_df = _further(
        spanned, possible_pairs(spanned, settings, f"{folder}/pairs"), settings, folder
    )
    affected_df = known_df.join(additional_df, "doc_id", "semi").withColumn(
        "known", F.lit(True)
    )
    passages_by_doc = affected_df.union(
        additional_df.withColumn("known", F.lit(False))
    ).groupBy("doc_id")
    return known_df.join(additional_df, "doc_id", "anti").union(
        passages_by_doc.applyInArrow(_drop_redundant_passages, _PASSAGES_SCHEMA)
    )


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row for each passage that a document duplicates from a document with a smaller id.

    A passage spans code points ``[start, end)`` of ``doc_id`` and ``[source_start, source_end)`` of
    ``source_doc_id``. It has ``n_words`` words starting at ``first_word``. ``edits`` is the number of word-level
    edits relative to the source, ignoring case, and ``identity`` is one minus the edits per word. Passages may
    overlap. Every passage is either reported or overlaps one that is, but it is not reported once per earlier
    document that contains it. Repetition within a single document is not reported.

    Null, empty and short texts have no passages. Rows with a null id are dropped, duplicate ids are deduplicated,
    and extra columns are ignored. An empty corpus returns no rows.
    """
    spark = docs.sparkSession
    corpus = select_texts(deduplicate_by_doc_id(docs))
    with scratch_folder(spark, "passages") as folder, dropping_used_shuffles(spark):
        known_df = _find_near_duplicate_passages(corpus, settings, f"{folder}/close")
        return materialize(
            _add_remaining_passages(corpus, known_df, settings, f"{folder}/short")
        )


def _text_outside_spans() -> Column:
    def append_gap(acc: Column, span: Column) -> Column:
        gap_text = F.substring(
            "text", acc["end"] + 1, F.greatest(span["start"] - acc["end"], F.lit(0))
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(F.concat(acc["kept"], gap_text).alias("kept"), end.alias("end"))

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr("text", acc["end"] + 1))

    return F.aggregate(
        "spans", F.expr("struct('' as kept, 0L as end)"), append_gap, append_tail
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with the passages from ``find_repeated_passages`` removed.

    Null text becomes an empty string.
    """
    spanned = _join_spans(
        select_texts(deduplicate_by_doc_id(docs)), passages, how="left"
    )
    return spanned.select(
        "doc_id", F.coalesce(_text_outside_spans(), "text").alias("text")
    )
