"""Line-level deduplication across documents, for removing boilerplate such as menus and footers.

Two Bloom filters over the line hashes identify candidate duplicates. Only those lines are shuffled as text, to
confirm exact matches and find the first document containing each. False positives cost time but never drop a line.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.bloom import BloomPair
from playcast.llm.corpus import (
    WHITE_SPACE,
    deduplicate_by_doc_id,
    fits_broadcast,
    bind_once,
    select_texts,
)
from playcast.operators.grouping import join_skewed, aggregate_for_join
from playcast.sources.folders import materialize, scratch_folder


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _lines_at(indices: Column) -> Column:
    return bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform(indices, lambda index: lines[index]),
    )


def _find_candidate_lines(
    corpus: DataFrame, min_chars: int, bits_per_line: float
) -> DataFrame:
    """Return each document's indices of lines that may also occur in another document, omitting those with none."""

    def hash_line(line: Column) -> Column:
        # Full lowercasing is faster than ASCII-only lowercasing, and can only add false positives.
        return bind_once(
            _strip_line(line),
            lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(F.lower(key))),
        )

    with scratch_folder(corpus.sparkSession, "lines") as folder:
        hashed = corpus.select(
            "doc_id", F.transform(F.split("text", "\n"), hash_line).alias("hashes")
        )
        hashed = materialize(hashed, f"{folder}/hashes")
        distinct_doc_hashes = hashed.selectExpr(
            "explode(array_distinct(hashes)) as hash"
        ).filter("hash is not null")
        bloom_filters = BloomPair.for_count(distinct_doc_hashes.count(), bits_per_line)
        lines = hashed.selectExpr("doc_id", "posexplode(hashes) as (line, hash)")
        candidates = bloom_filters.suspects(
            lines, bloom_filters.seen_twice(distinct_doc_hashes), f"{folder}/twice"
        )
        return materialize(
            candidates.groupBy("doc_id").agg(F.collect_list("line").alias("suspects"))
        )


def _find_duplicate_lines(candidate_docs: DataFrame) -> DataFrame:
    """Return each document's indices of lines that occur under a smaller ``doc_id``, omitting those with none."""
    indexed_lines = F.arrays_zip(
        F.col("suspects").alias("line"), _lines_at(F.col("suspects")).alias("content")
    )
    key = F.translate(
        _strip_line(F.col("content")), string.ascii_uppercase, string.ascii_lowercase
    )
    lines = candidate_docs.select("doc_id", F.inline(indexed_lines)).select(
        "doc_id", "line", key.alias("key")
    )
    first_occurrences = aggregate_for_join(
        lines, ["key"], F.min("doc_id").alias("first_id")
    )
    duplicates = join_skewed(lines, first_occurrences, ["key"]).filter(
        "doc_id > first_id"
    )
    return duplicates.groupBy("doc_id").agg(F.collect_list("line").alias("repeats"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, bits_per_line: float = 16
) -> DataFrame:
    """Deduplicate lines across documents, returning ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``.

    Texts are split on line feeds. A line's deduplication key is the line with surrounding whitespace trimmed and
    ASCII letters lowercased. Lines with a key of at least ``min_chars`` code points are kept only in the smallest
    ``doc_id`` containing that key, where every occurrence is preserved. ``bits_per_line`` sizes the Bloom filters
    and does not affect the result.

    Null or empty text counts as one empty line. Rows with null IDs are dropped, rows are deduplicated by ID, other
    columns are ignored, and an empty corpus returns no rows.
    """
    corpus = select_texts(deduplicate_by_doc_id(docs))
    candidates = _find_candidate_lines(corpus, min_chars, bits_per_line)
    # Duplicates are a subset of candidates, so one size check covers both. Above the limit, the joins share a shuffle.
    maybe_broadcast = F.broadcast if fits_broadcast(candidates) else lambda df: df
    duplicates = _find_duplicate_lines(
        corpus.join(maybe_broadcast(candidates), "doc_id")
    )

    n_lines = F.size(F.split("text", "\n"))
    retained_indices = F.array_except(F.sequence(F.lit(0), n_lines - 1), "repeats")
    cleaned_text = F.when(
        F.col("repeats").isNotNull(), F.array_join(_lines_at(retained_indices), "\n")
    )
    return corpus.join(maybe_broadcast(duplicates), "doc_id", "left").select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size("repeats"), F.lit(0)).cast("long").alias("n_dropped"),
        cleaned_text.otherwise(F.col("text")).alias("text"),
    )
