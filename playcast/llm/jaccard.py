"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated, so exact copies add no comparisons.
2. Band hashes are shuffled to find each bucket's *leader*, its smallest ID.
3. The candidates of a hot leader are each compared with their most central member. Those close to it form a
   *core*, whose pairs all meet the threshold by the triangle inequality and are counted without being compared.
4. Each text is replicated per distinct leader, usually one or two, rather than per band or candidate pair.
   Candidates are salted into blocks, and each pair of blocks is a *tile*, unless both belong to the core.
5. Each pair is verified on its full sets exactly once, in the tile of its first shared bucket. A tile
   returns link counts and a spanning forest, so its output is no larger than its input.

A large cluster of near-duplicates therefore takes linear time. Candidates outside its core are compared with all
others, in tiles of bounded size.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.arrow import to_list_array
from playcast.llm.components import connected_components
from playcast.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_for_join,
    select_texts,
    exclude_documents,
)
from playcast.llm.minhash import Banding, hash_ngram_sets
from playcast.llm.tiles import tile_forest, tile_pairs
from playcast.llm.words import slice_batches
from playcast.operators.grouping import join_skewed, aggregate_for_join
from playcast.sources.folders import materialize, scratch_folder
from playcast.sources.small import create_small_df

_CORES_SCHEMA = "doc_id long, core long, copies long"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``ngram_words``-gram sets have a similarity of at least ``threshold``.

    Up to ``max_hashes`` MinHash values are banded so that a pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. ``block_documents`` and ``block_ngrams`` control
    tile size and do not affect the result.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_documents: int = 512
    block_ngrams: int = 500_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _compute_sketches(corpus: DataFrame, settings: JoinSettings) -> DataFrame:
    banding = settings.banding

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hash_ngram_sets(batch["text"], settings.ngram_words)
            digests = [
                hashlib.blake2b(ngrams, digest_size=16).digest() for ngrams in sets
            ]
            columns = [
                batch["doc_id"],
                digests,
                list(map(len, sets)),
                to_list_array(banding.hashes(sets)),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "ngrams", "buckets"])

    return corpus.mapInArrow(
        sketch_batches, "doc_id long, digest binary, ngrams long, buckets array<long>"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("ngrams").alias("ngrams"),
        F.first("buckets").alias("buckets"),
    )


def _find_candidates(sets: DataFrame, bands: int) -> DataFrame:
    """Return one row per set and distinct ``leader``, for sets that share a bucket with another set.

    ``leaders`` holds the leader for each band; a set in a singleton bucket is its own leader. ``company`` is the
    total size of the set's shared buckets, which is highest for the most central set in a cluster.
    """
    entries = sets.selectExpr("doc_id", "posexplode(buckets) as (band, bucket)")
    buckets = aggregate_for_join(
        entries,
        ["bucket"],
        F.min("doc_id").alias("leader"),
        F.count("*").alias("members"),
    )
    collisions = join_skewed(entries, buckets.filter("members > 1"), ["bucket"])
    leaders_by_band = F.expr(
        "map_from_entries(collect_list(struct(band, leader))) as shared"
    )
    shared_buckets = collisions.groupBy("doc_id").agg(
        leaders_by_band, F.sum("members").alias("company")
    )
    return shared_buckets.join(sets, "doc_id").selectExpr(
        "doc_id",
        "copies",
        "ngrams",
        "company",
        f"transform(sequence(0, {bands - 1}), band -> coalesce(try_element_at(shared, band), doc_id)) as leaders",
        "explode(array_distinct(map_values(shared))) as leader",
    )


def _blocks(settings: JoinSettings, condition: str = "true") -> Column:
    """Return an aggregate expression for the number of blocks needed by the candidates matching ``condition``."""
    count = F.count_if(F.expr(condition))
    ngrams = F.sum(F.expr(f"if({condition}, ngrams, 0)"))
    return F.least(
        F.ceil(
            F.greatest(count / settings.block_documents, ngrams / settings.block_ngrams)
        ),
        count,
    )


def _find_cores(
    corpus: DataFrame,
    candidates: DataFrame,
    core_threshold: float,
    settings: JoinSettings,
    folder: str,
) -> DataFrame:
    """Return the sets with at least ``core_threshold`` similarity to the centre of their largest hot leader's group.

    The ``core`` column holds the centre's ID.
    """
    group_sizes = candidates.groupBy("leader").agg(
        _blocks(settings).alias("blocks"), F.count("*").alias("followers")
    )
    hot_leaders = materialize(group_sizes.filter("blocks > 2"), f"{folder}/crowds")
    if hot_leaders.isEmpty():
        return create_small_df(corpus.sparkSession, [], _CORES_SCHEMA).limit(0)
    assignments = join_skewed(candidates, hot_leaders, ["leader"]).groupBy(
        "doc_id", "copies", "company"
    )
    assignments = assignments.agg(
        F.expr("min(struct(-followers, leader)).leader as home")
    )
    assigned_docs = materialize(
        corpus.join(materialize_for_join(assignments, f"{folder}/homes"), "doc_id"),
        f"{folder}/crowded",
    )
    centres = aggregate_for_join(
        assigned_docs, ["home"], F.expr("min(struct(-company, doc_id, text)) as centre")
    )

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = [
                hash_ngram_sets(batch[name], settings.ngram_words)
                for name in ("text", "centre_text")
            ]
            intersection_sizes = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*sets)]
            )
            union_sizes = (
                np.sum([list(map(len, side)) for side in sets], axis=0)
                - intersection_sizes
            )
            yield batch.filter(
                intersection_sizes / union_sizes >= core_threshold
            ).select(["doc_id", "core", "copies"])

    centre_pairs = join_skewed(assigned_docs, centres, ["home"]).selectExpr(
        "doc_id",
        "centre.doc_id as core",
        "copies",
        "text",
        "centre.text as centre_text",
    )
    return materialize(
        centre_pairs.mapInArrow(filter_core_members, _CORES_SCHEMA), f"{folder}/cores"
    )


def _assign_blocks(
    candidates: DataFrame, cores: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each candidate a ``block`` per leader, to be compared with that leader's first ``meets`` blocks.

    A leader's largest core occupies the last blocks and is compared only with the blocks before them. A set that
    belongs to no core uses its own ID as ``core``.
    """
    core_sizes = candidates.join(cores, "doc_id").groupBy("leader", "core").count()
    largest_cores = aggregate_for_join(
        core_sizes, ["leader"], F.expr("min(struct(-count, core)).core as largest")
    )
    flagged = join_skewed(
        candidates.join(cores.drop("copies"), "doc_id", "left"),
        largest_cores,
        ["leader"],
        "left",
    )
    flagged = flagged.withColumn("inside", F.expr("coalesce(core = largest, false)"))
    block_counts = _blocks(settings, "not inside").alias("outer_blocks"), _blocks(
        settings, "inside"
    ).alias("inner_blocks")
    with_counts = join_skewed(
        flagged,
        aggregate_for_join(flagged, ["leader"], *block_counts).filter(
            "outer_blocks > 0"
        ),
        ["leader"],
    )
    assignment_sql = """struct(
        leader,
        if(inside, outer_blocks, 0) + pmod(xxhash64(doc_id), if(inside, inner_blocks, outer_blocks)) as block,
        outer_blocks + if(inside, 0, inner_blocks) as meets
    )"""
    return with_counts.groupBy("doc_id").agg(
        F.first("copies").alias("copies"),
        F.first(F.coalesce("core", "doc_id")).alias("core"),
        F.first("leaders").alias("leaders"),
        F.expr(f"collect_list({assignment_sql}) as seats"),
    )


class _SimilarityJoin:
    """Materialized stages shared by all join outputs. Core detection is skipped if ``core_threshold`` is None."""

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings,
        core_threshold: float | None,
        folder: str,
    ):
        self.settings = settings
        self.corpus = select_texts(deduplicate_by_doc_id(docs))
        self.sketches = materialize(
            _compute_sketches(self.corpus, settings), f"{folder}/sketches"
        )
        self.sets = materialize(_deduplicate_sets(self.sketches), f"{folder}/sets")
        candidates = materialize(
            _find_candidates(self.sets, settings.banding.bands), f"{folder}/candidates"
        )
        if core_threshold is None:
            self.cores = create_small_df(docs.sparkSession, [], _CORES_SCHEMA).limit(0)
        else:
            self.cores = _find_cores(
                self.corpus, candidates, core_threshold, settings, folder
            )
        self.seats = materialize_for_join(
            _assign_blocks(candidates, self.cores, settings), f"{folder}/seats"
        )

    def by_tile(
        self, verify: Callable[[pa.Table, int, float], pa.Table], schema: str
    ) -> DataFrame:
        n = self.settings.ngram_words
        threshold = self.settings.threshold
        assigned_docs = self.corpus.join(self.seats, "doc_id").selectExpr(
            "* except (seats)", "inline(seats)"
        )
        tiles = assigned_docs.selectExpr(
            "*", "explode(sequence(0, meets - 1)) as other"
        ).selectExpr(
            "* except (meets, other)",
            "least(block, other) as low",
            "greatest(block, other) as high",
        )
        return tiles.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: verify(tile, n, threshold), schema
        )

    def core_forests(self) -> DataFrame:
        """Return the spanning forest and link counts for pairs within each core, in the ``tile_forest`` format."""
        core_aggs = F.min("doc_id").alias("parent"), F.sum("copies").alias("documents")
        members = join_skewed(
            self.cores, aggregate_for_join(self.cores, ["core"], *core_aggs), ["core"]
        )
        return members.selectExpr("doc_id", "parent", "documents - copies as links")

    def members(self, sets: DataFrame) -> DataFrame:
        """Join each document to its n-gram set's columns, with the set's smallest ID as ``set_id``."""
        set_attributes = sets.drop("buckets").withColumnRenamed("doc_id", "set_id")
        return join_skewed(
            self.sketches.select("doc_id", "digest"), set_attributes, ["digest"]
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a larger ``other_id`` and their exact ``jaccard`` similarity.

    Documents with identical sets are represented by their smallest ID; the others are paired only with that ID,
    at similarity 1. A group of n distinct texts can have n² pairs; ``similarity_classes`` avoids listing them.
    """
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        join = _SimilarityJoin(docs, settings, None, folder)
        duplicate_pairs = (
            join.members(join.sets)
            .filter("doc_id != set_id")
            .selectExpr("set_id", "doc_id", "1d")
        )
        return materialize(
            join.by_tile(
                tile_pairs, "doc_id long, other_id long, jaccard double"
            ).union(duplicate_pairs)
        )


def _compute_classes(
    docs: DataFrame, settings: JoinSettings, core_threshold: float, folder: str
) -> DataFrame:
    join = _SimilarityJoin(docs, settings, core_threshold, folder)
    forests = join.by_tile(
        tile_forest, "doc_id long, parent long, links long"
    ).unionByName(join.core_forests())
    forests = materialize(forests, f"{folder}/forests")
    edges = forests.filter("doc_id != parent").selectExpr("doc_id as child", "parent")
    roots = connected_components(edges, f"{folder}/components").withColumnRenamed(
        "child", "doc_id"
    )
    link_counts = forests.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return join.members(
        join.sets.join(link_counts, "doc_id", "left").join(roots, "doc_id", "left")
    ).selectExpr(
        "doc_id",
        "coalesce(parent, set_id) as class_id",
        "copies - 1 + coalesce(links, 0) as n_links",
    )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates. A class
    is a connected component of the similarity graph, identified by its smallest ``doc_id``. Case and whitespace
    differences are ignored. A text shorter than one n-gram matches only texts with the same words, so null, empty
    and whitespace-only texts form one class. Rows with null IDs are dropped, rows are deduplicated by ID, other
    columns are ignored, and an empty corpus returns no rows.
    """
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        # By the triangle inequality, two sets within half the maximum distance of a centre also match each other.
        return materialize(
            _compute_classes(docs, settings, (1 + settings.threshold) / 2, folder)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each of the ``similarity_classes``, preserving all columns."""
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        # Link counts are not needed here, so a core can include every set that matches its centre.
        classes = _compute_classes(docs, settings, settings.threshold, folder)
        duplicate_ids = materialize_for_join(
            classes.filter("doc_id != class_id").select("doc_id")
        )
    return exclude_documents(deduplicate_by_doc_id(docs), duplicate_ids)
