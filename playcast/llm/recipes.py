"""Exact deduplication with content-defined chunking, using only Spark SQL expressions.

Each text is split into content-defined chunks, identical chunks get the same collision-checked identifier, and
documents are compared by recipe (their ordered list of chunk identifiers). Text is shuffled once, as chunks that
are first deduplicated within each partition. Later stages move only eight bytes per chunk.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.llm.corpus import (
    WHITE_SPACE,
    deduplicate_by_doc_id,
    materialize_for_join,
    select_texts,
    exclude_documents,
)
from playcast.operators.grouping import join_skewed, aggregate_for_join
from playcast.sources.folders import materialize, scratch_folder


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits UTF-8 bytes after each window whose rolling hash equals a fixed value.

    Each byte maps to one pseudo-random bit, and the hash consists of the bits of the last ``window`` bytes. A
    boundary therefore occurs about every ``2 ** window`` bytes, and an edit shifts only nearby boundaries. This
    hash can be matched with a regular expression. ``hash_bits`` is the width of a chunk identifier; results are
    exact at any width.
    """

    min_bytes: int = 256
    max_bytes: int = 4096
    window: int = 9
    hash_bits: int = 64

    def __post_init__(self):
        if not (
            0 < self.window <= self.min_bytes <= self.max_bytes
            and 0 < self.hash_bits <= 64
        ):
            raise ValueError(
                "Need 0 < window <= min_bytes <= max_bytes and 1 to 64 hash bits"
            )

    def _pattern(self) -> str:
        bits = [
            (hashlib.sha256(bytes([byte // 2])).digest()[0] + byte) % 2
            for byte in range(256)
        ]
        char_classes = [
            "["
            + "".join(rf"\x{byte:02x}" for byte in range(256) if bits[byte] == bit)
            + "]"
            for bit in (0, 1)
        ]
        boundary = "".join(
            char_classes[position.bit_count() % 2] for position in range(self.window)
        )
        return f"(?s).{{{self.min_bytes - self.window},{self.max_bytes - self.window}}}?{boundary}|.{{1,{self.max_bytes}}}"

    def chunks(self, text: Column) -> Column:
        """Split a text into ordered chunks, with one Latin-1 character per byte. An empty text has no chunks."""
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(self._pattern()), 0
        )

    def identifier(self, chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - self.hash_bits)


def remove_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def _chunk_documents(corpus: DataFrame, chunker: Chunker) -> DataFrame:
    normalized = corpus.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        remove_white_space(F.col("text")).alias("text"),
    )
    return normalized.select(
        "doc_id",
        "n_chars",
        F.sha2("text", 256).alias("text_sha256"),
        chunker.chunks(F.col("text")).alias("chunks"),
    )


def _build_recipes_and_collisions(
    chunked_docs: DataFrame, chunker: Chunker
) -> DataFrame:
    """Return one row per document ``recipe`` and one per colliding ``identifier`` (``contents`` > 1).

    Recipes pass through the collision check as separate rows, so each text is read and chunked only once.
    """
    identifiers = F.transform("chunks", chunker.identifier).alias("identifiers")
    recipe = F.array(F.struct("doc_id", "n_chars", "text_sha256", identifiers)).alias(
        "recipe"
    )
    entries = chunked_docs.select(
        F.inline(
            F.arrays_zip(
                recipe, F.expr("array_prepend(chunks, string(null))").alias("chunk")
            )
        )
    )
    by_identifier = entries.distinct().groupBy(
        "recipe", chunker.identifier(F.col("chunk")).alias("identifier")
    )
    return by_identifier.agg(F.count("*").alias("contents")).filter(
        "recipe is not null or contents > 1"
    )


def _build_verified_recipes(
    corpus: DataFrame, chunker: Chunker, folder: str
) -> DataFrame:
    chunked_docs = _chunk_documents(corpus, chunker)
    recipes_and_collisions = materialize(
        _build_recipes_and_collisions(chunked_docs, chunker), f"{folder}/found"
    )
    recipes = recipes_and_collisions.filter("contents = 1").select("recipe.*")
    colliding_ids = recipes_and_collisions.filter("contents > 1").select("identifier")
    empty_variants = F.array().cast("array<struct<place: int, variant: int>>")
    if colliding_ids.count() == 0:
        return recipes.withColumn("variants", empty_variants)

    chunks = chunked_docs.select(
        "doc_id", F.posexplode("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("identifier", chunker.identifier(F.col("chunk")))
    colliding_chunks = materialize(
        chunks.join(colliding_ids, "identifier", "semi"), f"{folder}/clashes"
    )
    variant = F.row_number().over(Window.partitionBy("identifier").orderBy("chunk"))
    chunk_variants = (
        colliding_chunks.select("identifier", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    sorted_variants = F.sort_array(F.collect_list(F.struct("place", "variant")))
    variants = (
        join_skewed(colliding_chunks, chunk_variants, ["chunk"])
        .groupBy("doc_id")
        .agg(sorted_variants.alias("variants"))
    )
    return recipes.join(variants, "doc_id", "left").withColumn(
        "variants", F.coalesce("variants", empty_variants)
    )


def chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each document's ``n_chars``, plus the ``text_sha256`` and recipe of its text with whitespace removed.

    A recipe consists of ``identifiers`` (one hash per chunk) and ``variants``. Chunks that share an identifier are
    compared in full. On a hash collision the distinct chunks are numbered, and ``variants`` records the position
    and number of each one. Within a run, two recipes are therefore equal if and only if their texts are equal.
    """
    with scratch_folder(docs.sparkSession, "recipes") as folder:
        return materialize(
            _build_verified_recipes(
                select_texts(deduplicate_by_doc_id(docs)), chunker, folder
            )
        )


def exact_copies(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose texts are identical after removing whitespace.

    Returns one row per document: ``doc_id``, ``keep_id`` (the group's canonical document), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalized text. The document with the most code points is kept, with
    ties broken by smallest id. Null, empty and blank texts form one group. Rows with a null id are skipped, rows
    are deduplicated by id, extra columns are ignored, and an empty corpus returns no rows.
    """
    recipes = chunk_recipes(docs, chunker)
    join_keys = ["identifiers", "variants"]
    keep_id = F.expr("min(struct(-n_chars, doc_id)).doc_id as keep_id")
    groups = aggregate_for_join(
        recipes, join_keys, keep_id, F.count("*").alias("group_size")
    )
    return join_skewed(recipes, groups, join_keys).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id as kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Keep only the canonical row of each ``exact_copies`` group, preserving all columns."""
    duplicate_ids = exact_copies(docs, chunker).filter("not kept").select("doc_id")
    return exclude_documents(
        deduplicate_by_doc_id(docs), materialize_for_join(duplicate_ids)
    )
