"""The operators with production settings over a folder that holds ``documents.parquet`` and ``labels.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm import (
    jaccard,
    licenses,
    lines,
    mixing,
    passages,
    quality,
    recipes,
    sharding,
)
from playcast.llm.corpus import text_or_empty
from playcast.llm.packing import SequencePacker
from playcast.llm.tokens import Vocabulary, tokenize_documents
from playcast.operators.grouping import repartition_small_scan
from playcast.session import query

SHARDS = 40
_DOCUMENTS_PER_GROUP = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text"), _DOCUMENTS_PER_GROUP
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~held_out()).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        wordwise=True,
    )


@query
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_repeated_passages(_read_repartitioned_texts(spark, data_dir))


@query
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return recipes.exact_copies(read_documents(spark, data_dir))


@query
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the restriction level of the strictest one."""
    return licenses.scan_licenses(_read_repartitioned_texts(spark, data_dir))


@query
def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of an earlier document, and hash the remaining text."""
    cleaned = lines.drop_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


@query
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that interleaves sources evenly and down-weights the largest."""
    return mixing.mix_sources(read_documents(spark, data_dir))


@query
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    packer = SequencePacker()
    pieces = tokenize_documents(
        _read_repartitioned_texts(spark, data_dir),
        load_word_vocabulary(),
        packer.capacity,
    )
    return packer.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


@query
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = _read_repartitioned_texts(spark, data_dir)
    scores = quality.score_quality(
        docs, quality.train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


@query
def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (out of 40), its slot in that shard, and its shard after resharding to 41."""
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + 16).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    docs = read_documents(spark, data_dir).select(
        "doc_id", size, checksum, F.lit("key").alias("law")
    )
    return sharding.assign_shards(docs, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


@query
def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its neighbor count at word 5-gram Jaccard similarity >= 0.8."""
    return jaccard.similarity_classes(_read_repartitioned_texts(spark, data_dir))
