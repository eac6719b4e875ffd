"""Turn raw documents into packed training sequences: quality filtering, deduplication, source mixing and packing.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return a subset
of their input rows with every column unchanged, including extra columns. Null text is treated as empty, and a null
source is treated as a separate source. From the second stage on, rows with a null id are dropped and rows are
deduplicated by id. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.jaccard import drop_near_duplicates
from playcast.llm.mixing import select_mixed_documents
from playcast.llm.packing import pack_documents
from playcast.llm.quality import drop_low_quality, train_quality_model
from playcast.llm.queries import (
    read_documents,
    read_training_labels,
    load_word_vocabulary,
)
from playcast.llm.recipes import drop_exact_duplicates
from playcast.session import apply_runtime_settings
from playcast.sources.folders import materialize, scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and return the documents it accepts."""
    return drop_low_quality(
        docs,
        train_quality_model(
            docs, read_training_labels(apply_runtime_settings(spark), sf_dir)
        ),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    apply_runtime_settings(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of documents with word 5-gram Jaccard similarity >= 0.8."""
    apply_runtime_settings(spark)
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents to match temperature-scaled source weights, in an order that maintains the mix throughout."""
    apply_runtime_settings(spark)
    return select_mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its position in a 4,096-token sequence."""
    apply_runtime_settings(spark)
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    with scratch_folder(spark, "stages") as scratch_dir:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))
