"""Corpus helpers: deduplicate by document ID, and broadcast small per-document tables to avoid shuffling text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from playcast.sources.folders import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Session config key for the maximum estimated size, in bytes, of a table to broadcast.
BROADCAST_LIMIT_SETTING = "spark.playcast.llm.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            F.lit(24).cast("long"),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return F.coalesce(total, F.lit(8))
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    return F.lit(8)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's ``BROADCAST_LIMIT_SETTING``."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    ) <= limit


def materialize_for_join(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame that will be joined with the corpus, and estimate its size.

    A small result gets a broadcast hint, which avoids shuffling the text. A large one uses a shuffle join.
    """
    materialized = materialize(df, path)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preferring the longest, then lexicographically greatest, text.

    Duplicates are detected from the ID column alone, and only rows with duplicate IDs are aggregated in full.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return valid_docs
    duplicate_ids = materialize_for_join(duplicate_ids)
    text_sort_keys = (
        [F.length(text_or_empty()), text_or_empty()] if "text" in docs.columns else []
    )
    rank = F.struct(*text_sort_keys, F.struct("*").cast("string"))
    ranked = valid_docs.select("doc_id", F.struct("*").alias("row"), rank.alias("rank"))
    duplicates = ranked.join(duplicate_ids, "doc_id", "semi")
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return exclude_documents(valid_docs, duplicate_ids).unionByName(deduplicated)


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, preserving column order."""
    return docs.join(ids, "doc_id", "anti").select(docs["*"])
