"""Helpers for moving small, bounded datasets, such as fitted state, between Spark and Python."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_record_batch(rows: Iterable[Sequence], schema: StructType) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch. Needs no SparkSession, so it can also run on executors."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to keep Python workers out of the query plan."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_batches([to_record_batch(rows, struct)]), struct
    ).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising above ``limit`` rather than silently truncating or exhausting driver memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows
