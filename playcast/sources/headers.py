"""Header-based reading of CSV exports whose column order or count differs between files.

Each line's fields are reordered into the standard layout, unless its file already uses it. The line is then validated
and parsed like any standard line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.text import text_array
from playcast.operators.grouping import join_skewed
from playcast.sources import exports, schemas
from playcast.sources.folders import materialize

_LINES_PER_PART = 500_000


def _get_first_lines(
    lines_df: DataFrame, file_column: str, sort_key: Column
) -> DataFrame:
    non_empty_df = lines_df.withColumn("place", sort_key).filter("line_text != ''")
    return non_empty_df.groupBy(file_column).agg(
        F.min_by("line_text", "place").alias("first_line")
    )


def restore_with_headers(lines_df: DataFrame, path: str) -> None:
    """Like ``restore_export_files``, but sort by ``line_id`` and start every part file with its export's header."""
    parts_df = lines_df.selectExpr(
        "file_name", f"line_id div {_LINES_PER_PART} as part", "line_id", "line_text"
    )
    first_lines_df = _get_first_lines(lines_df, "file_name", F.col("line_id"))
    headers_df = (
        parts_df.select("file_name", "part")
        .distinct()
        .join(first_lines_df, "file_name")
    )
    with_headers_df = parts_df.unionByName(
        headers_df.withColumnRenamed("first_line", "line_text"),
        allowMissingColumns=True,
    )
    sorted_df = with_headers_df.repartition("file_name", "part").sortWithinPartitions(
        "file_name", F.asc_nulls_first("line_id")
    )
    exports.restore_export_files(sorted_df, path)


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, its field count (null if malformed) and the index of each tracking column.

    ``is_standard`` is true when the header lists exactly the tracking columns, in schema order.
    """
    first_lines_df = _get_first_lines(
        lines_df, "file_path", F.struct("block_start", F.monotonically_increasing_id())
    )
    header = F.col("header")
    headers_df = first_lines_df.withColumn(
        "header", F.regexp_replace("first_line", rf"\A{exports.BYTE_ORDER_MARK}", "")
    )
    parsed_df = headers_df.withColumn(
        "names", F.when(exports.has_valid_quoting(header), exports.field_values(header))
    )
    standard_names = text_array(schemas.TRACKING)
    field_indices = F.transform(
        standard_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    layout_columns = {
        "width": F.array_size("names"),
        "places": field_indices,
        "is_standard": F.col("names").eqNullSafe(standard_names),
    }
    return parsed_df.withColumns(layout_columns).drop("names")


def validate_lines_by_header(lines_df: DataFrame) -> DataFrame:
    """Like ``validate_lines_by_position``, but reorder each ``record`` into the standard layout.

    Expects the output of ``read_export_files``. A file's header is its first non-empty line. Each column maps to the
    first field with exactly that name, or to null if there is none; other fields are ignored. A line must have the
    same number of fields as its header.
    """
    line = F.col("line_text")
    is_standard = F.col("is_standard")
    bad_shape, _, bad_number = exports.REJECTION_REASONS
    split_df = join_skewed(
        lines_df, materialize(_parse_header_layouts(lines_df)), ["file_path"]
    ).withColumn(
        "raw",
        F.when(
            ~is_standard & exports.has_valid_quoting(line), exports.raw_fields(line)
        ),
    )
    reordered_line = F.expr(
        "array_join(transform(places, place -> get(raw, place)), ',', '')"
    )
    records_df = split_df.withColumn(
        "record", F.when(is_standard, line).otherwise(reordered_line)
    )
    status = (
        F.when(F.expr("line_text in ('', header, first_line)"), exports.SKIPPED)
        .when(
            ~is_standard & F.expr("coalesce(array_size(raw) != width, true)"), bad_shape
        )
        .when(F.col("record") == exports.HEADER, bad_number)
        .otherwise(exports.line_status("record"))
    )
    return records_df.select("file_name", "line_text", "record", status.alias("status"))
