"""Strict parsing of the tracking CSV exports.

Spark's CSV reader silently repairs malformed quoting, accepts numbers such as ``5f`` and does not report
why it rejected a line. The files are therefore read as text, each line is validated against RFC 4180 and
the declared schema, and only valid lines reach the CSV parser. Records never span lines, so large files
are splittable.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions import text
from playcast.sources import schemas

HEADER = ",".join(schemas.TRACKING)
NULL_TOKEN = "NA"
BYTE_ORDER_MARK = "\ufeff"
SKIPPED, ACCEPTED = "skipped", "accepted"
REJECTION_REASONS = ("bad_shape", "missing_id", "bad_number")

# Columns that are always inferred as strings, even if every observed value is numeric.
FORCED_STRING_COLUMNS = ("wind_speed",)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NULL_FIELD_PATTERN = f'(?:{NULL_TOKEN}|"{NULL_TOKEN}"|""|)'
_VALID_QUOTING_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALID_SHAPE_PATTERN = (
    f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.TRACKING) - 1}}}"
)

# Fast path: numbers too short to overflow can be validated by regex alone. Both IDs must be present.
_SIMPLE_FIELD_PATTERNS = {
    "string": _FIELD_PATTERN,
    "int": f"(?:-?[0-9]{{1,9}}+|{NULL_TOKEN}|)",
    "bigint": f"(?:-?[0-9]{{1,18}}+|{NULL_TOKEN}|)",
    "double": rf"(?:-?[0-9]{{1,18}}+(?:\.[0-9]*+)?|{NULL_TOKEN}|)",
}
_SIMPLE_LINE_PATTERN = "(?=[0-9]++,[0-9])" + ",".join(
    _SIMPLE_FIELD_PATTERNS[dtype] for dtype in schemas.TRACKING.values()
)

_CSV_OPTIONS = {"escape": '"', "nullValue": NULL_TOKEN, "emptyValue": NULL_TOKEN}

# The CSV parser drops the first of these characters and treats the second as the end of a record, leaking
# the remainder into the next line. The rare lines that contain either are split by regex instead.
_PARSER_SENTINELS = ("\x00", "\uffff")


def read_export_files(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the CSV files under a path as ``file_name`` and ``line_text``. Defaults to any standard line separator.

    An export is either a single file or a ``file_name=<name>`` directory of part files, as written by
    ``restore_export_files``. ``file_path`` and ``block_start`` identify the file split each line came from.
    """
    lines_df = spark.read.text(path, lineSep=line_end)
    file_name_expr = "_metadata.file_name"
    if "file_name" in lines_df.columns:
        # An explicit schema stops a name such as 007 from being inferred as a number. An empty name is read as null.
        lines_df = spark.read.schema("value string, file_name string").text(
            path, lineSep=line_end
        )
        file_name_expr = "coalesce(file_name, '')"
    return lines_df.selectExpr(
        f"{file_name_expr} as file_name",
        "value as line_text",
        "_metadata.file_path as file_path",
        "_metadata.file_block_start as block_start",
    )


def restore_export_files(lines_df: DataFrame, path: str) -> None:
    """Write archived export lines as CSV files under a new directory. A large export produces multiple part files.

    Readers strip a byte order mark (BOM) from the start of a part file, so an empty line is inserted before any
    line that starts with one.
    """
    line = F.col("line_text")
    bom_safe_line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    lines_df.select("file_name", bom_safe_line.alias("line_text")).write.partitionBy(
        "file_name"
    ).text(path, lineSep="\n")


def has_valid_quoting(line: Column) -> Column:
    return text.full_match(line, _VALID_QUOTING_PATTERN)


def raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote_field(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty or the null token."""
    unquoted = text.apply_replacements(
        field.substr(F.lit(2), F.length(field) - 2), [('""', '"')]
    )
    is_missing = field.isin("", '""', NULL_TOKEN, f'"{NULL_TOKEN}"')
    return (
        F.when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
    )


def field_values(line: Column) -> Column:
    return F.transform(raw_fields(line), _unquote_field)


def _numbers_are_valid(line: Column) -> Column:
    def is_valid(value: Column, dtype: Column) -> Column:
        return (
            F.when(value.isNull() | (dtype == "string"), True)
            .when(dtype == "double", text.parse_double(value).isNotNull())
            .when(dtype == "int", text.parse_integer(value, "int").isNotNull())
            .otherwise(text.parse_integer(value, "bigint").isNotNull())
        )

    return F.array_min(
        F.zip_with(
            field_values(line), text.text_array(schemas.TRACKING.values()), is_valid
        )
    )


def line_status(column: str = "line_text") -> Column:
    """Classify a line as skipped, accepted, or the first of the ``REJECTION_REASONS`` that applies."""
    line = F.col(column)
    bad_shape, missing_id, bad_number = REJECTION_REASONS
    return (
        F.when(text.full_match(line, _SIMPLE_LINE_PATTERN), ACCEPTED)
        .when(line.isin("", HEADER), SKIPPED)
        .when(~text.full_match(line, _VALID_SHAPE_PATTERN), bad_shape)
        .when(
            line.rlike(rf"\A(?:{_FIELD_PATTERN},)?{_NULL_FIELD_PATTERN},"), missing_id
        )
        .when(_numbers_are_valid(line), ACCEPTED)
        .otherwise(bad_number)
    )


def validate_lines_by_position(lines_df: DataFrame) -> DataFrame:
    """Return each line's ``file_name``, ``line_text`` and ``status``, using the line as is for its 38-field ``record``."""
    return lines_df.select(
        "file_name",
        "line_text",
        F.col("line_text").alias("record"),
        line_status().alias("status"),
    )


def with_parsed_row(validated_df: DataFrame) -> DataFrame:
    """Parse each accepted ``record`` into a tracking ``row`` struct column, which is null for other lines."""
    line = F.col("record")
    is_accepted = F.col("status") == ACCEPTED
    has_sentinel = reduce(or_, map(line.contains, _PARSER_SENTINELS))
    columns = enumerate(schemas.TRACKING.items())
    cast_exprs = (
        f"cast(fields[{index}] as {dtype}) as {name}"
        for index, (name, dtype) in columns
    )
    parsed = F.from_csv(line, schemas.to_ddl(schemas.TRACKING), _CSV_OPTIONS)
    row = F.when(
        F.isnotnull("fields"), F.expr(f"struct({', '.join(cast_exprs)})")
    ).when(is_accepted, parsed)
    split_df = validated_df.withColumn(
        "fields", F.when(is_accepted & has_sentinel, field_values(line))
    )
    return split_df.withColumn("row", row).drop("fields")


def parse_accepted_rows(lines_df: DataFrame) -> DataFrame:
    """Parse each accepted line into a typed tracking row."""
    accepted_df = lines_df.filter(line_status() == ACCEPTED).selectExpr(
        "line_text as record", f"'{ACCEPTED}' as status"
    )
    return with_parsed_row(accepted_df).select("row.*")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``line_text`` and ``reason`` of each rejected line."""
    validated_df = lines_df.select(
        "file_name", "line_text", line_status().alias("reason")
    )
    return validated_df.filter(F.col("reason").isin(*REJECTION_REASONS))


def count_lines_by_status(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by status."""
    statuses_df = lines_df.select("file_name", line_status().alias("status"))
    count_exprs = (
        F.expr(f"count_if(status = '{status}') as {status}")
        for status in (SKIPPED, *REJECTION_REASONS, ACCEPTED)
    )
    return statuses_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *count_exprs
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Count each column's missing, integer, decimal and text values, and infer the narrowest type that fits them."""
    line, value = F.col("line_text"), F.col("value")
    records_df = lines_df.filter(
        (line != HEADER) & text.full_match(line, _VALID_SHAPE_PATTERN)
    )
    fields_df = records_df.select(
        F.posexplode(raw_fields(line)).alias("place", "field")
    )
    value_type = (
        F.when(value.isNull(), "missing")
        .when(text.parse_integer(value, "bigint").isNotNull(), "integer")
        .when(text.parse_double(value).isNotNull(), "decimal")
        .otherwise("text")
    )
    type_counts_df = (
        fields_df.select("place", _unquote_field(F.col("field")).alias("value"))
        .groupBy("place", value_type.alias("kind"))
        .count()
    )

    indices_df = lines_df.sparkSession.range(0, len(schemas.TRACKING), 1, 1).selectExpr(
        "int(id) as place"
    )
    count_exprs = (
        F.expr(f"sum(if(kind = '{kind}', count, 0)) as n_{kind}")
        for kind in ("missing", "integer", "decimal", "text")
    )
    column_name = F.get(text.text_array(schemas.TRACKING), "place").alias("column_name")
    inferred_type = (
        F.when(
            F.col("column_name").isin(*FORCED_STRING_COLUMNS)
            | F.expr("n_text > 0 or n_integer + n_decimal = 0"),
            "string",
        )
        .when(F.expr("n_decimal > 0"), "double")
        .otherwise("bigint")
    )
    column_stats_df = (
        type_counts_df.unionByName(indices_df, allowMissingColumns=True)
        .groupBy(column_name)
        .agg(*count_exprs)
    )
    return column_stats_df.withColumn("inferred_type", inferred_type)
