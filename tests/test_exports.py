"""Test CSV loading. The corrupted lines are synthetic."""

import csv
import math
import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playcast.jobs.ingest import load_exports, load_exports_by_header
from playcast.plans.exports import load_csv_by_header, scan_csv
from playcast.sources import exports, schemas
from playcast.sources.small import create_small_df
from playcast.sources.tables import StoredTable
from tests.builders import make_csv_line
from tests.compare import assert_same_rows


def split_fields_strict(line):
    """Split a CSV record into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def convert_field(field, data_type):
    if field in ("", "NA"):
        return None
    if data_type == "string":
        return field
    if not re.fullmatch(r"[-+.eE0-9]+", field):
        raise ValueError(field)
    value, limit = (
        (float(field), math.inf)
        if data_type == "double"
        else (int(field), 2**31 if data_type == "int" else 2**63)
    )
    if not (-limit <= value < limit and math.isfinite(value)):
        raise ValueError(field)
    return value


def reference_parse_line(line):
    fields = split_fields_strict(line)
    try:
        row = [
            convert_field(*pair)
            for pair in zip(fields or [], schemas.TRACKING.values(), strict=True)
        ]
    except ValueError:
        return None
    return None if None in row[:2] else row


def generate_random_lines(num_lines):
    rng = random.Random(7)
    tokens = ['""', "NA", *'"",#\\\' \t\r\n\0￿﻿aé1-.e']
    for play_id in range(num_lines):
        text = "".join(rng.choices(tokens, k=rng.randrange(5)))
        field = text if rng.random() < 0.5 else '"' + text.replace('"', '""') + '"'
        yield make_csv_line(
            play_id=str(play_id),
            **{rng.choice(["team", "turf", "wind_speed", "x", "yards"]): field},
        )


def test_parsing_matches_reference_parser(spark):
    lines = list(generate_random_lines(6_000))
    parsed_df = exports.parse_accepted_rows(
        create_small_df(spark, [[line] for line in lines], "line_text string")
    )
    rows_by_play_id = {row.play_id: list(row) for row in parsed_df.collect()}
    assert 2_000 < len(rows_by_play_id) < 5_000
    assert [
        line
        for play_id, line in enumerate(lines)
        if rows_by_play_id.get(play_id) != reference_parse_line(line)
    ] == []


def test_load_is_idempotent_and_quarantines_bad_lines(spark, tmp_path):
    bad_lines = {
        make_csv_line(turf='"open'): "bad_shape",
        make_csv_line(player_id="NA"): "missing_id",
        make_csv_line(x="5f"): "bad_number",
    }
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/week1.csv").write_bytes(
        "\r\n".join(
            [exports.HEADER, *bad_lines, make_csv_line(), "", make_csv_line()]
        ).encode()
    )
    for _ in range(2):
        loaded_df = load_exports(
            exports.read_export_files(spark, str(tmp_path / "csv")),
            str(tmp_path / "out"),
        )
    assert [row.yards for row in loaded_df.collect()] == [4, 4]
    quarantined_rows = (
        StoredTable(spark, str(tmp_path / "out/quarantine")).read().collect()
    )
    assert sorted(map(tuple, quarantined_rows)) == sorted(
        ("week1.csv", *rejection) for rejection in bad_lines.items()
    )


def make_archive_df(spark, files):
    lines = [(name, line) for name, content in files.items() for line in content]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return create_small_df(
        spark, rows[::-1], "line_id bigint, file_name string, line_text string"
    )


def test_file_round_trip_preserves_boms_and_numeric_file_names(spark, tmp_path):
    bom_line = exports.BYTE_ORDER_MARK + make_csv_line()
    lines_df = make_archive_df(
        spark,
        {
            "007": [bom_line, make_csv_line(), bom_line],
            "1.50": [bom_line, "short"],
            "": ["short"],
        },
    )
    exports.restore_export_files(lines_df, str(tmp_path / "csv"))
    loaded_df = load_exports(
        exports.read_export_files(spark, str(tmp_path / "csv"), "\n"),
        str(tmp_path / "out"),
    )
    assert (
        loaded_df.count()
        == sum(
            row.accepted for row in exports.count_lines_by_status(lines_df).collect()
        )
        == 1
    )
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "out/quarantine")).read(),
        exports.get_rejected_lines(lines_df),
    )


def test_each_file_is_parsed_using_its_own_header(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("playcast.sources.headers._LINES_PER_PART", 3)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reordered_header = 'y,note,x,"player_id",play_id,x,turf'
    files = {
        "swapped": [
            "",
            "\ufeff" + reordered_header,
            '1.5,"a,b",2,7,1,junk,"x ""y"""',
            reordered_header,
            "1,,5f,7,1,,",
            "1,,2,7,1,",
        ],
        "narrow": [
            "player_id,play_id,X, y",
            "8,2,3,4",
            "8,2,3,4",
            "NA,2,3,4",
            '8,2,"3,4',
        ],
        "broken": ['play_id,"player_id', "3,9"],
        "no ids": ["x", "1"],
        "blank": ["", ""],
    }
    make_archive_df(spark, files).write.parquet(str(tmp_path / "tracking_csv.parquet"))
    loaded_df = load_csv_by_header(spark, str(tmp_path))
    assert loaded_df.columns == ["file_name", *schemas.TRACKING]
    rows = sorted(
        tuple(value for value in row if value is not None)
        for row in loaded_df.collect()
    )
    assert rows == [
        ("narrow", 2, 8),
        ("narrow", 2, 8),
        ("swapped", 1, 7, 2.0, 1.5, 'x "y"'),
    ]


def test_load_by_header_matches_load_by_position_for_standard_header(spark, tmp_path):
    lines = [line for line in generate_random_lines(2_000) if "\n" not in line]
    make_archive_df(spark, {"a": [exports.HEADER, *lines]}).write.parquet(
        str(tmp_path / "tracking_csv.parquet")
    )
    assert_same_rows(
        load_csv_by_header(spark, str(tmp_path)).drop("file_name"),
        scan_csv(spark, str(tmp_path)),
    )


def write_and_read_exports(spark, directory, files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_bytes("\n".join(lines).encode())
    return exports.read_export_files(spark, str(directory), "\n")


def test_simple_lines_in_standard_layout_skip_raw_field_splitting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "field_values", lambda line: F.split(line, ","))
    monkeypatch.setattr(
        exports, "raw_fields", lambda line: F.raise_error(line).cast("array<string>")
    )
    lines_df = write_and_read_exports(
        spark, tmp_path / "csv", {"a": [exports.HEADER, make_csv_line()]}
    )
    assert [
        row.yards
        for row in load_exports_by_header(lines_df, str(tmp_path / "out")).collect()
    ] == [4]


def test_edge_case_lines_load_identically_in_standard_and_custom_layouts(
    spark, tmp_path
):
    header = exports.BYTE_ORDER_MARK + ",".join(
        f'"{name}"' for name in schemas.TRACKING
    )
    lines = [line for line in generate_random_lines(500) if "\n" not in line]
    standard_lines = [
        header,
        *lines,
        exports.HEADER,
        "short",
        make_csv_line(play_id="NA"),
        make_csv_line() + ",1",
    ] * 2
    files = {
        "standard": ["", *standard_lines],
        "wider": ["", *(f"{line},note" for line in standard_lines)],
    }
    loaded_df = load_exports_by_header(
        write_and_read_exports(spark, tmp_path / "csv", files), str(tmp_path / "out")
    )
    quarantine_df = StoredTable(spark, str(tmp_path / "out/quarantine")).read()
    assert {row.reason for row in quarantine_df.collect()} == set(
        exports.REJECTION_REASONS
    )
    for df in (
        loaded_df,
        quarantine_df.withColumn("line_text", F.replace("line_text", F.lit(",note"))),
    ):
        assert_same_rows(
            *(df.filter(F.col("file_name") == name).drop("file_name") for name in files)
        )


@pytest.mark.parametrize("load", [load_exports, load_exports_by_header])
def test_accepted_rows_are_written_once_without_extra_columns(
    spark, tmp_path, monkeypatch, load
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        written_df = spark.read.parquet(path)
        row_counts.append(written_df.count() if "yards" in written_df.columns else 0)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    lines = [
        exports.HEADER,
        make_csv_line(),
        make_csv_line(),
        make_csv_line(team="NA"),
        "short",
    ]
    loaded_df = load(
        write_and_read_exports(spark, tmp_path / "csv", {"a": lines}),
        str(tmp_path / "out"),
    )
    assert sum(row_counts) == len(lines)
    assert [row.team for row in loaded_df.sort("team").collect()] == [
        None,
        "home",
        "home",
    ]
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "out/tracking")).read(), loaded_df
    )
    assert sorted(directory.name for directory in (tmp_path / "out").iterdir()) == [
        "quarantine",
        "tracking",
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["short", "short"], [make_csv_line(), make_csv_line()]]
)
def test_load_overwrites_both_tables_even_with_empty_output(spark, tmp_path, texts):
    load_exports(
        make_archive_df(spark, {"earlier": [make_csv_line(), "short"]}), str(tmp_path)
    )
    loaded_df = load_exports(make_archive_df(spark, {None: texts}), str(tmp_path))
    tracking_df, quarantine_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("tracking", "quarantine")
    )
    assert tracking_df.dtypes == loaded_df.dtypes == list(schemas.TRACKING.items())
    assert tracking_df.count() == loaded_df.count() == texts.count(make_csv_line())
    rejected_row = {"file_name": None, "line_text": "short", "reason": "bad_shape"}
    assert [row.asDict() for row in quarantine_df.collect()] == [
        rejected_row
    ] * texts.count("short")
