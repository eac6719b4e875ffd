import csv

import pyarrow.parquet as pq
import pytest

from playcast.cli import main, get_named_queries
from playcast.jobs.ingest import get_results_table
from playcast.sources.tables import StoredTable
from tests.compare import assert_same_rows, run_named_statement


def run(command, *args, **options):
    main(
        [
            command,
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_prints_every_query_with_its_docstring(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in get_named_queries().items()
    }


def test_query_writes_parquet_output(spark, tiny_dir, tmp_path):
    run("query", "value_counts", data=tiny_dir, output=tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_named_statement("value_counts", tiny_dir),
    )


def test_forecast_runs_end_to_end_from_csv(spark, odd_dir, tmp_path):
    lines = pq.read_table(f"{odd_dir}/tracking_csv.parquet")["line_text"].to_pylist()
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    feed_path = f"{odd_dir}/tracking_feed.parquet"
    output_dir = tmp_path / "out"
    run(
        "forecast",
        csv=tmp_path / "export.csv",
        feed=feed_path,
        lookups=odd_dir,
        output=output_dir,
        trees=3,
        min_leaf=4,
    )

    files = (output_dir / "published").glob("*/*.csv")
    published_rows = [
        row
        for file in files
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]
    latest_cdfs = {
        row.play_id: row.cdf
        for row in sorted(
            StoredTable(spark, str(output_dir / "forecasts")).read().collect()
        )
    }
    assert sorted(
        (int(play_id), list(map(float, cdf))) for play_id, *cdf in published_rows
    ) == sorted(latest_cdfs.items())
    assert set(latest_cdfs) == set(
        run_named_statement("feed_play_features", odd_dir)["play_id"].to_pylist()
    )


def test_score_without_model_exits_with_clear_error(odd, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            "score",
            model=tmp_path,
            feed=odd.path("tracking_feed"),
            output=tmp_path / "out",
        )
    assert "Nothing has been published" in capsys.readouterr().err


def test_downstream_job_reads_published_table_and_rerun_overwrites_output(
    spark, tiny_dir, tmp_path
):
    plays_table = StoredTable(spark, str(tmp_path / "plays"))
    run("grow-history", data=tiny_dir, output=tmp_path / "history")
    run(
        "plays",
        tracking=tmp_path / "history",
        lookups=tiny_dir,
        output=tmp_path / "plays",
    )
    count_with_feed = plays_table.read().count()
    run(
        "plays",
        tracking=f"{tiny_dir}/tracking.parquet",
        lookups=tiny_dir,
        output=tmp_path / "plays",
    )
    assert (
        count_with_feed
        > plays_table.read().count()
        == run_named_statement("play_features", tiny_dir).num_rows
    )
