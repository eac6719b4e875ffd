"""Test table storage, shared directories and ingestion jobs."""

from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playcast.jobs import ingest
from playcast.sources import folders, schemas, tables
from playcast.sources.tables import MergedTable, StoredTable
from tests.builders import make_delivery, make_df, make_play, result
from tests.compare import assert_same_rows


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(50).selectExpr(
        "if(id = 49, raise_error('stopped'), id) as id"
    )
    for write in (table.replace, lambda df: table.append(df, "monday")):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
        assert ids(StoredTable(spark, str(tmp_path))) == [0, 1]
    table.append(spark.range(5, 6), "monday")
    assert ids(table) == [0, 1, 5]


def test_replace_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(2))
    table.replace(spark.range(7, 8))
    assert (ids(table), previous_df.count(), (tmp_path / "notes.txt").exists()) == (
        [7],
        2,
        True,
    )


def test_merge_is_idempotent_after_compaction(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id")), fan_in=3
    )
    for batch_id in (1, 2, 4, 2, 8, 8):
        table.merge(spark.range(batch_id, batch_id + 1), str(batch_id))
    assert ids(table) == [15]
    assert len(table.versions.current()) == 2


def test_cleanup_bounds_directory_count_and_deletes_only_owned_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "REMEMBERED_WRITES", 4)
    StoredTable(spark, str(tmp_path)).append(spark.range(1), "0")
    table = StoredTable(spark, str(tmp_path), fan_in=3)
    for batch_id in range(1, 20):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), str(batch_id))
        table.versions.clean_up()
        assert len(list(tmp_path.glob("[v_]*"))) <= 16
    table.append(spark.range(19, 20), "19")
    assert ids(table) == ids(StoredTable(spark, str(tmp_path))) == list(range(20))
    assert [version.tier for version in table.versions.live()] == [2, 2, 0, 0]
    assert table.versions.superseded() == [str(tmp_path / "v00000001")]
    assert spark.read.parquet(f"{tmp_path}/v*").count() == 21


def test_cleanup_retains_superseded_version_during_grace_period(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.versions.clean_up(grace_seconds=60)
    assert previous_df.count() == 2


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_preserves_other_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = folders.materialize(spark.range(3))
    with folders.scratch_folder(spark, "trial") as scratch_dir:
        folders.materialize(spark.range(1), scratch_dir)
        assert Path(scratch_dir).parent == checkpoint_dir and Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()
    assert materialized_df.count() == 3


def test_move_rejects_unowned_source_and_existing_target(spark, tmp_path):
    owned_paths = folders.OwnedPaths(spark)
    unowned_dir = tmp_path / "found"
    target_dir = tmp_path / "table/new"
    owned_dir = Path(owned_paths.claim(str(tmp_path / "made")))
    for directory in (unowned_dir, owned_dir):
        directory.mkdir()
    with pytest.raises(PermissionError):
        owned_paths.move(str(unowned_dir), str(target_dir))
    with pytest.raises(FileExistsError):
        owned_paths.move(str(owned_dir), str(unowned_dir))
    owned_paths.move(str(owned_dir), str(target_dir))
    assert (unowned_dir.exists(), owned_dir.exists(), target_dir.exists()) == (
        True,
        False,
        True,
    )


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(stub_session)


def test_upsert_results_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [result(1, 10, 5), result(2, 20, 3)],
        [result(4, 10, None), result(2, 20, 3)],
        [result(3, 10, 7, day=9)],
    ]
    for i, ordered_batches in enumerate(list(permutations(batches))[::2]):
        table = ingest.get_results_table(spark, str(tmp_path / str(i)))
        for batch in (*ordered_batches, ordered_batches[0]):
            ingest.upsert_results(table, make_df(spark, batch, schemas.PLAY_RESULTS))
        current_rows = (
            table.read().select("play_id", "result_id", "yards", "is_valid").collect()
        )
        assert sorted(current_rows) == [(10, 4, None, False), (20, 2, 3, True)]


def test_upsert_history_is_idempotent(spark, tmp_path):
    history_df = make_df(spark, make_play(1) + make_play(2))
    deliveries = (
        make_delivery(1, make_play(2))
        + make_delivery(2, make_play(2)[:5])
        + make_delivery(3, make_play(3))
        + make_delivery(4, make_play(1))
    )
    feed_df = make_df(spark, deliveries, schemas.TRACKING_FEED)
    results_df = make_df(
        spark,
        [result(1, 2, 9), result(2, 3, -1), result(3, 1, 100)],
        schemas.PLAY_RESULTS,
    )
    first_run_df, second_run_df = (
        ingest.upsert_history(history_df, feed_df, results_df, str(tmp_path))
        for _ in range(2)
    )
    play_row_counts = (
        first_run_df.groupBy("play_id", "origin", "yards").count().collect()
    )
    assert sorted(play_row_counts) == [
        (1, "history", 4, 22),
        (2, "feed", 9, 5),
        (3, "feed", -1, 22),
    ]
    assert_same_rows(second_run_df, first_run_df)
