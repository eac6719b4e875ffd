"""Test streaming jobs with late, split and duplicate input, using a new job instance after every stop."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from playcast.operators.sides import get_quarantined_rows
from playcast.sources import schemas
from playcast.sources.tables import StoredTable
from playcast.streaming.feed import FeedArchive, FeedHealth, SideMotion
from playcast.streaming.scores import DailyScores
from tests.builders import (
    KICKOFF,
    make_delivery,
    make_forecast,
    make_df,
    make_play,
    result,
    update_player,
)
from tests.compare import assert_same_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Write each batch of rows to the landing directory, running the job on all available input after each write."""

    def run_job(job_class, *batches, **job_kwargs):
        job = job_class(spark, str(tmp_path / "output"), **job_kwargs)
        for rows in batches:
            make_df(spark, rows, job.columns).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
            job.catch_up(str(tmp_path / "landing"))
        if not batches:
            job.catch_up(str(tmp_path / "landing"))
        return job

    return run_job


@pytest.fixture
def crash(arrive, monkeypatch):
    """Like ``arrive``, but the job fails after its first write and before the micro-batch is checkpointed."""
    original_append = StoredTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("power cut")

    def run_failing_job(*args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StoredTable, "append", append_then_fail)
            arrive(*args, **kwargs)

    return run_failing_job


def test_archive_ingests_each_file_once_and_preserves_duplicate_rows(spark, arrive):
    first_batch = make_delivery(1, make_play(1) * 2)
    second_batch = make_delivery(2, make_play(2))
    arrive(FeedArchive, first_batch)
    arrive(FeedArchive)
    archive_df = arrive(FeedArchive, second_batch, first_batch).result()
    assert_same_rows(
        archive_df,
        make_df(spark, first_batch * 2 + second_batch, schemas.TRACKING_FEED),
    )


def test_side_motion_waits_for_rusher_row_and_recovers_from_crash(arrive, crash):
    split_delivery = make_delivery(1, make_play(1))
    duplicated_delivery = make_delivery(2, make_play(2))
    assert [
        row.play_id
        for row in arrive(SideMotion, split_delivery[15:] + duplicated_delivery)
        .result()
        .collect()
    ] == [2]
    crash(SideMotion, split_delivery[1:15])
    (motion_row,) = (
        arrive(SideMotion, split_delivery[:1] + duplicated_delivery[:1])
        .result()
        .collect()
    )
    assert (
        motion_row[:6] == (1, 1, 11, 11, 1.0, 2.25)
        and motion_row.defense_mean_speed == 5
    )


def test_late_rows_are_counted_once_in_their_event_time_hour(arrive, crash):
    later_sent_at = KICKOFF + timedelta(days=30)
    arrive(
        FeedHealth,
        make_delivery(1, make_play(1), delay=60)
        + make_delivery(2, make_play(2), delay=-1.5, sent_at=later_sent_at),
    )
    play_with_null_heading = update_player(make_play(3), 4, heading=None)
    crash(
        FeedHealth,
        make_delivery(
            3,
            play_with_null_heading,
            delay=3e6,
            sent_at=KICKOFF + timedelta(minutes=59),
        ),
    )
    assert sorted(arrive(FeedHealth).result().collect()) == [
        (KICKOFF, 44, 22, 3e6, 1),
        (later_sent_at, 22, 0, -1.5, 0),
    ]


def test_revised_result_updates_daily_scores_and_voided_result_is_retracted(
    spark, arrive, crash
):
    forecasts_df = make_df(
        spark,
        [make_forecast(play_id, "m", {0: 1.0}) for play_id in (1, 2)],
        schemas.MODEL_FORECASTS,
    )

    def run_daily_scores(*batches):
        scores = (
            arrive(DailyScores, *batches, forecasts=forecasts_df).result().collect()
        )
        return {
            (row.result_date - KICKOFF.date()).days: (
                row.plays,
                round(199 * row.crps, 9),
            )
            for row in scores
        }

    assert run_daily_scores([result(2, 1, 2), result(3, 2, 4)]) == {0: (2, 3)}
    crash(DailyScores, [result(4, 1, 6, day=1)], forecasts=forecasts_df)
    assert run_daily_scores() == {0: (1, 4), 1: (1, 6)}
    assert run_daily_scores([result(5, 2, None, day=2), result(1, 1, 50, day=3)]) == {
        1: (1, 6)
    }


def test_daily_scores_prunes_unaffected_forecast_and_result_partitions(
    spark, arrive, tmp_path
):
    forecasts_df = make_df(
        spark,
        [make_forecast(play_id, "m", {0: 1.0}) for play_id in range(40)],
        schemas.MODEL_FORECASTS,
    )
    job_kwargs = {"forecasts": forecasts_df, "forecasts_per_range": 10}
    arrive(
        DailyScores,
        [result(play_id, play_id, 2) for play_id in range(40)],
        **job_kwargs
    )
    other_partition_files = [
        file
        for file in tmp_path.glob("output/**/play_range=*/*.parquet")
        if file.parent.name != "play_range=0"
    ]
    assert {file.relative_to(tmp_path).parts[1] for file in other_partition_files} == {
        "forecasts",
        "results",
    }
    for file in other_partition_files:
        file.write_text("made unreadable for the test")
    daily_scores = (
        arrive(DailyScores, [result(99, 1, 6, day=1)], **job_kwargs).result().collect()
    )
    assert sorted((row.plays, round(199 * row.crps, 9)) for row in daily_scores) == [
        (1, 6),
        (39, 2),
    ]
