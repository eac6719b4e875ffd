import pytest

from playcast.operators import plays, sides
from playcast.operators.lookups import Lookups
from playcast.plans.plays import position_pivot
from playcast.sources.schemas import PLAY_KEY
from tests.builders import make_df, make_play, update_player
from tests.compare import is_close, run_named_statement


@pytest.fixture(scope="module")
def rows(spark):
    valid_play = make_play(1)
    play_with_guards = [
        valid_play[0] | {"player_position": "WR", "speed": 9.0},
        *(
            valid_play[i] | {"player_position": "G", "speed": speed}
            for i, speed in ((1, 2.0), (2, 4.0), (3, None))
        ),
        valid_play[4] | {"player_position": "DT", "speed": 5.0},
        *valid_play[11:],
    ]
    invalid_rows = [
        *make_play(2)[1:],
        *make_play(3),
        make_play(3)[0],
        *make_play(4)[:11],
        *update_player(make_play(5), 0, team=None),
    ]
    return make_df(
        spark,
        [
            *play_with_guards,
            *invalid_rows,
            *update_player(make_play(6, down=3), 9, down=2),
        ],
    )


@pytest.fixture(scope="module")
def flat(rows, odd):
    plays_df = plays.build_play_table(
        rows, PLAY_KEY, Lookups.learn(rows, odd.team_aliases, odd.turf_types)
    )
    return {row.play_id: row for row in plays.flatten_array_columns(plays_df).collect()}


def test_keeps_only_plays_with_one_rusher_and_both_sides(flat):
    assert sorted(flat) == [1, 6]
    assert len(flat[1]) == 137


def test_positions_match_exactly_and_side_means_include_all_players(flat):
    assert flat[1].offense_speed_g == 3
    assert flat[1].offense_speed_t is None
    assert flat[1].offense_mean_speed == 5
    assert (flat[1].rusher_position, flat[1].rusher_x_rel) == ("WR", 5)


def test_conflicting_values_resolve_to_minimum(flat):
    assert flat[6].down == 2


def test_invalid_plays_are_quarantined_with_reason(rows):
    reasons = dict(
        sides.find_invalid_snapshots(rows, PLAY_KEY)
        .select("play_id", "reason")
        .collect()
    )
    assert reasons == {
        2: "no_rusher",
        3: "several_rushers",
        4: "no_defense",
        5: "no_offense",
    }
    assert sides.get_quarantined_rows(rows, PLAY_KEY).count() == 21 + 23 + 11 + 22


def test_pivot_columns_match_array_elements(spark, odd_dir):
    pivot_df = position_pivot(spark, odd_dir)
    assert pivot_df.columns == [
        "play_id",
        *run_named_statement("pivot_names", odd_dir)["names"][0].as_py(),
    ]
    feature_rows = run_named_statement("player_features", odd_dir).to_pylist()
    expected = sorted([row["play_id"], *row["position_pivot"]] for row in feature_rows)
    assert is_close(sorted(map(list, pivot_df.collect())), expected)
