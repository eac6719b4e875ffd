"""Test the cleaning steps against hand-computed values. The misspelled inputs are synthetic."""

from math import inf, nan, pi

import pytest

from playcast.operators import cleaning
from playcast.operators.lookups import Lookup, Lookups, build_team_code_lookup
from playcast.sources.small import create_small_df
from tests.builders import make_df, make_play

FREE_TEXT_CASES = [
    (
        cleaning.with_stadium,
        "stadium_type",
        "stadium_label",
        {
            "Outddors": "outdoor",
            " Indoors\xa0": "indoor",
            "Retractable  Roof": "rtr. roof",
            "--": "",
            None: None,
        },
    ),
    (
        cleaning.with_stadium,
        "stadium_type",
        "stadium_type_clean",
        {
            "Outside": 1,
            "Ourdoor": 1,
            "Indoor, Open Roof": 1,
            "Retr. Roof - Closed": 0,
            "Dome": -1,
            None: -1,
        },
    ),
    (
        cleaning.with_weather,
        "game_weather",
        "weather_score",
        {
            "Climate Controlled": 3,
            "Partly sunny": 1,
            "Rain, then cloudy": -1,
            "Partly snowy": -1.5,
            "Hazy": 0,
            None: 0,
        },
    ),
    (
        cleaning.with_wind_speed,
        "wind_speed",
        "wind_speed_clean",
        {
            "7.5": 7.5,
            "10 MPH": 10,
            "14-23mph": 18.5,
            "15 gusts up to 25": 20,
            "-5": -1,
            "5f": -1,
            "nan": -1,
            None: -1,
        },
    ),
    (
        cleaning.with_wind_direction,
        "wind_direction",
        "wind_direction_clean",
        {
            "North": 0,
            "NEN": 0.125,
            "East Southeast": 0.625,
            "From SW": 1.25,
            "W-NW": 1.625,
            "13": -1,
            None: -1,
        },
    ),
    (
        cleaning.with_clock,
        "game_clock",
        "clock_seconds",
        {
            "15:00:00": 900,
            "01:02:30": 62.5,
            "7: 5 :0:x": 425,
            "14:14": None,
            "a:b:c": None,
            None: None,
        },
    ),
    (
        cleaning.with_build,
        "player_height",
        "height_inches",
        {"5-11": 71, " 6 - 02": 74, "72": None, "2-Jun": None},
    ),
]


def make_df_with_overrides(spark, *overrides):
    return make_df(spark, [make_play(1)[0] | override for override in overrides])


def values(df, *columns):
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


@pytest.mark.parametrize(
    ("step", "raw", "clean", "expected"),
    FREE_TEXT_CASES,
    ids=[case[2] for case in FREE_TEXT_CASES],
)
def test_normalizes_free_text(spark, step, raw, clean, expected):
    cleaned_df = step(
        make_df_with_overrides(spark, *({raw: text} for text in expected))
    )
    assert dict(values(cleaned_df, raw, clean)) == expected


def test_bmi_requires_nonzero_height(spark):
    df = make_df_with_overrides(
        spark, {"player_height": "6-0", "player_weight": 216}, {"player_height": "0-0"}
    )
    assert values(cleaning.with_build(df), "bmi") == [pytest.approx(29.291667), None]


def test_leftward_plays_are_mirrored(spark):
    df = make_df_with_overrides(
        spark,
        *(
            {"play_direction": "left", "x": 80.0, "y": 20.0, "heading": heading}
            for heading in (0, 90, 180)
        )
    )
    standardized_df = cleaning.with_standardized_coordinates(
        cleaning.with_direction(df)
    )
    assert values(standardized_df, "x_std", "y_std", "x_rel")[0] == pytest.approx(
        (40, 100 / 3, 10)
    )
    assert values(standardized_df, "dir_rad") == pytest.approx([pi / 2, 0, 3 * pi / 2])
    assert values(standardized_df, "dir_std") == pytest.approx([3 * pi / 2, pi, pi / 2])


def test_yards_left_depends_on_field_half_and_direction(spark):
    cases = [(30, 1, 1), (30, 1, 0), (30, 0, 1), (30, 0, 0)]
    df = create_small_df(spark, cases, "yard_line int, home_field int, to_right int")
    assert values(cleaning.with_yards_left(df), "yards_left") == [70, 30, 30, 70]


def test_drops_impossible_outcomes_and_keeps_nulls(spark):
    cases = [(30, 30), (30, 31), (30, -70), (30, -71), (30, None), (None, 500)]
    df = create_small_df(spark, cases, "yards_left int, yards int")
    assert values(cleaning.drop_impossible_outcomes(df), "yards") == [
        30,
        -70,
        None,
        500,
    ]


def test_extreme_numbers_do_not_fail_the_job(spark, odd):
    df = make_df(
        spark,
        make_play(
            1,
            yard_line=-(2**31),
            yards=2**31 - 1,
            x=inf,
            heading=nan,
            player_weight=2**31 - 1,
        ),
    )
    cleaned_df = cleaning.clean_players(
        df, ["play_id"], Lookups.learn(df, odd.team_aliases, odd.turf_types)
    )
    assert set(values(cleaned_df, "yards_left", "x_std", "dir_std")) == {
        (None, None, None)
    }


@pytest.mark.parametrize("max_inline", [256, 1], ids=["inlined", "joined"])
def test_canonical_team_codes_take_precedence_over_aliases(spark, max_inline):
    history_df = make_df_with_overrides(
        spark,
        {"possession_team": "AAA"},
        {"possession_team": "OWN"},
        {"possession_team": None},
    )
    aliases_df = create_small_df(
        spark,
        [("A", "AAA"), ("OWN", "AAA"), ("C", "A")],
        "alias_code string, team_code string",
    )
    lookup = Lookup(build_team_code_lookup(history_df, aliases_df).table, max_inline)
    expected = {
        "A": "AAA",
        "AAA": "AAA",
        "OWN": "OWN",
        "C": "A",
        "aaa": None,
        None: None,
    }
    feed_df = make_df_with_overrides(
        spark, *({"home_team": code, "field_position": code} for code in expected)
    )
    assert (
        dict(
            values(
                cleaning.normalize_team_codes(feed_df, lookup),
                "field_position",
                "home_team",
            )
        )
        == expected
    )
