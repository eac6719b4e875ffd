"""Input tables with edge-case rows. All rows, including the corrupted text, are synthetic."""

from datetime import datetime
from itertools import count, zip_longest
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from playcast.sources.exports import HEADER
from tests.builders import (
    make_csv_line,
    make_delivery,
    make_forecast,
    make_play,
    result,
    update_player,
)
from tests.compare import TABLES

EDGE_CASE_SPELLINGS = {
    "stadium_type": [
        "",
        "--",
        "\u3000Out-door\u2003",
        "in door",
        "OUTDOORSS",
        "ÉTÉ  -  open",
        "Retractable\tclosed",
    ],
    "game_weather": [
        "",
        "PARTLY",
        "x" * 50_000 + " snow",
        "rain\npartly",
        "Climate  Controlled",
        "unclear",
    ],
    "wind_speed": [
        "1e999",
        "+.5",
        "7.",
        "٣",
        "1234567-2",
        "3\xa0-\u20035-x",
        "mmphph",
        "4 gusts up to 8\n",
        "5\n",
    ],
    "wind_direction": [
        "",
        "fr om n",
        "nor th",
        "N\t",
        "frfromom",
        "s.s.e",
        "North by West",
    ],
    "game_clock": [
        "1:2",
        "1:2:3:x",
        " 1\xa0:\t02:3 ",
        "1:2:",
        "1234567:0:0",
        "-1:0:0",
        "1:2:3\n",
    ],
    "player_height": [
        "0-0",
        "6-2-x",
        "999999-999999",
        "6–2",
        "-6-2",
        "\u20036 - 2",
        "",
    ],
    "play_direction": ["\xa0left ", "Left", "", None, "left", "right\n", "left right"],
    "offense_formation": ["", "shotgun", None, "it's \\ `odd`", "${env:HOME}"],
    "home_team": ["BXT", "EK", "WRE", "aaa", None, "it's"],
    "possession_team": ["BBB", None, "", "it's", "\U0001f3c8", "\uff21"],
    "field_position": [None, None, None, "BRX", "WRN"],
    "heading": [270.0, 450.0, -0.0, 90.0, 270.0, nan],
    "temperature": [nan, inf, None, -0.0],
}


def make_edge_case_plays():
    """Yield a list of rows for each edge-case play. The caller assigns the play IDs."""
    valid_play = make_play(0)
    for spellings in zip_longest(*EDGE_CASE_SPELLINGS.values()):
        yield make_play(0, **dict(zip(EDGE_CASE_SPELLINGS, spellings)))
    yield from (make_play(0, yards=yards) for yards in (None, 70, 71, -30, -31))
    yield from (
        make_play(0, yards=yards, yard_line=None) for yards in (-99, 99, 100, -100)
    )
    yield from (
        make_play(0, distance=distance, down=None, season=None)
        for distance in (None, -200, 500, 0)
    )
    yield from (
        valid_play[1:],
        valid_play[:11],
        valid_play[:1],
        valid_play + valid_play,
        valid_play + valid_play[:1],
        valid_play + valid_play[5:9] * 50,
    )
    yield make_play(0, rusher_id=None)
    yield make_play(0, player_position=None, speed=nan)
    yield make_play(0, player_position="WR", x=inf, accel=None)
    for position in ("", "it's \\ `odd`", "\U0001f3c8", "\uff21", None, "DT"):
        yield update_player(valid_play, 0, player_position=position)
    for player_index in (0, 7, 15):
        for overrides in (
            {"team": None},
            {"team": "Home"},
            {"yards": 99},
            {"rusher_id": player_index},
            {"speed": -inf, "y": nan, "player_weight": None},
            {
                "down": None,
                "home_score": 0,
                "offense_formation": "ACE",
                "stadium_type": "outdoors",
                "humidity": nan,
            },
        ):
            yield update_player(valid_play, player_index, **overrides)


def make_edge_case_lines():
    numbers = ["+7", "007", '"7"', '"NA"', '""', " 7", "2147483648", "-2147483648"]
    numbers += ["7.0", "1e999", "nan", "5f", ".5", "7."]
    texts = ['"a ""b"", c"', '""""', 'a"b', '"a"b', '"open', '"\\"']
    texts += [" NA ", "na", "# note", "\\", "\tÉté　", "a\rb"]
    return [
        *("", " ", HEADER, HEADER.upper(), "# resumed", "," * 37),
        *(
            make_csv_line() + ",",
            make_csv_line()[:-2],
            make_csv_line(),
            make_csv_line(),
        ),
        *(
            make_csv_line(**{name: number})
            for name in ("play_id", "player_id", "x", "yards")
            for number in numbers
        ),
        *(make_csv_line(turf=text) for text in texts),
        make_csv_line(play_id="9223372036854775807"),
        make_csv_line(play_id="9223372036854775808"),
        make_csv_line(play_id='"a,b"', player_id="NA"),
    ]


def make_edge_case_rows():
    """Return the edge-case rows to append, keyed by table name."""
    plays = {
        play_id: [row | {"play_id": play_id} for row in rows]
        for play_id, rows in enumerate(make_edge_case_plays(), -2)
    }
    batch_ids = count(9_000)
    feed = [
        row
        for rows in plays.values()
        for row in make_delivery(next(batch_ids), rows, delay=60)
    ]
    feed += make_delivery(
        9_900,
        make_play(500) + make_play(501, home_team="NEW", possession_team="NEW"),
        delay=60.000001,
    )
    feed += make_delivery(
        9_901, make_play(500)[1:], delay=-2.5, sent_at=datetime(2025, 3, 9, 2, 30)
    )
    feed += make_delivery(
        8_999,
        make_play(501, down=4),
        delay=900_000,
        sent_at=datetime(1969, 12, 31, 23, 59, 59, 999_999),
    )

    outcomes = [
        (1, 3),
        (1, 3),
        (2, 5),
        (2, None),
        (3, None),
        (3, -99),
        (4, 100),
        (5, 99),
        (500, 0),
        (501, 2),
        (777, 1),
    ]
    results = [
        result(9_000 + i, *outcome, day=-i) for i, outcome in enumerate(outcomes)
    ]
    pmfs = [
        None,
        [],
        [0.5, 0.5],
        {},
        {0: None},
        {0: nan},
        {0: -inf},
        {0: 1.5, 3: -0.5},
        {-99: 0.25},
        {99: 1.0},
    ]
    forecasts = [
        make_forecast(play_id, "Odd one", pmf) for play_id, pmf in enumerate(pmfs, -4)
    ]
    forecasts += [
        make_forecast(play_id, "elm", {-1: 0.25, 9: 0.5, 10: 0.5})
        for play_id in (*plays, 500, 501, 777)
    ]
    forecasts += [make_forecast(1, "broken", None)]

    lines = [
        {"line_id": line_id, "file_name": "odd 50%/a=b.csv", "line_text": line}
        for line_id, line in enumerate(make_edge_case_lines(), 900_000)
    ]
    return {
        "tracking": [row for rows in plays.values() for row in rows],
        "tracking_feed": feed,
        "tracking_csv": lines,
        "play_results": results + results[:3],
        "model_forecasts": forecasts + forecasts[5:12],
    }


def write_edge_case_tables(source_dir, output_dir):
    extra_rows = make_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
