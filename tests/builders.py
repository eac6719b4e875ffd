"""Builders for small synthetic tracking datasets used in tests."""

from datetime import datetime, timedelta

import numpy as np

from playcast.sources import schemas
from playcast.sources.small import create_small_df

LINEUP = "RB QB WR WR WR TE C G G T T DE DE DT DT OLB OLB MLB CB CB FS SS".split()
KICKOFF = datetime(2025, 9, 7, 13)

DEFAULT_SITUATION = {
    "rusher_id": 0,
    "season": 2023,
    "game_week": 1,
    "game_quarter": 1,
    "down": 1,
    "distance": 10,
    "game_clock": "14:14:00",
    "home_team": "AAA",
    "visitor_team": "BBB",
    "possession_team": "AAA",
    "field_position": "AAA",
    "yard_line": 30,
    "play_direction": "right",
    "home_score": 7,
    "visitor_score": 3,
    "offense_formation": "SHOTGUN",
    "offense_personnel": "1 RB, 1 TE, 3 WR",
    "defense_personnel": "4 DL, 3 LB, 4 DB",
    "defenders_in_box": 7,
    "stadium_type": "Outdoor",
    "turf": "Grass",
    "game_weather": "Sunny",
    "wind_speed": "8",
    "wind_direction": "NE",
    "temperature": 60.0,
    "humidity": 50.0,
    "yards": 4,
}


def make_play(play_id, **overrides):
    """Build the 22 rows of a valid play with home player 0 as the rusher, applying overrides to every row."""
    return [
        {
            "play_id": play_id,
            "player_id": index,
            "team": "home" if index < 11 else "away",
            "player_position": position,
            "x": 35.0 + index / 2,
            "y": 10.0 + index,
            "speed": 1 + index / 4,
            "accel": 3 - index / 8,
            "heading": 15.0 * index,
            "player_height": f"6-{index // 3}",
            "player_weight": 200 + 5 * index,
            **DEFAULT_SITUATION,
            **overrides,
        }
        for index, position in enumerate(LINEUP)
    ]


def update_player(rows, player_index, **overrides):
    """Return the rows with overrides applied to the row at ``player_index``."""
    return [
        row | overrides if index == player_index else row
        for index, row in enumerate(rows)
    ]


def make_delivery(batch_id, rows, delay=1.0, sent_at=KICKOFF):
    metadata = {
        "batch_id": batch_id,
        "sent_at": sent_at,
        "received_at": sent_at + timedelta(seconds=delay),
    }
    return [row | metadata for row in rows]


def result(result_id, play_id, yards, day=0):
    return {
        "result_id": result_id,
        "play_id": play_id,
        "yards": yards,
        "received_at": KICKOFF + timedelta(days=day),
    }


def pmf(probs):
    """Build a dense probability mass function from a mapping of yards to probability."""
    return [probs.get(yards, 0.0) for yards in range(-99, 100)]


def make_forecast(play_id, model_name, probs):
    return {
        "play_id": play_id,
        "model_name": model_name,
        "pmf": pmf(probs) if isinstance(probs, dict) else probs,
    }


def make_df(spark, rows, columns=schemas.TRACKING):
    return create_small_df(
        spark,
        [[row[name] for name in columns] for row in rows],
        schemas.to_ddl(columns),
    )


def make_csv_line(**overrides):
    """Build a CSV export line, overriding the given fields with raw text."""
    row = {
        name: f'"{value}"' if "," in str(value) else str(value)
        for name, value in make_play(1)[0].items()
    } | overrides
    return ",".join(row[name] for name in schemas.TRACKING)


def reference_crps(probs, yards):
    """Compute the CRPS of one forecast directly from its definition."""
    return np.mean(
        (np.clip(np.cumsum(probs), 0, 1) - (yards <= np.arange(-99, 100))) ** 2
    )
