"""Input table schemas, defined as mappings from column name to SQL type."""

from collections.abc import Mapping

# Columns that describe one player on one play.
PLAYER_COLUMNS = {
    "play_id": "bigint",
    "player_id": "bigint",
    "team": "string",
    "player_position": "string",
    "x": "double",
    "y": "double",
    "speed": "double",
    "accel": "double",
    "heading": "double",
    "player_height": "string",
    "player_weight": "int",
}

# Play-level columns known before the snap, denormalized onto every player row.
SITUATION_COLUMNS = {
    "rusher_id": "bigint",
    "season": "int",
    "game_week": "int",
    "game_quarter": "int",
    "down": "int",
    "distance": "int",
    "game_clock": "string",
    "home_team": "string",
    "visitor_team": "string",
    "possession_team": "string",
    "field_position": "string",
    "yard_line": "int",
    "play_direction": "string",
    "home_score": "int",
    "visitor_score": "int",
    "offense_formation": "string",
    "offense_personnel": "string",
    "defense_personnel": "string",
    "defenders_in_box": "int",
    "stadium_type": "string",
    "turf": "string",
    "game_weather": "string",
    "wind_speed": "string",
    "wind_direction": "string",
    "temperature": "double",
    "humidity": "double",
}

PLAY_COLUMNS = {**SITUATION_COLUMNS, "yards": "int"}
TRACKING = {**PLAYER_COLUMNS, **PLAY_COLUMNS}
TRACKING_FEED = {
    "batch_id": "bigint",
    "sent_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    **PLAYER_COLUMNS,
    **SITUATION_COLUMNS,
}
EXPORT_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
PLAY_RESULTS = {
    "result_id": "bigint",
    "play_id": "bigint",
    "yards": "int",
    "received_at": "timestamp_ntz",
}
MODEL_FORECASTS = {"play_id": "bigint", "model_name": "string", "pmf": "array<double>"}
TEAM_ALIASES = {"alias_code": "string", "team_code": "string"}
TURF_TYPES = {"turf": "string", "surface": "string"}

# Snapshot keys: a play in the historical data, or one delivery of a play in the feed.
PLAY_KEY = ("play_id",)
DELIVERY_KEY = ("batch_id", "play_id")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def column_names_by_type(columns: Mapping[str, str], *sql_types: str) -> list[str]:
    """Return the names of the columns with any of the given SQL types, in schema order."""
    return [name for name, sql_type in columns.items() if sql_type in sql_types]
