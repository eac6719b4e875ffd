"""Parsing of the free-text tracking columns into numeric features: stadium, weather, wind, clock and height.

Each function takes column names. The expressions are immutable and take many JVM calls to
build, so each is cached per process.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast import football
from playcast.functions import text
from playcast.functions.numbers import double_array, indicator


@cache
def stadium_label(stadium_type: str) -> Column:
    """Normalise the stadium type's case, punctuation and whitespace, and correct known misspellings."""
    single_spaced = F.regexp_replace(
        text.normalize_text(F.col(stadium_type)), " {2,}", " "
    )
    return text.apply_replacements(
        text.strip(single_spaced), football.STADIUM_REPLACEMENTS
    )


@cache
def stadium_class(label: str) -> Column:
    """Encode the stadium label as 1 (open), 0 (closed) or -1 (unknown)."""
    return text.map_first_keyword(
        F.col(label), football.STADIUM_CLASSES, football.UNKNOWN
    )


@cache
def weather_score(lower_case_note: str) -> Column:
    """Score the weather from 3 (indoors) to -3 (snow), halved for "partly", or 0 if no keyword matches."""
    note = F.col(lower_case_note)
    return text.map_first_keyword(
        note, football.WEATHER_SCORES, 0.0
    ) * text.map_first_keyword(note, [("partly", 0.5)], 1.0)


@cache
def wind_reading(wind_speed: str) -> Column:
    """Lower-case the wind speed text and strip its unit and surrounding whitespace."""
    return text.strip(text.apply_replacements(F.lower(wind_speed), [("mph", "")]))


@cache
def wind_mph(reading: str) -> Column:
    """Parse a wind speed from a number, a range (midpoint) or a gust note (mean of steady and gust), else -1."""
    reading_col = F.col(reading)
    number = text.SMALL_NUMBER_PATTERN
    space = text.SPACE_PATTERN
    steady = F.regexp_extract(reading_col, rf"\A{number}", 0).cast("int")
    gusts = F.regexp_extract(reading_col, rf"{space}({number})\z", 1).cast("int")
    has_both_speeds = text.full_match(
        reading_col, f"{number}{space}(?s:.*){space}{number}"
    )
    speed = (
        F.when(
            reading_col.contains("-"),
            text.parse_weighted_sum(reading_col, "-", (0.5, 0.5)),
        )
        .when(
            reading_col.contains("gusts up to") & has_both_speeds, (steady + gusts) / 2
        )
        .otherwise(text.parse_double(reading_col))
    )
    return F.coalesce(speed, F.lit(float(football.UNKNOWN)))


@cache
def compass_letters(wind_direction: str) -> Column:
    """Normalise the wind direction to a lower-case compass abbreviation where possible."""
    return text.apply_replacements(
        text.normalize_text(F.col(wind_direction)), football.COMPASS_REPLACEMENTS
    )


@cache
def compass_angle(letters: str) -> Column:
    """Return the bearing of a compass point in multiples of pi, from 0 (north) to 1.875, or -1 if unknown."""
    points = football.COMPASS_POINTS
    aliases = football.COMPASS_ALIASES
    angles = [
        2 * points.index(point) / len(points) for point in (*points, *aliases.values())
    ]
    return F.get(
        double_array([football.UNKNOWN, *angles]),
        text.position_in_list(letters, (*points, *aliases)),
    )


@cache
def clock_seconds(game_clock: str) -> Column:
    """Parse a ``minutes:seconds:sixtieths`` clock into seconds, or null if malformed."""
    return text.parse_weighted_sum(F.col(game_clock), ":", (60.0, 1.0, 1 / 60))


@cache
def height_inches(player_height: str) -> Column:
    """Parse a ``feet-inches`` height into inches, or null if malformed."""
    return text.parse_weighted_sum(F.col(player_height), "-", (12, 1))


@cache
def body_mass_index(pounds: str, inches: str) -> Column:
    """Compute the body mass index, or null if either input is null or the height is zero."""
    height = F.col(inches).cast("double")
    return F.try_divide(F.col(pounds) * football.BMI_FACTOR, height * height)


@cache
def says(column: str, word: str) -> Column:
    """Return 1 where the column equals ``word``, ignoring surrounding whitespace, else 0."""
    return indicator(
        text.full_match(F.col(column), text.padded_pattern(rf"\Q{word}\E"))
    )
