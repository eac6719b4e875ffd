"""Field geometry: distances along the field, and coordinates normalised so that every offense moves to the right."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.football import GOAL_TO_GOAL, MAX_YARDS, MIN_YARDS


def yards_from_goal_line(yard_line: Column, same_goal: Column) -> Column:
    """Return the yard line unchanged where ``same_goal`` is true, otherwise measured from the opposite goal line."""
    return F.when(same_goal, yard_line).otherwise(
        F.try_subtract(F.lit(GOAL_TO_GOAL), yard_line)
    )


def mirror_coordinate(coordinate: Column, extent: float, flip: Column) -> Column:
    """Measure the coordinate from the opposite edge where ``flip`` is true."""
    return F.when(flip, extent - coordinate).otherwise(coordinate)


def heading_radians(heading: Column) -> Column:
    """Convert a compass heading in degrees to radians anticlockwise from the x axis, in [0, 2 pi)."""
    return F.radians(F.pmod(90.0 - heading, F.lit(360.0)))


def reverse_angle(angle: Column, flip: Column) -> Column:
    """Rotate the angle by pi where ``flip`` is true, wrapping it to [0, 2 pi)."""
    return F.when(flip, F.pmod(angle + math.pi, F.lit(math.tau))).otherwise(angle)


def fits_on_field(yards: Column, yards_left: Column) -> Column:
    """Check that a gain or loss does not carry the ball past a goal line. True if either input is null."""
    half_field = GOAL_TO_GOAL / 2
    from_midfield = F.abs(yards_left - half_field - yards)
    return F.coalesce(from_midfield <= half_field, F.lit(True))


def has_yard_bin(yards: Column) -> Column:
    """Check that ``yards`` is within the range of the forecast bins. Returns null for null input."""
    return yards.between(MIN_YARDS, MAX_YARDS)
