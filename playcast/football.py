"""Football constants: field dimensions, roster codes and normalization rules for free-text columns."""

# Field dimensions in yards: length including both end zones, width, and distance between the goal lines.
FIELD_LENGTH = 120.0
FIELD_WIDTH = 160 / 3
GOAL_TO_GOAL = 100

# A forecast has one bin for each whole number of yards that a play can gain or lose.
MIN_YARDS = -99
MAX_YARDS = 99
YARD_BINS = MAX_YARDS - MIN_YARDS + 1

PLAYERS_PER_SIDE = 11
SIDES = ("offense", "defense")

# Offensive formations that are one-hot encoded.
FORMATIONS = (
    "ACE",
    "EMPTY",
    "I_FORM",
    "JUMBO",
    "PISTOL",
    "SHOTGUN",
    "SINGLEBACK",
    "WILDCAT",
)

# Roster positions involved in a run play, by side, and the metrics averaged per position.
RUN_POSITIONS = {
    "offense": ("OT", "C", "TE", "T", "G", "FB", "RB", "HB", "OG"),
    "defense": ("NT", "MLB", "OLB", "DL", "LB", "DE", "ILB", "DT"),
}
POSITION_METRICS = ("bmi", "x_rel", "y_std", "speed", "accel")

# Misspellings in stadium labels and their corrections, applied in order.
STADIUM_REPLACEMENTS = (
    ("outside", "outdoor"),
    ("outdor", "outdoor"),
    ("outddors", "outdoor"),
    ("outdoors", "outdoor"),
    ("oudoor", "outdoor"),
    ("indoors", "indoor"),
    ("ourdoor", "outdoor"),
    ("retractable", "rtr."),
)

# Keywords that classify a stadium as open (1) or closed (0). The first match is used.
STADIUM_CLASSES = (("outdoor", 1), ("open", 1), ("indoor", 0), ("closed", 0))

# Weather keywords and their scores, from best to worst conditions. The first match is used.
WEATHER_SCORES = (
    ("climate controlled", 3.0),
    ("indoor", 3.0),
    ("sun", 2.0),
    ("clear", 1.0),
    ("cloudy", -1.0),
    ("rain", -2.0),
    ("snow", -3.0),
)

# Replacements that normalize a spelled-out wind direction to a compass abbreviation, applied in order.
COMPASS_REPLACEMENTS = (
    ("from", ""),
    (" ", ""),
    ("north", "n"),
    ("south", "s"),
    ("west", "w"),
    ("east", "e"),
)

# The sixteen compass points clockwise from north, and their non-standard abbreviations.
COMPASS_POINTS = (
    "n",
    "nne",
    "ne",
    "ene",
    "e",
    "ese",
    "se",
    "sse",
    "s",
    "ssw",
    "sw",
    "wsw",
    "w",
    "wnw",
    "nw",
    "nnw",
)
COMPASS_ALIASES = {
    "nen": "nne",
    "nee": "ene",
    "see": "ese",
    "ses": "sse",
    "sws": "ssw",
    "sww": "wsw",
    "nww": "wnw",
    "nwn": "nnw",
}

# Sentinel for a missing or unparseable stadium type, wind speed or wind direction.
UNKNOWN = -1

# Converts BMI from pounds per square inch to kilograms per square metre.
BMI_FACTOR = 703.0
