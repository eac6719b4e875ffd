"""Column expressions for cleaning manually entered text. All use native Spark functions and never raise on bad data."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.functions.numbers import finite_or_null

# Unicode whitespace characters. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SPACE_PATTERN = r"\p{IsWhite_Space}"
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
SMALL_NUMBER_PATTERN = r"[0-9]{1,6}"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def padded_pattern(pattern: str) -> str:
    """Extend the pattern to allow leading and trailing Unicode whitespace."""
    return f"{SPACE_PATTERN}*+{pattern}{SPACE_PATTERN}*+"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Lowercase the text and remove ASCII punctuation."""
    return F.regexp_replace(F.lower(text), r"\p{Punct}", "")


def apply_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(old, new)`` substring replacements in order, each to the output of the previous one."""
    for old, new in rules:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def map_first_keyword(
    text: Column, rules: Iterable[tuple[str, float]], default: float
) -> Column:
    """Return the value of the first ``(keyword, value)`` rule whose keyword occurs in the text, or ``default``."""
    (keyword, value), *remaining_rules = rules
    case_expr = F.when(text.contains(keyword), value)
    for keyword, value in remaining_rules:
        case_expr = case_expr.when(text.contains(keyword), value)
    return case_expr.otherwise(default)


def text_sql(value: str) -> str:
    """Return a SQL expression for an arbitrary string, hex-encoded so that values from the data need no escaping."""
    return f"cast(X'{value.encode().hex()}' as string)"


def _text_array_sql(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(text_sql, values))}) as array<string>)"


def text_array(values: Iterable[str]) -> Column:
    """Build a literal string array in a single JVM call."""
    return F.expr(_text_array_sql(values))


def position_in_list(column: str, values: Iterable[str]) -> Column:
    """Return the 1-based index of the column's exact value in a short list, or 0 if it is null or not listed."""
    return F.expr(
        f"coalesce(int(array_position({_text_array_sql(values)}, {column})), 0)"
    )


def parse_double(text: Column) -> Column:
    """Parse a finite ASCII decimal, or return null. A plain cast would also accept ``nan``, ``5f`` and hex."""
    return finite_or_null(
        F.when(full_match(text, DECIMAL_PATTERN), text.try_cast("double"))
    )


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer. Return null if it is malformed or overflows ``integer_type``."""
    return F.when(full_match(text, INTEGER_PATTERN), text.try_cast(integer_type))


def parse_weighted_sum(
    text: Column, delimiter: str, weights: Sequence[float]
) -> Column:
    """Return the weighted sum of the leading fields of delimited text such as ``6-2`` or ``14:05:30``.

    Each weighted field must be a small unsigned integer, optionally padded with whitespace; extra
    fields are ignored. Any other input returns null.
    """
    separator = rf"\Q{delimiter}\E"

    def starts_with_fields(field_pattern: str) -> Column:
        return text.rlike(
            rf"\A{separator.join([field_pattern] * len(weights))}(?:{separator}|\z)"
        )

    unpadded = F.when(starts_with_fields(SMALL_NUMBER_PATTERN), text).when(
        starts_with_fields(padded_pattern(SMALL_NUMBER_PATTERN)),
        F.regexp_replace(text, SPACE_PATTERN, ""),
    )
    terms = (
        F.substring_index(
            F.substring_index(unpadded, delimiter, position), delimiter, -1
        ).cast("int")
        * weight
        for position, weight in enumerate(weights, 1)
    )
    return reduce(add, terms)
