"""Numeric expression helpers shared by the operators."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities in a column or named column with null, so that aggregates skip them."""
    if isinstance(value, str):
        return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")
    return F.when(F.abs(value) < math.inf, value)


def indicator(condition: Column | str) -> Column:
    """Return 1 where the condition (a column or SQL string) is true, and 0 where it is false or null."""
    if isinstance(condition, str):
        return F.expr(f"if({condition}, 1, 0)")
    return F.when(condition, 1).otherwise(0)


def double_sql(value: float | None) -> str:
    """Format the value as a SQL double literal without loss of precision."""
    if value is None:
        return "null"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float | None]) -> Column:
    """Build a constant array of doubles from one JSON literal, so that planning cost is independent of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def one_hot_vector(index: Column, length: int, element_type: str) -> Column:
    """Build a one-hot array with a 1 at the zero-based index. Index -1 gives all zeros."""
    zeros = f"array_repeat(0, {length})"
    padded = F.expr(
        f"cast(concat({zeros}, array(1), {zeros}) as array<{element_type}>)"
    )
    return F.slice(padded, length + 1 - index, length)


def posexplode_non_empty(array: str, pos_alias: str, value_alias: str) -> Column:
    """Explode an array that is never empty into one row per element, with its zero-based position.

    For a plain ``posexplode`` the optimizer adds a filter on the array's size, which evaluates the
    array a second time. ``posexplode_outer`` avoids that filter.
    """
    return F.expr(f"posexplode_outer({array}) as ({pos_alias}, {value_alias})")


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted integer bounds that are less than the value, using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(list(bounds))), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            F.get(bounds_array, count + step - 1) < value, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)
