"""Yardage distributions as array columns: a ``pmf`` holds each yard bin's probability, a ``cdf`` the cumulative sum.

Spark has no cumulative sum over an array, and emulating one with ``aggregate`` takes quadratic time, so
the functions that need one are vectorised Arrow UDFs. The rest are native Spark expressions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.football import MAX_YARDS, MIN_YARDS, YARD_BINS
from playcast.functions.arrow import column_function, to_list_array, to_matrix
from playcast.functions.field import has_yard_bin
from playcast.functions.numbers import one_hot_vector
from playcast.sources.schemas import to_ddl

MASS_TOLERANCE = 1e-6
DEFECTS = ("wrong_length", "not_finite", "has_negative", "wrong_mass")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_SUMMARY_FIELD_TYPES = {
    **dict.fromkeys(QUANTILES, "int"),
    "loss_chance": "double",
    "first_down_chance": "double",
}


def compute_cdf(pmf: np.ndarray) -> np.ndarray:
    """Return cumulative sums along the last axis, clipped to [0, 1] without renormalising."""
    cdf = pmf.cumsum(axis=-1)
    return cdf.clip(0, 1, out=cdf)


def compute_cdf_errors(pmf: np.ndarray, yards: np.ndarray) -> np.ndarray:
    """Return the predicted CDF minus the step function of the actual yards, at each yard bin."""
    errors = compute_cdf(pmf)
    errors -= yards[..., None] <= np.arange(MIN_YARDS, MAX_YARDS + 1)
    return errors


def compute_crps(pmf: np.ndarray, yards: np.ndarray) -> np.ndarray:
    """Compute the CRPS as the mean squared CDF error over the yard bins."""
    errors = compute_cdf_errors(pmf, yards)
    return np.square(errors, out=errors).mean(axis=-1)


@column_function("array<double>")
def cumulative(pmf: pa.Array) -> pa.Array:
    """Return the CDF of a PMF that satisfies ``is_usable_pmf``."""
    return to_list_array(compute_cdf(to_matrix(pmf, YARD_BINS)))


@column_function("double")
def crps(pmf: pa.Array, yards: pa.Array) -> pa.Array:
    """Return the continuous ranked probability score of a usable PMF against non-null yards. Lower is better."""
    return pa.array(compute_crps(to_matrix(pmf, YARD_BINS), yards.to_numpy()))


@column_function(to_ddl(_SUMMARY_FIELD_TYPES))
def headlines(pmf: pa.Array, distance: pa.Array) -> pa.Array:
    """Return the ``QUANTILES`` of a usable PMF and the probabilities of a loss and of gaining at least ``distance``.

    Each quantile is the smallest yardage at which the CDF reaches its level, or null if it never does.
    """
    cdf = compute_cdf(to_matrix(pmf, YARD_BINS))
    masks = (cdf >= level for level in QUANTILES.values())
    quantiles = [
        pa.array(mask.argmax(axis=1) + MIN_YARDS, pa.int32(), ~mask.any(axis=1))
        for mask in masks
    ]
    last_short_bin = distance.fill_null(0).to_numpy().astype(np.int64) - 1 - MIN_YARDS
    short_prob = np.where(
        last_short_bin < 0,
        0,
        cdf[np.arange(len(cdf)), last_short_bin.clip(0, YARD_BINS - 1)],
    )
    first_down_prob = pa.array(
        1 - short_prob, mask=distance.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays(
        [*quantiles, pa.array(cdf[:, -1 - MIN_YARDS]), first_down_prob],
        list(_SUMMARY_FIELD_TYPES),
    )


def _has_all_bins(pmf: str) -> str:
    return f"array_size({pmf}) <=> {YARD_BINS}"


def _all_finite(pmf: str) -> str:
    """Build a SQL predicate that checks every element is finite and non-null.

    ``array_contains`` returns null rather than false if the array holds a null, which detects nulls without a lambda.
    """
    bounds_check = (
        f"array_min({pmf}) > double('-inf') and array_max({pmf}) < double('inf')"
    )
    return f"array_contains({pmf}, double('nan')) <=> false and {bounds_check}"


def is_usable_pmf(pmf: str) -> Column:
    """Check that the column has a finite value for every yard bin. Total mass and signs are not checked."""
    return F.expr(f"{_has_all_bins(pmf)} and {_all_finite(pmf)}")


def first_pmf_defect(pmf: str) -> Column:
    """Return the first of ``DEFECTS`` that applies to the column, or null for a valid distribution."""
    mass = f"aggregate({pmf}, 0D, (mass, chance) -> mass + chance)"
    checks = (
        _has_all_bins(pmf),
        _all_finite(pmf),
        f"array_min({pmf}) >= 0",
        f"abs({mass} - 1) <= {MASS_TOLERANCE}",
    )
    cases = " ".join(
        f"when not ({check}) then '{defect}'" for check, defect in zip(checks, DEFECTS)
    )
    return F.expr(f"case {cases} end")


def yard_bin(yards: Column) -> Column:
    """Return the zero-based bin index for ``yards``, or null if out of range."""
    return F.when(has_yard_bin(yards), yards - MIN_YARDS)


def point_mass(yards: Column) -> Column:
    """Return a PMF with all its mass at ``yards``, or null if out of range."""
    return F.when(
        has_yard_bin(yards), one_hot_vector(yards - MIN_YARDS, YARD_BINS, "double")
    )


def expected_yards(pmf: str) -> Column:
    """Return the mean of the distribution."""
    terms = f"transform({pmf}, (chance, place) -> chance * (place + {MIN_YARDS}))"
    return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
