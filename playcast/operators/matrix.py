"""Training matrix construction: feature selection, labelled vectors and cross-validation folds."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.football import MIN_YARDS, YARD_BINS
from playcast.functions.distributions import compute_crps
from playcast.functions.numbers import double_array
from playcast.operators.encoding import Encoder, fit_vocabularies
from playcast.operators.folds import with_folds

# The play table's other string columns (personnel groupings) are too high-cardinality to be worth encoding.
CATEGORY_COLUMNS = ("offense_team_code", "defense_team_code", "rusher_position")
_NON_FEATURE_COLUMNS = ("batch_id", "play_id", "yards")


class TooFewPlaysError(ValueError):
    """There are not enough labelled plays to train on."""


def build_unscaled_encoder(plays_df: DataFrame) -> Encoder:
    """Build an unscaled encoder from a flat play table's numeric columns and observed categories."""
    numeric_columns = [
        name
        for name, dtype in plays_df.dtypes
        if dtype != "string" and name not in _NON_FEATURE_COLUMNS
    ]
    return Encoder.of(numeric_columns, fit_vocabularies(plays_df, CATEGORY_COLUMNS))


def fit_encoder(plays_df: DataFrame) -> Encoder:
    """Fit the vocabularies, feature order and moments on a flat play table."""
    return build_unscaled_encoder(plays_df).standardized(plays_df)


def count_outcomes(plays_df: DataFrame, num_folds: int) -> np.ndarray:
    """Count plays per ``fold`` and ``yards`` bin."""
    counts = np.zeros((num_folds, YARD_BINS), np.int64)
    for fold, yards, count in plays_df.groupBy("fold", "yards").count().collect():
        counts[fold, yards - MIN_YARDS] = count
    return counts


def histogram_crps(histograms: np.ndarray, index_sql: str = "0") -> Column:
    """Return the CRPS of ``yards`` under the baseline histogram selected by ``index_sql``, or null if it is empty.

    A forecast that ignores the features has only one possible score per yard bin, so scores are precomputed.
    """
    scores = []
    for counts in np.atleast_2d(histograms):
        pmf = np.tile(counts / max(counts.sum(), 1), (YARD_BINS, 1))
        scores += (
            compute_crps(pmf, np.arange(YARD_BINS) + MIN_YARDS).tolist()
            if counts.any()
            else [None] * YARD_BINS
        )
    return F.get(
        double_array(scores),
        F.expr(f"{index_sql} * {YARD_BINS} + yards - ({MIN_YARDS})"),
    )


def out_of_fold_histogram_crps(outcome_counts: np.ndarray) -> Column:
    """Return each play's CRPS under the baseline histogram of all other folds."""
    return histogram_crps(outcome_counts.sum(axis=0) - outcome_counts, "fold")


@dataclass(frozen=True)
class TrainingMatrix:
    """A materialized flat play table with a ``fold`` column, and its fitted encoder. All yards must be in bin range."""

    plays: DataFrame
    encoder: Encoder
    folds: int

    @classmethod
    def fit(cls, plays_df: DataFrame, num_folds: int = 1) -> "TrainingMatrix":
        """Fit the encoder on all plays and split them into folds by ``play_id``."""
        folds_df = (
            with_folds(plays_df, "play_id", num_folds)
            if num_folds > 1
            else plays_df.withColumn("fold", F.lit(0))
        )
        return cls(folds_df, fit_encoder(plays_df), num_folds)

    @property
    def width(self) -> int:
        return len(self.encoder.features)

    @cached_property
    def rows(self) -> DataFrame:
        """The encoded plays: ``play_id``, ``yards``, ``fold`` and the scaled ``features``."""
        return self.encoder.encode(self.plays, ["play_id", "yards", "fold"])

    @cached_property
    def outcomes(self) -> np.ndarray:
        """Play counts per fold and yard bin."""
        return count_outcomes(self.plays, self.folds)

    def outcomes_outside(self, fold: int) -> np.ndarray:
        """Return play counts per yard bin across all other folds. Raises if any fold is empty."""
        if not self.outcomes.any(axis=1).all():
            raise TooFewPlaysError(
                f"Training needs at least {self.folds} plays, but there are {self.outcomes.sum()}"
            )
        return self.outcomes[np.arange(self.folds) != fold].sum(axis=0)
