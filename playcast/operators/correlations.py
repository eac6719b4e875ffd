"""Pairwise correlations among the features and label of the play table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.arrow import to_matrix
from playcast.functions.text import text_array
from playcast.operators.encoding import Encoder, Feature
from playcast.operators.matrix import build_unscaled_encoder


def correlate_features(plays_df: DataFrame) -> DataFrame:
    """Return the pairwise Pearson ``correlation`` of a flat play table's features and ``yards``; null for constants.

    The first pass computes the moments. In the second, each task accumulates a Gram matrix of its standardized vectors.
    """
    variables = sorted(
        [*build_unscaled_encoder(plays_df).features, Feature("yards", "yards")],
        key=lambda feature: feature.name,
    )
    encoder = Encoder(variables).standardized(plays_df)
    n_variables = len(variables)
    has_variance = np.array([bool(variable.std) for variable in encoder.features])

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_plays = 0
        products = np.zeros((n_variables, n_variables))
        for batch in batches:
            scaled = to_matrix(batch["features"], n_variables)
            n_plays = n_plays + len(batch)
            products = products + scaled.T @ scaled
        if n_plays:
            a, b = np.triu_indices(n_variables, 1)
            pair_products = pa.array(
                products[a, b],
                mask=~(has_variance[a] & has_variance[b] & np.isfinite(products[a, b])),
            )
            yield pa.record_batch(
                {
                    "a": a,
                    "b": b,
                    "plays": np.full(len(a), n_plays),
                    "product": pair_products,
                }
            )

    variable_names = text_array(variable.name for variable in variables)
    partial_sums_df = encoder.encode(plays_df).mapInArrow(
        sum_cross_products, "a bigint, b bigint, plays bigint, product double"
    )
    means_df = partial_sums_df.groupBy("a", "b").agg(
        F.expr("sum(product) / sum(plays) as mean")
    )
    return means_df.select(
        *(
            F.get(variable_names, F.col(index_col).cast("int")).alias(
                f"feature_{index_col}"
            )
            for index_col in "ab"
        ),
        F.expr("if(abs(mean) > 1, sign(mean), mean) as correlation"),
    )
