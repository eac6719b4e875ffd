"""Test approximate data profiles against exact results."""

import numpy as np

from playcast.operators.audits import PROFILE_QUANTILES, estimate_distinct_counts
from playcast.plans import quality, sql
from tests.compare import run_sql


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    exact_sql = f"""
        SELECT player_position, metric, list(value) AS measured
        FROM ({sql.build_statement("clean_rows")}) UNPIVOT (value FOR metric IN (speed, accel, bmi))
        WHERE batch_id IS NULL AND player_position IS NOT NULL
        GROUP BY ALL"""
    exact_rows = run_sql(exact_sql, odd_dir).to_pylist()
    groups = {
        (row["player_position"], row["metric"]): np.array(row["measured"])
        for row in exact_rows
    }
    profiles = quality.approx_position_quantiles(spark, odd_dir).collect()
    assert sorted(row[:3] for row in profiles) == sorted(
        (*group, len(values)) for group, values in groups.items()
    )
    for row in profiles:
        values = groups[row[:2]]
        for name, quantile in PROFILE_QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_counts_are_within_tolerance_and_row_counts_are_exact(spark, odd_dir):
    profiles = {
        row[:2]: row for row in quality.approx_distinct_values(spark, odd_dir).collect()
    }
    columns = sorted({name for _, name in profiles})
    exact_sql = " UNION ALL ".join(
        f"SELECT season, '{col}', count({col}), count(*) - count({col}), count(DISTINCT {col}) FROM tracking GROUP BY 1"
        for col in columns
    )
    expected = [tuple(row.values()) for row in run_sql(exact_sql, odd_dir).to_pylist()]
    assert (len(columns), len(profiles)) == (20, len(expected))
    for *exact_fields, distinct_count in expected:
        row = profiles[tuple(exact_fields[:2])]
        assert list(row[:4]) == exact_fields
        assert abs(row.distinct_values - distinct_count) <= 0.02 * distinct_count


def test_distinct_counts_handle_high_cardinality_empty_strings_and_nulls(spark):
    df = spark.range(300_000).selectExpr(
        "0 as part", "id", "'' as blank", "string(null) as absent"
    )
    profiles_df = estimate_distinct_counts(df, "part", ["id", "blank", "absent"])
    counts = dict(profiles_df.select("column_name", "distinct_values").collect())
    assert abs(counts.pop("id") - 300_000) < 9_000
    assert counts == {"blank": 1, "absent": 0}
