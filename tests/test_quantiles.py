from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwright.operators import ordering, quantiles
from claimwright.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    exact_quantiles_within,
)
from claimwright.sources.tables import create_small_dataframe

QUANTILE_LEVELS = [0, 0.1, Fraction(7, 30), 0.5, 0.9, 1]


def numpy_quantiles(values):
    return pytest.approx(
        np.quantile(values, [float(level) for level in QUANTILE_LEVELS]).tolist(),
        rel=1e-12,
        abs=1e-9,
    )


def test_interpolates_between_adjacent_values(spark):
    assert exact_quantile(spark.range(1, 11), "id", 0.9) == 9.1


def test_empty_or_all_null_column_has_no_quantile(spark):
    assert exact_quantile(spark.range(0), "id", 0.9) is None
    assert exact_quantiles(
        spark.range(3).selectExpr("id", "double(NULL) AS x"), ["x", "id"], [0.5]
    ) == {
        "x": [],
        "id": [1.0],
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([None, np.nan, np.inf, 0.0, -0.0, 0.1]) | st.floats(-1e6, 1e6),
        max_size=60,
    )
)
@example([])
def test_matches_numpy_on_small_inputs(spark, values):
    values = [5.0, *values]
    df = create_small_dataframe(spark, [[value] for value in values], "x double")
    finite_values = [
        value for value in values if value is not None and np.isfinite(value)
    ]
    assert exact_quantiles(df, ["x"], QUANTILE_LEVELS)["x"] == numpy_quantiles(
        finite_values
    )


@pytest.fixture(scope="module")
def long_columns(spark):
    df = spark.range(150_000, numPartitions=5).selectExpr(
        "id",
        "exp(randn(1) * 4) AS long_tail",
        "if(id % 3 = 0, 0.5, rand(2)) AS hot_value",
        "1 + rand(3) * 1e-9 AS narrow",
        "int(id >= 135000) AS step_at_quantile",
    )
    return df, df.toPandas()


def test_sample_guided_quantiles_match_numpy(long_columns):
    df, pdf = long_columns
    assert exact_quantiles(df, df.columns, QUANTILE_LEVELS) == {
        name: numpy_quantiles(pdf[name]) for name in pdf
    }


def test_quantiles_are_exact_for_unrepresentative_subsets(long_columns):
    df, pdf = long_columns
    low_id_result, empty_result = exact_quantiles_within(
        df,
        ["id", "long_tail"],
        QUANTILE_LEVELS,
        [F.col("id") < 50_000, F.col("id") < 0],
    )
    assert low_id_result == {
        name: numpy_quantiles(pdf[name][:50_000]) for name in ("id", "long_tail")
    }
    assert empty_result == {"id": [], "long_tail": []}


def test_window_size_stays_bounded_when_bands_miss_the_quantile(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_CELLS_PER_WINDOW", 512)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 9)
    # Keep the helper columns to identify which cells share a window partition.
    monkeypatch.setattr(ordering.OrderedFrame, "rows", lambda ordered: ordered.blocks)
    window_sizes = []
    original_cells_at = quantiles._cells_at

    def record_window_size(cells_df, levels):
        window_counts = cells_df.groupBy(
            "_block" if "_block" in cells_df.columns else "column_no"
        ).count()
        window_sizes.append(max(size for _, size in window_counts.collect()))
        return original_cells_at(cells_df, levels)

    monkeypatch.setattr(quantiles, "_cells_at", record_window_size)
    assert exact_quantiles_within(
        spark.range(30_000), ["id"], [0.5], [F.col("id") <= 27_000]
    ) == [{"id": [13_500]}]
    assert len(window_sizes) == 3 and max(window_sizes) <= 512


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantile(spark.range(3), "id", 90)
