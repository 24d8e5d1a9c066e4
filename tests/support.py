"""Helpers for comparing results."""

import csv
import io
import math
import uuid
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from claimwright.plans.features_sql import MEMBER_FEATURES_SQL
from claimwright.sources.schemas import TABLES

# Jobs that need inputs in addition to, or instead of, a directory of Parquet tables.
JOBS_REQUIRING_OTHER_INPUTS = [
    "annual_report",
    "discovered_training",
    "new_book_scoring",
    "outreach_campaign",
    "saved_model_scores",
]


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in (*TABLES, "documents", "pages"):
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [f"{value:z.6g}" for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that rows match in any order: floats within a relative tolerance, other fields by value and type."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert rows and df.columns == columns
    assert_same_rows(df.collect(), rows)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_rows(df):
    """Return the row count of the DataFrame's largest partition."""
    return np.bincount(
        df.selectExpr("spark_partition_id() AS task").toArrow()["task"]
    ).max()


def count_scanned_rows(spark, action):
    """Run `action` and return the total number of input records read across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def read_csv_folder(directory):
    """Read a directory of CSV part files without Spark and return the header and rows in file order."""
    header, rows = None, []
    for part_path in sorted(directory.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        rows += part_rows
    return header, rows


def reference_feature_table(data_dir):
    """Compute member features with DuckDB, indexed by member ID, with non-finite values replaced by NaN."""
    columns, rows = run_sql(data_dir, MEMBER_FEATURES_SQL)
    features = (
        pd.DataFrame(rows, columns=columns)
        .set_index("member_id")
        .sort_index()
        .astype(float)
    )
    return features.where(np.isfinite(features))


def join_features(scores_df, data_dir):
    """Join scores to reference features after asserting they cover exactly the members with complete features."""
    scores = scores_df.toPandas().set_index("member_id")
    features = reference_feature_table(data_dir).dropna()
    assert (
        scores.index.is_unique
        and scores.label.to_dict() == features.target_high_cost_y2.to_dict()
    )
    assert (scores.split == "test").sum() == math.ceil(len(scores) / 4)
    return scores.join(features)


def pairwise_auc(labels, scores):
    """Compute ROC-AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    comparisons = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return (1 + comparisons.mean()) / 2 if comparisons.size else None


def assert_beats_prior_spend(scores):
    """Assert that test ROC-AUC exceeds the prior-year spend baseline, if the test set is large enough to compare."""
    test_df = scores[scores.split == "test"]
    if len(test_df) >= 1000:
        assert pairwise_auc(test_df.label, test_df.score) > pairwise_auc(
            test_df.label, test_df.y1_total_paid
        )


def fit_reference_logistic(features, labels):
    """Fit ridge logistic regression to convergence in memory and return its coefficients and prediction function."""
    design = np.insert(np.asarray(features), 0, 1, axis=1)
    labels = np.asarray(labels)
    ridge = np.diag([0] + [1] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])

    def predict(values):
        return (
            1 + np.tanh((coefficients[0] + np.asarray(values) @ coefficients[1:]) / 2)
        ) / 2

    for _ in range(150):
        fitted = predict(features)
        gradient = design.T @ (fitted - labels) + ridge @ coefficients
        coefficients -= 0.3 * np.linalg.solve(
            design.T * (fitted * (1 - fitted)) @ design + ridge, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return coefficients, predict
