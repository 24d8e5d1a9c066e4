"""Tests for job behavior on empty input tables."""

import pytest

from claimwright.plans import JOBS
from claimwright.sources.schemas import TABLES
from tests.sample_data import write_tables

JOBS_REQUIRING_TRAINING_DATA = [
    "gradient_boosting",
    "feature_importance",
    "model_comparison",
    "annual_report_run",
    "outreach_campaign_run",
    "discovered_training_run",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.mark.parametrize("name", JOBS_REQUIRING_TRAINING_DATA)
def test_boosting_raises_clear_error_without_training_data(spark, empty_dir, name):
    with pytest.raises(ValueError, match="at least one training row"):
        JOBS[name](spark, empty_dir)
