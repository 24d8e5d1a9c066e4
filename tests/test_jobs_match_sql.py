"""Compare every job that has a reference SQL query against its DuckDB result."""

import importlib
import importlib.util

import pytest

from claimwright.plans import JOBS
from tests.support import assert_matches_sql


def _get_job_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{name.upper()}_SQL", None
        )
    return None


JOBS_WITH_SQL = [name for name in JOBS if _get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), small_dir, _get_job_sql(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, _get_job_sql(name))


@pytest.mark.parametrize(
    "name", ["hinge_basis", "stored_model_scores", "stored_model_reasons"]
)
def test_compiled_models_match_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, _get_job_sql(name))
