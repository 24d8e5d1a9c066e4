import os

import pytest

from claimwright.models import scorecards
from claimwright.operators import grouping, joins, ordering
from claimwright.session import build_session
from tests.sample_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the 600-member dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the 6,000-member dataset, which is large enough to evaluate a model on a holdout set."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write an edge-case dataset of a few hundred synthetic members with nulls, ties, duplicates and unusual text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(session_settings, monkeypatch):
    """Force the large-input code paths: no broadcast joins, many partitions and many blocks."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(scorecards, "MAX_COMPILED_TERMS", 0)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def scattered_claims(spark, monkeypatch):
    """Generate $1 claim lines in day order for 50 small tasks: four each for 10,000 members, the rest on a hot key."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(grouping, "HOT_KEY_SAMPLE", 0.2)
    return spark.range(50_000).selectExpr(
        "if(id < 40000, string(id % 10000), 'pooled') AS member_id",
        "if(id < 20000 OR id >= 45000, 1, 2) AS plan_year",
        "'pharmacy' AS service_category",
        "cast(1 AS decimal(18, 2)) AS paid_amount",
        "int(id DIV 10000 + 1) AS service_day",
    )
