from threading import Barrier
from unittest.mock import Mock

import pytest

from claimwright.session import run_concurrently, temporary_settings
from claimwright.sources.workspace import (
    MATERIALIZE_SETTINGS,
    resolve_output_folder,
    get_shared_folder,
)


def fake_session(master, settings):
    session = Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert resolve_output_folder(session, None).startswith(
        "hdfs:///shared/claimwright-"
    )
    assert resolve_output_folder(session, None) != resolve_output_folder(session, None)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session("yarn", {}))


def test_local_mode_falls_back_to_temporary_folder():
    session = fake_session("local[2]", {})
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_concurrent_steps_do_not_change_each_others_settings(spark):
    barrier = Barrier(2, timeout=60)

    def get_settings():
        return {key: spark.conf.get(key, None) for key in MATERIALIZE_SETTINGS}

    def override_settings():
        with temporary_settings(spark, MATERIALIZE_SETTINGS):
            barrier.wait()
            barrier.wait()

    def read_during_override():
        barrier.wait()
        observed_settings = get_settings()
        barrier.wait()
        return observed_settings

    assert run_concurrently(spark, override_settings, read_during_override)[
        1
    ] == dict.fromkeys(MATERIALIZE_SETTINGS)
    with temporary_settings(spark, MATERIALIZE_SETTINGS):
        assert (
            run_concurrently(spark, override_settings, read_during_override)[1]
            == get_settings()
            == MATERIALIZE_SETTINGS
        )
    assert get_settings() == dict.fromkeys(MATERIALIZE_SETTINGS)
