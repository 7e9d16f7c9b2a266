"""Tests for the storage of materialized intermediate tables."""

import pytest
from clickmill.sources.scratch import materialize
from tests.support import list_data_files


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_materialize_writes_to_session_checkpoint_dir(session, tmp_path):
    assert materialize(session.range(3)).count() == 3
    assert list_data_files(tmp_path)
