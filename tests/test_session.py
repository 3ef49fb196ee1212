"""The library respects the Spark session configuration, especially the shared folder."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from recordflow import session, workspace
from recordflow.errors import RecordflowError
from tests.support import settings

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("42", 42), ("42b", 42), ("512k", 512 << 10), ("10MB", 10 << 20)],
)
def test_byte_size_parsing_matches_spark(spark, text, size):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: text}):
        assert session.get_setting_bytes(spark, BROADCAST_THRESHOLD_SETTING) == size


def test_defaults_do_not_override_explicit_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set(BROADCAST_THRESHOLD_SETTING, "-1")
    session.set_if_unset(
        new_session,
        {BROADCAST_THRESHOLD_SETTING: "1k", "spark.sql.files.maxRecordsPerFile": "7"},
    )
    assert new_session.conf.get(BROADCAST_THRESHOLD_SETTING) == "-1"
    assert new_session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"


def test_cluster_uses_shared_folder_without_local_fallback():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RecordflowError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_temporary_table_is_deleted_on_context_exit(spark):
    with workspace.temporary_table(spark.range(3), "test") as temp_df:
        data_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_df.count() == 3
    assert not data_file.parent.exists() and data_file.parent.parent.exists()
