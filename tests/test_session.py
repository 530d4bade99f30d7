"""Tests for session configuration, the checkpoint directory and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from pictopic.session import clone_session, get_checkpoint_dir, run_concurrently
from pictopic.sources import filesystem


def test_explicit_config_overrides_defaults_and_propagates_to_cloned_sessions(spark):
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    for session, n_partitions in ((spark, "8"), (cloned_session, "3")):
        assert session.conf.get("spark.sql.shuffle.partitions") == n_partitions
        assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
        assert (
            session.conf.get("spark.sql.parquet.outputTimestampType")
            == "TIMESTAMP_MICROS"
        )


def test_scratch_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with filesystem.scratch_tables(spark) as materialize:
        file_path = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            urlsplit(get_checkpoint_dir(spark)).path
        )
    assert not file_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
