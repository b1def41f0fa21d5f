"""Tests for snapshots, appends, scratch storage and session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingpulse import session
from filingpulse.schemas import LONG, schema_of
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.table import Table
from tests.support import stopped_at, values

ID_SCHEMA = schema_of(id=LONG)


def test_retried_snapshot_write_reads_same_previous_version(spark, lake):
    table = lake.snapshot_table("totals", ID_SCHEMA)
    assert table.read().isEmpty()
    for version in (0, 0, 1, 2, 2):
        table.write(
            table.read(before=version).union(spark.range(version, version + 1)), version
        )
    assert values(table.read(), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="cannot go back to 0"):
        table.write(spark.range(1), 0)


def test_uncommitted_snapshot_is_not_read(spark, lake):
    table = lake.snapshot_table("totals", ID_SCHEMA)
    table.write(spark.range(1))
    table.write(spark.range(2))
    with stopped_at(Table, "replace", after=True):
        table.write(spark.range(3))
    assert table.read().count() == 2


def test_truncated_marker_is_ignored(spark, tmp_path):
    (tmp_path / "marker").write_text("12")
    assert files.read_marker(spark, str(tmp_path / "marker")) == ""


def test_append_does_not_commit_temp_files_from_killed_write(spark, lake):
    table = lake.table("numbers", ID_SCHEMA, key=("id",))
    stale_task_dir = Path(table.path) / "_temporary/0/task_202601010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), stale_task_dir / "part-00000.parquet")
    table.append_new(spark.range(2))
    table.append_new(spark.range(3))
    assert values(table.read(), "id") == [0, 1, 2]


def test_scratch_lakes_are_created_under_checkpoint_dir(spark):
    roots = {Lake.scratch(spark).root for _ in range(2)}
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert [Path(root).parent for root in roots] == [checkpoint_dir, checkpoint_dir]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_defaults_preserve_explicit_config_and_revert_on_exit(spark):
    tz_key = "spark.sql.session.timeZone"
    cost_key = "spark.sql.files.openCostInBytes"
    assert spark.conf.get(tz_key) == "America/New_York"
    new_session = spark.newSession()
    with session.session_defaults(new_session, {tz_key: "UTC", cost_key: "1k"}):
        assert (new_session.conf.get(tz_key), new_session.conf.get(cost_key)) == (
            "America/New_York",
            "1k",
        )
    assert new_session.conf.get(cost_key, None) is None
