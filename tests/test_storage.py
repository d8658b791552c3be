"""Tests for shared storage and non-streaming fault tolerance."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.schemas import SENSOR_READINGS
from weirline.sources.tables import load
from weirline.storage import SHARED_FOLDER_SETTING, publish, new_run_folder


def test_output_defaults_to_shared_folder(spark, sample):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    files = plans.word_count(spark, sample).inputFiles()
    assert files and all(
        file.startswith(Path(shared_folder).as_uri()) for file in files
    )


def test_shared_folder_setting_is_required_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_run_folder(SimpleNamespace(conf={}, sparkContext=yarn_context), "job")


def test_publish_is_atomic_and_idempotent(folder):
    def fail_mid_write(staging):
        staging.write_text("note", "partial")
        raise OSError("disk full")

    target = folder / "result"
    with pytest.raises(OSError, match="disk full"):
        publish(target, fail_mid_write)
    assert not target.exists()
    assert publish(target, lambda staging: staging.write_text("note", "first"))
    assert publish(target, lambda staging: staging.write_text("note", "second")) is None
    assert target.read_text("note") == "first"


def test_job_does_not_leak_config_cached_rdds_or_queries(spark, sample):
    session = spark.newSession()
    original_conf = session.conf.getAll
    plans.upsert_search_index(session, sample)
    assert session.conf.getAll == original_conf
    assert not session.streams.active
    assert not session.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("job", ["to_changelog", "tumbling_max_by", "running_count"])
def test_task_retries_do_not_change_results(spark, awkward, job):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    readings_df = load(spark, awkward, SENSOR_READINGS)
    flaky_df = readings_df.mapInArrow(fail_first_attempt, readings_df.schema)
    assert_rows_equal(
        getattr(plans, job)(spark, flaky_df), query_duckdb(awkward, f"FROM ${job}")
    )
