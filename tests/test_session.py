"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from fleetpulse.session import fresh_run_dir, shared_work_root


def test_work_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_work_root(spark) == configured.rstrip("/")


def test_each_run_gets_a_new_folder_under_the_root(spark):
    first = fresh_run_dir(spark, "job")
    second = fresh_run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_work_root(spark) + "/job/")
