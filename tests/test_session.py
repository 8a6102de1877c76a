"""Where jobs keep their state: resumed while inputs stay, and found without any setting."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from surveylens.session import resumable_folder
from surveylens.sources.tables import read_if_written


def test_state_is_kept_until_a_file_is_replaced(spark, scratch_dir):
    source = Path(scratch_dir) / "in"
    source.mkdir()
    (source / "a").write_text("one")
    first = resumable_folder(spark, "job", str(source))
    assert resumable_folder(spark, "job", str(source)) == first
    (source / "b").write_text("two")
    assert resumable_folder(spark, "job", str(source)) == first
    (source / "a").write_text("another")
    second = resumable_folder(spark, "job", str(source))
    assert second != first
    assert resumable_folder(spark, "job", str(source)) == second


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    assert read_if_written(spark, f"{scratch_dir}/none") is None
    (Path(scratch_dir) / "broken").mkdir()
    assert read_if_written(spark, f"{scratch_dir}/broken") is None
    (Path(scratch_dir) / "broken" / "part-0.parquet").write_text("deliberately not a Parquet file")
    with pytest.raises(Exception, match="FOOTER"):
        read_if_written(spark, f"{scratch_dir}/broken")


def test_a_local_session_without_settings_runs_writing_jobs(scratch_dir):
    code = """
from pyspark.sql import SparkSession
from surveylens.session import checkpoint_root, run_folder
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert checkpoint_root(spark) == checkpoint_root(spark)
spark.range(3).write.parquet(run_folder(spark, "job"))
print("rows", spark.range(3).checkpoint().count())
"""
    env = os.environ | {"SPARK_CONF_DIR": scratch_dir}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
