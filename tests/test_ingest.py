"""Ingestion building blocks on small rows built here, including odd ones."""

import datetime as dt
import os

import pytest
from storeworks.sources import sinks
from storeworks.sources.tables import load_db

NOW = "2026-07-01 08:00:00"


def _db(spark):
    return load_db(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_committed_table_is_not_written_twice(spark, scratch_dir):
    df = spark.range(5)
    path = os.path.join(scratch_dir, "t")
    sinks.commit_table(df, path)
    marker = os.path.getmtime(os.path.join(path, "_SUCCESS"))
    sinks.commit_table(spark.range(9), path)
    assert os.path.getmtime(os.path.join(path, "_SUCCESS")) == marker
    assert spark.read.parquet(path).count() == 5
