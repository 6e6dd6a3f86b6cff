"""Jobs over large tables: what they write, read again or repeat on the way to their result."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType
from storeworks.plans import catalog
from storeworks.sources import sinks
from storeworks.sources.schema import DOMAIN_TABLES
from storeworks.sources.tables import Db

NOON = dt.datetime(2025, 3, 1, 12)


def _db(spark, **rows):
    """The domain tables with the given rows, each a dict of some columns."""
    return Db(**{name: spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows.get(name, [])], spec.schema)
                 for name, spec in DOMAIN_TABLES.items()})


def test_validation_writes_each_row_once(spark, monkeypatch, odd_dir):
    paths, commit = [], sinks.commit_table
    monkeypatch.setattr(sinks, "commit_table", lambda df, path, **how: paths.append(path) or commit(df, path, **how))
    catalog.validate_batch_all_tables(spark, odd_dir)
    assert [p.split("/")[-2] for p in paths if p.endswith("/service_tasks")] == ["accepted", "quarantine"]
