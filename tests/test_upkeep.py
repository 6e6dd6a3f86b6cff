"""Batch inserts, deletes and validation on small rows worked out by hand.
All names and texts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeworks.operators import upkeep
from storeworks.sources.schema import ALL_TABLES
from storeworks.sources.tables import Db

DAY, AT = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 9)


def frame(spark, table, rows):
    spec = ALL_TABLES[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)


def task(i, **more):
    return {"id": i, "title": "T", "store_id": 1, "date_start": DAY, "date_end": DAY, "created_by": 1, "status": "new", **more}


@pytest.fixture()
def db(spark):
    rows = {
        "specializations": [{"id": 1, "name": "Plumbing"}], "stores": [{"id": 1, "name": "A", "region": "North "}],
        "users": [{"id": 1, "username": "u", "email": "e", "password_hash": "x", "first_name": "A", "last_name": "B", "role": "store_manager"}],
        "specialists": [], "service_tasks": [task(i) for i in range(1, 6)],
        "task_status_history": [{"id": i, "task_id": t, "new_status": "new", "changed_by": 1, "changed_at": AT}
                                for i, t in [(1, 1), (1, 1), (2, 1), (3, 2), (4, 9)]],
        "recruitment_requests": [{"id": 1, "task_id": 3, "specialization_id": 1, "created_by": 1}]}
    return Db(**{name: frame(spark, name, r) for name, r in rows.items()})


def test_one_bad_row_rejects_its_whole_batch(spark, db):
    columns = ["title", "store_id", "date_start", "date_end", "created_by"]
    batches = [{"row_id": 1, "batch_id": 1, "column_list": columns}, {"row_id": 2, "batch_id": 1, "column_list": columns, "title": None},
               {"row_id": 3, "batch_id": 2, "column_list": columns, "status": "closed"},  # not listed, so omitted
               {"row_id": 4, "batch_id": 2, "column_list": [*columns, "status", "created_at"], "status": None}]
    rows = [{**task(None, status=None), "loaded_at": AT, **b} for b in batches]
    got = {r.row_id: r for r in upkeep.judge_task_batches(db, frame(spark, "task_batches", rows)).collect()}
    assert [(got[i].accepted, got[i].reasons, got[i].id) for i in range(1, 5)] == [
        (False, [], None), (False, ["not_null"], None), (True, [], 6), (True, [], 7)]
    assert (got[3].status, got[3].created_at) == ("new", AT)
    assert (got[4].status, got[4].created_at, got[4].updated_at) == (None, None, AT)


def test_deletes_apply_batch_by_batch(spark, db):
    asked = [(1, 2), (1, 3), (2, 1), (2, 1), (2, 8), (3, 1), (3, 2)]
    rows = [{"deletion_id": i, "batch_id": b, "task_id": t} for i, (b, t) in enumerate(asked)]
    result = upkeep.judge_deletions(db, frame(spark, "task_deletions", rows))
    assert {tuple(r) for r in result.collect()} == {
        (1, 2, "kept", 0, 0), (1, 3, "kept", 0, 1), (2, 1, "deleted", 2, 0), (2, 8, "unknown", 0, 0),
        (3, 1, "unknown", 0, 0), (3, 2, "deleted", 1, 0)}
    tasks, log = upkeep.without_tasks(db, result.where("outcome = 'deleted'").select("task_id"))
    assert {r.id for r in tasks.collect()} == {3, 4, 5} and [r.id for r in log.collect()] == [4]


def test_repair_settles_after_one_pass(db):
    log = db.task_status_history.where("task_id = 1").withColumn("new_status", F.lit("in_progress"))
    repaired, changes = upkeep.repair_tasks(db.replace(task_status_history=log))
    assert {tuple(r) for r in changes.collect()} == {
        (1, "status", "new", "in_progress"), (1, "sent_to_office_at", None, "2025-01-02 09:00:00.000000")}
    again = upkeep.repair_tasks(db.replace(task_status_history=log, service_tasks=repaired.drop("changed_fields")))[1]
    assert again.count() == 0


def test_rows_carry_the_rules_they_break(db):
    bad = db.service_tasks.withColumn("status", F.when(F.col("id") == 2, "paused").otherwise(F.col("status")))
    db = db.replace(service_tasks=bad)
    rows = upkeep.judged_rows(db, "service_tasks", upkeep.broken_rules(db)).collect()
    assert {r.id: r.reasons for r in rows} == {1: [], 2: ["enum"], 3: [], 4: [], 5: []}


def test_regions_take_the_most_used_spelling(spark, db):
    staff = [{"id": i, "region": r} for i, r in enumerate(["north", "NORTH", "north", " ", None])]
    db = db.replace(specialists=frame(spark, "specialists", staff))
    regions = upkeep.standard_regions(db)
    assert {tuple(r) for r in regions.collect()} == {("North ", "north", 1, 0, 0), ("north", "north", 0, 2, 0), ("NORTH", "north", 0, 1, 0)}
    assert [r.region for r in upkeep.with_standard_regions(db.specialists, regions).orderBy("id").collect()] == ["north"] * 3 + [" ", None]
