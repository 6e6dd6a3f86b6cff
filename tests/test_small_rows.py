"""Queue, matching and log rules on small rows built here, including the odd
cases the larger tables may not show.  Names and text are made up for the
test."""

import datetime as dt

import pytest

from storeworks.operators import history, matching, views
from storeworks.sources.schema import ALL_TABLES
from storeworks.sources.tables import Db

D = dt.date
T = dt.datetime


def _frame(spark, table, rows):
    spec = ALL_TABLES[table]
    full = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


@pytest.fixture()
def db(spark):
    stores = [{"id": 1, "name": "Store A", "region": " North "}, {"id": 2, "name": "Store A", "region": None}]
    users = [{"id": 10, "username": "m1", "email": "m1@x", "password_hash": "x", "first_name": "Ann",
              "last_name": None, "role": "store_manager", "store_id": 1},
             {"id": 11, "username": "o1", "email": "o1@x", "password_hash": "x", "first_name": "Bob",
              "last_name": "Lee", "role": "office_manager"}]
    trades = [{"id": 1, "name": "Plumbing"}]
    specialists = [{"id": 100, "first_name": "Cy", "last_name": "Ray", "specialization_id": 1,
                    "region": "north", "contract_status": "active", "is_available": True},
                   {"id": 101, "first_name": "Di", "last_name": "Fox", "specialization_id": 1,
                    "region": "NORTH ", "contract_status": "active", "is_available": None},
                   {"id": 102, "first_name": "Ed", "last_name": "Kim", "specialization_id": 9,
                    "region": "north", "contract_status": "active", "is_available": True}]
    tasks = [
        # Archived without a specialist, archived with an unknown trade, in progress,
        # a NULL status, an unknown status and an orphan store.
        {"id": 1, "title": "T1", "store_id": 1, "date_start": D(2025, 1, 1), "date_end": D(2025, 1, 1),
         "status": "closed", "created_by": 10},
        {"id": 2, "title": "T2", "store_id": 1, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": "completed", "created_by": 10, "assigned_specialist_id": 102},
        {"id": 3, "title": "T3", "store_id": 1, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": "in_progress", "created_by": 10},
        {"id": 4, "title": "T4", "store_id": 2, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": None, "created_by": 10},
        {"id": 5, "title": "T5", "store_id": 1, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": "paused", "created_by": 10},
        {"id": 6, "title": "T6", "store_id": 99, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": "in_progress", "created_by": 11},
        {"id": 7, "title": "T7", "store_id": 2, "date_start": D(2025, 1, 2), "date_end": D(2025, 1, 3),
         "status": "in_progress", "created_by": 10},
    ]
    log = [
        {"id": 1, "task_id": 3, "old_status": None, "new_status": "new", "changed_by": 10,
         "changed_at": T(2025, 1, 1, 9)},
        {"id": 2, "task_id": 3, "old_status": "new", "new_status": "in_progress", "changed_by": 10,
         "changed_at": T(2025, 1, 1, 9)},
        {"id": 2, "task_id": 3, "old_status": "new", "new_status": "in_progress", "changed_by": 10,
         "changed_at": T(2025, 1, 1, 9)},
        {"id": 3, "task_id": 3, "old_status": "new", "new_status": "cancelled", "changed_by": 11,
         "changed_at": None},
    ]
    needs = [{"task_id": 3, "specialization_id": 1}, {"task_id": 3, "specialization_id": 1},
             {"task_id": 7, "specialization_id": 1}]
    return Db(
        specializations=_frame(spark, "specializations", trades),
        stores=_frame(spark, "stores", stores), users=_frame(spark, "users", users),
        specialists=_frame(spark, "specialists", specialists),
        service_tasks=_frame(spark, "service_tasks", tasks),
        task_status_history=_frame(spark, "task_status_history", log),
        recruitment_requests=_frame(spark, "recruitment_requests", []),
        task_needs=_frame(spark, "task_needs", needs),
    )


def test_archive_keeps_tasks_without_specialist_or_trade(db):
    rows = {r["id"]: r for r in views.tasks_archive(db).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["specialist_name"] is None and rows[1]["specialization"] is None
    assert rows[2]["specialist_name"] == "Ed Kim" and rows[2]["specialization"] is None


def test_queue_drops_orphans_and_nulls_a_partial_name(db):
    rows = {r["id"]: r for r in views.tasks_in_progress(db).collect()}
    assert set(rows) == {3, 7}
    assert rows[3]["created_by_name"] is None
    assert rows[3]["store_region"] == " North "


def test_active_tasks_skip_null_and_unknown_status(db):
    assert {r["id"] for r in views.active_tasks(db).collect()} == {3, 6, 7}


def test_matching_trims_regions_and_needs_availability(db):
    pairs = {(r["task_id"], r["specialist_id"]) for r in matching.match_candidates(db).collect()}
    assert pairs == {(3, 100)}
    routes = {r["task_id"]: r["route"] for r in matching.route_tasks(db).collect()}
    assert routes == {3: "assign", 7: "recruit"}


def test_log_copies_count_once_and_ties_order_by_id(db):
    stages = history.stage_durations(db).collect()
    assert [r["history_id"] for r in sorted(stages, key=lambda r: r["history_id"])] == [1, 2]
    first = [r for r in stages if r["history_id"] == 1][0]
    assert first["seconds"] == 0
    rules = {(r["history_id"], r["rule"]) for r in history.history_conformance(db).collect()}
    assert (3, "missing_time") in rules and (3, "wrong_role") in rules
