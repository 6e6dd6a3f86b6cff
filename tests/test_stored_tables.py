"""Stored tables grow run by run: one read returns received and new rows."""

import os

import pytest
from pyspark.sql import functions as F

from storeworks.plans import catalog
from storeworks.sources import sinks
from storeworks.sources.tables import load_db, load_stored

from .compare import normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_a_run_is_appended_once(spark, sf001, scratch_dir):
    log = load_db(spark, sf001).task_status_history
    new = log.limit(7).withColumn("id", F.col("id") + 10**9)
    path = f"{scratch_dir}/task_status_history"
    for run in ("first", "first", "second"):
        sinks.append_run(log, new, path, run)
    assert load_stored(spark, "task_status_history", path).count() == log.count() + 14
    assert spark.read.parquet(path).groupBy("run").count().where("run <> 'received'").count() == 2


def stored(spark, job, data_dir, table):
    return load_stored(spark, table, f"{sinks.run_folder(spark, job, data_dir)}/{table}")


@pytest.mark.parametrize("job,table", [("append_history", "task_status_history"), ("create_tasks", "service_tasks"),
                                       ("append_rows", "service_tasks"), ("open_requests", "recruitment_requests")])
def test_jobs_append_to_the_stored_table(spark, sf001, job, table):
    result = getattr(catalog, job)(spark, sf001)
    accepted = {"append_history": "true", "append_rows": "accepted"}.get(job, "outcome = 'accepted'")
    before, after = load_db(spark, sf001).table(table), stored(spark, job, sf001, table)
    assert result.where(accepted).count() == after.count() - before.count() > 0
    assert after.exceptAll(before).agg(F.min("id")).first()[0] == before.agg(F.max("id")).first()[0] + 1
    assert before.exceptAll(after).isEmpty()
    getattr(catalog, job)(spark, sf001)
    assert stored(spark, job, sf001, table).count() == after.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_applies_every_step_once(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = rows(catalog.update_database(spark, data_dir))
    assert rows(catalog.update_database(spark, data_dir)) == result

    base = sinks.run_folder(spark, "update_database", data_dir)
    db = load_db(spark, data_dir)
    tasks, log, requests = (load_stored(spark, t, f"{base}/{t}") for t in ("service_tasks", "task_status_history", "recruitment_requests"))
    ids = {r[0] for r in result}
    assert len(ids) == len(result) == tasks.count()

    rejected = {r.cmd_id for r in spark.read.parquet(f"{base}/rejected/task_commands").collect()}
    commands = [r for r in db.task_commands.collect() if r.cmd_id not in rejected]
    inserted = spark.read.parquet(f"{base}/steps/batches").where("accepted").count()
    created = sum(r.kind == "create" for r in commands)
    gone = {r.task_id for r in spark.read.parquet(f"{base}/steps/deletions").where("outcome = 'deleted'").collect()}
    assert gone and inserted and created and not gone & ids
    assert len(ids) == db.service_tasks.count() + inserted + created - len(gone)
    assert log.where(F.col("task_id").isin(*gone)).isEmpty() and requests.where(F.col("task_id").isin(*gone)).isEmpty()

    # Every accepted command but an edit adds one log row, numbered without gaps.
    added = spark.read.parquet(f"{base}/steps/commands/task_status_history")
    last = db.task_status_history.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in added.select("id").collect()) == list(range(last + 1, last + 1 + sum(r.kind != "edit" for r in commands)))

    # Tasks that no command touched keep all their values.
    touched = {r.task_id for r in commands} | gone
    old = {r.id: r for r in db.service_tasks.collect() if r.id not in touched}
    assert old and all(r == old[r.id] for r in tasks.collect() if r.id in old)
