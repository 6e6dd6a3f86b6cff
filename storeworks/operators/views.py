"""The three work queues (office, archive, HR), and the list filters built on
them.

The queues are plain joins and projections.  Filters are applied to the fact
table before the joins, so Catalyst pushes them into the Parquet scan, and
the dimensions (stores, users, specialists, trades) are small enough for the
adaptive planner to broadcast them at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import full_name, norm_region, overlaps
from ..sources.tables import Db

ARCHIVE_STATUSES = ("completed", "closed")
ACTIVE_STATUSES = ("new", "in_progress")
OPEN_REQUEST_STATUSES = ("new", "in_progress")


def tasks_in_progress(db: Db) -> DataFrame:
    """The office queue: tasks in progress with their store and author."""
    t = db.service_tasks.where(F.col("status") == "in_progress").alias("t")
    s = db.stores.select("id", "name", "region").alias("s")
    u = db.users.select("id", "first_name", "last_name").alias("u")
    return (
        t.join(s, F.col("t.store_id") == F.col("s.id"), "inner")
        .join(u, F.col("t.created_by") == F.col("u.id"), "inner")
        .select(
            F.col("t.id").alias("id"), "t.title", "t.description",
            F.col("s.name").alias("store_name"), F.col("s.region").alias("store_region"),
            "t.date_start", "t.date_end", "t.executor_requirements", "t.status",
            full_name("u.first_name", "u.last_name").alias("created_by_name"),
            "t.created_at", "t.sent_to_office_at",
        )
    )


def _archive_joined(tasks: DataFrame, db: Db) -> DataFrame:
    s = db.stores.select("id", "name", "region").alias("s")
    sp = db.specialists.select("id", "first_name", "last_name", "specialization_id").alias("sp")
    z = db.specializations.select("id", "name").alias("z")
    return (
        tasks.alias("t")
        .join(s, F.col("t.store_id") == F.col("s.id"), "inner")
        .join(sp, F.col("t.assigned_specialist_id") == F.col("sp.id"), "left")
        .join(F.broadcast(z), F.col("sp.specialization_id") == F.col("z.id"), "left")
    )


def _archive_select(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.col("t.id").alias("id"), "t.title",
        F.col("s.name").alias("store_name"), F.col("s.region").alias("store_region"),
        "t.date_start", "t.date_end", "t.status",
        full_name("sp.first_name", "sp.last_name").alias("specialist_name"),
        F.col("z.name").alias("specialization"),
        "t.assigned_at", "t.closed_at", "t.created_at",
    )


def tasks_archive(db: Db) -> DataFrame:
    """Assigned (``completed``) and closed tasks with store and, when present,
    specialist and trade.  A missing specialist or trade keeps the row."""
    t = db.service_tasks.where(F.col("status").isin(*ARCHIVE_STATUSES))
    return _archive_select(_archive_joined(t, db))


def recruitment_for_hr(db: Db) -> DataFrame:
    """The HR queue: open requests with task title, trade and author, whatever
    the task's own status."""
    r = db.recruitment_requests.where(F.col("status").isin(*OPEN_REQUEST_STATUSES)).alias("r")
    t = db.service_tasks.select("id", "title").alias("t")
    z = db.specializations.select("id", "name").alias("z")
    u = db.users.select("id", "first_name", "last_name").alias("u")
    return (
        r.join(t, F.col("r.task_id") == F.col("t.id"), "inner")
        .join(F.broadcast(z), F.col("r.specialization_id") == F.col("z.id"), "inner")
        .join(u, F.col("r.created_by") == F.col("u.id"), "inner")
        .select(
            F.col("r.id").alias("id"), "r.task_id", F.col("t.title").alias("task_title"),
            F.col("z.name").alias("specialization"), "r.region", "r.deadline",
            "r.requirements", "r.status",
            full_name("u.first_name", "u.last_name").alias("created_by_name"),
            "r.created_at",
        )
    )


def publish_views(db: Db) -> None:
    """Register the three queues as named views for SQL users."""
    tasks_in_progress(db).createOrReplaceTempView("v_tasks_in_progress")
    tasks_archive(db).createOrReplaceTempView("v_tasks_archive")
    recruitment_for_hr(db).createOrReplaceTempView("v_recruitment_for_hr")


def _keep_ids(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose column is in ``ids``: a list (pushed into the scan as
    an IN filter) or a one-column DataFrame (a left semi join)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
        return df.join(keys, F.col(column) == F.col("_id"), "left_semi")
    return df.where(F.col(column).isin(*ids))


def active_tasks(db: Db) -> DataFrame:
    """Tasks neither cancelled nor archived: status ``new`` or ``in_progress``."""
    return (db.service_tasks.where(F.col("status").isin(*ACTIVE_STATUSES))
            .select("id", "status", "store_id", "title"))


def filter_tasks(db: Db, statuses=None, store_ids=None, date_from=None,
                 date_to=None) -> DataFrame:
    """Task list by status, store and planned dates (inclusive overlap).
    ``None`` means any."""
    t = db.service_tasks
    if statuses is not None:
        t = t.where(F.col("status").isin(*statuses))
    t = _keep_ids(t, "store_id", store_ids)
    t = t.where(overlaps("date_start", "date_end", date_from, date_to))
    return t.select("id", "store_id", "status", "date_start", "date_end", "title")


def filter_archive(db: Db, store_ids=None, specialization_ids=None, date_from=None,
                   date_to=None) -> DataFrame:
    """Archive search on ids before projection, since the archive view omits
    ids and store names need not be unique."""
    t = db.service_tasks.where(F.col("status").isin(*ARCHIVE_STATUSES))
    t = _keep_ids(t, "store_id", store_ids)
    t = t.where(overlaps("date_start", "date_end", date_from, date_to))
    joined = _archive_joined(t, db)
    if specialization_ids is not None:
        # The specialist's trade must exist; an inner join results from it.
        joined = joined.where(F.col("z.id").isin(*specialization_ids))
    return _archive_select(joined)


def visible_tasks(db: Db, viewers, salt_buckets: int = 64) -> DataFrame:
    """For each viewer the tasks their role lets them see.

    ``viewers`` is a list of user ids or a DataFrame with a ``viewer_id``
    column.  Store managers see their store's tasks, office managers every
    sent task, HR every sent task with a recruitment request.  Office and HR
    visibility is not tied to the viewer by any column, so both sides get a
    key of (role, salt): tasks carry one salt each and every viewer is
    repeated once per salt.  The pairing then runs as a distributed
    equi-join instead of one hot key or a cartesian product.
    """
    spark = db.users.sparkSession
    if not isinstance(viewers, DataFrame):
        viewers = spark.createDataFrame([(int(v),) for v in viewers], "viewer_id bigint")
    v = (viewers.select("viewer_id").distinct()
         .join(db.users.select(F.col("id").alias("viewer_id"), "role",
                               F.col("store_id").alias("v_store")), "viewer_id", "inner"))
    tasks = db.service_tasks.select(F.col("id").alias("task_id"), "store_id", "sent_to_office_at")

    managers = v.where(F.col("role") == "store_manager")
    own = (managers.join(tasks, managers.v_store == tasks.store_id, "inner")
           .select("viewer_id", "task_id", "role"))

    sent = tasks.where(F.col("sent_to_office_at").isNotNull()).select("task_id")
    requested = sent.join(db.recruitment_requests.select("task_id"), "task_id", "left_semi")
    keyed_tasks = (
        sent.select("task_id", F.lit("office_manager").alias("role"))
        .unionByName(requested.select("task_id", F.lit("hr_specialist").alias("role")))
        .withColumn("salt", F.pmod(F.col("task_id"), F.lit(salt_buckets)))
    )
    keyed_viewers = (
        v.where(F.col("role").isin("office_manager", "hr_specialist"))
        .select("viewer_id", "role",
                F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"))
        .withColumn("salt", F.col("salt").cast("long"))
    )
    shared = (keyed_tasks.join(keyed_viewers, ["role", "salt"], "inner")
              .select("viewer_id", "task_id", "role"))
    return own.unionByName(shared)


def draft_readiness(db: Db) -> DataFrame:
    """For each draft (status ``new``): whether it can be sent and which
    required fields are missing, in a fixed order."""
    from ..functions.columns import is_blank

    t = db.service_tasks.where(F.col("status") == "new")
    missing = [
        ("title", is_blank("title")),
        ("store_id", F.col("store_id").isNull()),
        ("date_start", F.col("date_start").isNull()),
        ("date_end", F.col("date_end").isNull()),
        ("created_by", F.col("created_by").isNull()),
    ]
    fields = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in missing])
    return t.select(F.col("id").alias("task_id"), (fields == "").alias("is_ready"),
                    fields.alias("missing_fields"))


def search_specialists(db: Db, specialization_ids=None, regions=None,
                       contract_statuses=None, available=None) -> DataFrame:
    """Search the personnel base; regions match trimmed and case-insensitively."""
    s = db.specialists
    if specialization_ids is not None:
        s = s.where(F.col("specialization_id").isin(*specialization_ids))
    if regions is not None:
        wanted = [r.strip().lower() for r in regions]
        s = s.where(norm_region("region").isin(*wanted))
    if contract_statuses is not None:
        s = s.where(F.col("contract_status").isin(*contract_statuses))
    if available is not None:
        s = s.where(F.col("is_available") == F.lit(bool(available)))
    return s.select("id", "specialization_id", "region", "contract_status", "is_available")
