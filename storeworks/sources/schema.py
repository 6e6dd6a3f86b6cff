"""Declarative specification of the domain tables.

One table spec drives the declared read schema, the defaults filled into
omitted columns and every data-quality rule (required columns, unique keys,
enum domains, length limits and foreign keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()

# Enum domains of the domain tables, in declaration order.
USER_ROLES = ("store_manager", "office_manager", "hr_specialist")
TASK_STATUSES = ("new", "in_progress", "completed", "closed", "cancelled")
RECRUITMENT_STATUSES = ("new", "in_progress", "completed")
CONTRACT_STATUSES = ("active", "expired", "terminated")

# Marker for defaults evaluated at load time (CURRENT_TIMESTAMP).
NOW = "now"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ("id",)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    key: str = "id"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


SPECIALIZATIONS = TableSpec(
    name="specializations",
    columns=(("id", LONG), ("name", STR), ("description", STR), ("created_at", TS)),
    required=("id", "name"),
    unique=("id", "name"),
    lengths={"name": 150},
    defaults={"created_at": NOW},
)

STORES = TableSpec(
    name="stores",
    columns=(("id", LONG), ("name", STR), ("address", STR), ("region", STR),
             ("is_active", BOOL), ("created_at", TS)),
    required=("id", "name"),
    lengths={"name": 150, "address": 300, "region": 100},
    defaults={"is_active": True, "created_at": NOW},
)

USERS = TableSpec(
    name="users",
    columns=(("id", LONG), ("username", STR), ("email", STR), ("password_hash", STR),
             ("first_name", STR), ("last_name", STR), ("phone", STR), ("role", STR),
             ("store_id", LONG), ("is_active", BOOL), ("created_at", TS)),
    required=("id", "username", "email", "password_hash", "first_name", "last_name", "role"),
    unique=("id", "username", "email"),
    enums={"role": USER_ROLES},
    lengths={"username": 50, "email": 100, "password_hash": 255, "first_name": 50,
             "last_name": 50, "phone": 20},
    foreign_keys=(ForeignKey("store_id", "stores"),),
    defaults={"is_active": True, "created_at": NOW},
)

SPECIALISTS = TableSpec(
    name="specialists",
    columns=(("id", LONG), ("first_name", STR), ("last_name", STR), ("patronymic", STR),
             ("phone", STR), ("email", STR), ("specialization_id", LONG), ("region", STR),
             ("contract_status", STR), ("contract_start", DATE), ("contract_end", DATE),
             ("added_by", LONG), ("is_available", BOOL), ("created_at", TS),
             ("updated_at", TS)),
    required=("id", "first_name", "last_name", "specialization_id"),
    enums={"contract_status": CONTRACT_STATUSES},
    lengths={"first_name": 50, "last_name": 50, "patronymic": 50, "phone": 20,
             "email": 100, "region": 100},
    foreign_keys=(ForeignKey("specialization_id", "specializations"),
                  ForeignKey("added_by", "users")),
    defaults={"contract_status": "active", "is_available": True, "created_at": NOW,
              "updated_at": NOW},
)

SERVICE_TASKS = TableSpec(
    name="service_tasks",
    columns=(("id", LONG), ("title", STR), ("description", STR), ("store_id", LONG),
             ("date_start", DATE), ("date_end", DATE), ("executor_requirements", STR),
             ("status", STR), ("created_by", LONG), ("assigned_specialist_id", LONG),
             ("assigned_by", LONG), ("assigned_at", TS), ("closed_by", LONG),
             ("closed_at", TS), ("cancelled_by", LONG), ("cancelled_at", TS),
             ("cancel_reason", STR), ("sent_to_office_at", TS), ("created_at", TS),
             ("updated_at", TS)),
    required=("id", "title", "store_id", "date_start", "date_end", "created_by"),
    enums={"status": TASK_STATUSES},
    lengths={"title": 300},
    foreign_keys=(ForeignKey("store_id", "stores"),
                  ForeignKey("assigned_specialist_id", "specialists"),
                  ForeignKey("created_by", "users"),
                  ForeignKey("assigned_by", "users"),
                  ForeignKey("closed_by", "users"),
                  ForeignKey("cancelled_by", "users")),
    defaults={"status": "new", "created_at": NOW, "updated_at": NOW},
)

TASK_STATUS_HISTORY = TableSpec(
    name="task_status_history",
    columns=(("id", LONG), ("task_id", LONG), ("old_status", STR), ("new_status", STR),
             ("changed_by", LONG), ("comment", STR), ("changed_at", TS)),
    required=("id", "task_id", "new_status", "changed_by"),
    enums={"old_status": TASK_STATUSES, "new_status": TASK_STATUSES},
    foreign_keys=(ForeignKey("task_id", "service_tasks", cascade=True),
                  ForeignKey("changed_by", "users")),
    defaults={"changed_at": NOW},
)

RECRUITMENT_REQUESTS = TableSpec(
    name="recruitment_requests",
    columns=(("id", LONG), ("task_id", LONG), ("specialization_id", LONG), ("region", STR),
             ("deadline", DATE), ("requirements", STR), ("status", STR),
             ("created_by", LONG), ("assigned_to", LONG), ("found_specialist_id", LONG),
             ("created_at", TS), ("completed_at", TS)),
    required=("id", "task_id", "specialization_id", "created_by"),
    enums={"status": RECRUITMENT_STATUSES},
    lengths={"region": 100},
    foreign_keys=(ForeignKey("task_id", "service_tasks"),
                  ForeignKey("specialization_id", "specializations"),
                  ForeignKey("created_by", "users"),
                  ForeignKey("assigned_to", "users"),
                  ForeignKey("found_specialist_id", "specialists")),
    defaults={"status": "new", "created_at": NOW},
)

# The seven domain tables, parents before children.
DOMAIN_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (SPECIALIZATIONS, STORES, USERS, SPECIALISTS, SERVICE_TASKS,
                        TASK_STATUS_HISTORY, RECRUITMENT_REQUESTS)
}

# Inputs that feed jobs but are not part of the stored domain.
TASK_NEEDS = TableSpec(
    name="task_needs",
    columns=(("task_id", LONG), ("specialization_id", LONG)),
    unique=(), key="task_id",
)

TASK_COMMANDS = TableSpec(
    name="task_commands",
    columns=(("cmd_id", LONG), ("kind", STR), ("actor_id", LONG), ("at", TS),
             ("task_id", LONG), ("title", STR), ("description", STR), ("date_start", DATE),
             ("date_end", DATE), ("executor_requirements", STR), ("specialist_id", LONG),
             ("comment", STR), ("cancel_reason", STR)),
    unique=("cmd_id",), key="cmd_id",
)

REQUEST_COMMANDS = TableSpec(
    name="request_commands",
    columns=(("cmd_id", LONG), ("kind", STR), ("actor_id", LONG), ("at", TS),
             ("task_id", LONG), ("request_id", LONG), ("specialization_id", LONG),
             ("deadline", DATE), ("requirements", STR), ("found_specialist_id", LONG)),
    unique=("cmd_id",), key="cmd_id",
)

SPECIALIST_INTAKE = TableSpec(
    name="specialist_intake",
    columns=(("intake_id", LONG), ("submitted_by", LONG), ("submitted_at", TS),
             ("first_name", STR), ("last_name", STR), ("patronymic", STR), ("phone", STR),
             ("email", STR), ("specialization_id", LONG), ("region", STR),
             ("contract_status", STR), ("contract_start", DATE), ("contract_end", DATE),
             ("is_available", BOOL)),
    unique=("intake_id",), key="intake_id",
)

TASK_BATCHES = TableSpec(
    name="task_batches",
    columns=(("row_id", LONG), ("batch_id", LONG), ("loaded_at", TS), ("column_list", T.ArrayType(STR)),
             *(c for c in SERVICE_TASKS.columns if c[0] != "id")),
    unique=("row_id",), key="row_id",
)

TASK_DELETIONS = TableSpec(
    name="task_deletions",
    columns=(("deletion_id", LONG), ("batch_id", LONG), ("task_id", LONG)),
    unique=("deletion_id",), key="deletion_id",
)

LIVE_FEED = TableSpec(
    name="live_feed",
    columns=(("delivery_id", LONG), ("arrived_at", TS), ("history_id", LONG), ("request_id", LONG),
             ("task_id", LONG), ("old_status", STR), ("new_status", STR), ("occurred_at", TS)),
    unique=("delivery_id",), key="delivery_id",
)

ALL_TABLES: dict[str, TableSpec] = {
    **DOMAIN_TABLES,
    **{s.name: s for s in (TASK_NEEDS, TASK_COMMANDS, REQUEST_COMMANDS, SPECIALIST_INTAKE,
                              TASK_BATCHES, TASK_DELETIONS, LIVE_FEED)},
}
