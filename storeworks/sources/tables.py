"""Scans of the domain tables with their declared types.

Each table lives in its own Parquet file or folder, ``<data_dir>/<name>.parquet``.
Reads always pass the declared schema, so no inference runs and a drifted
file fails loudly instead of silently changing a type.  Scans are lazy:
Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schema import ALL_TABLES, DOMAIN_TABLES, TableSpec


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, table: str | TableSpec, path: str) -> DataFrame:
    """Scan one table at ``path`` with its declared schema."""
    spec = ALL_TABLES[table] if isinstance(table, str) else table
    return spark.read.schema(spec.schema).parquet(path)


def load_stored(spark: SparkSession, table: str, path: str) -> DataFrame:
    """A stored table with the rows of all its runs, received and appended."""
    spec = ALL_TABLES[table]
    return load_table(spark, spec, path).select(*spec.column_names)


@dataclass
class Db:
    """The domain tables plus the job inputs, as lazy DataFrames."""

    specializations: DataFrame
    stores: DataFrame
    users: DataFrame
    specialists: DataFrame
    service_tasks: DataFrame
    task_status_history: DataFrame
    recruitment_requests: DataFrame
    task_needs: DataFrame | None = None
    task_commands: DataFrame | None = None
    request_commands: DataFrame | None = None
    specialist_intake: DataFrame | None = None
    task_batches: DataFrame | None = None
    task_deletions: DataFrame | None = None
    live_feed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Db":
        values = dict(self.__dict__)
        values.update(tables)
        return Db(**values)


def load_db(spark: SparkSession, data_dir: str) -> Db:
    """All tables of a data folder; missing job inputs are left as None."""
    from pyspark.errors import AnalysisException

    frames = {}
    for name, spec in ALL_TABLES.items():
        try:
            frames[name] = load_table(spark, spec, table_path(data_dir, name))
        except AnalysisException:
            if name in DOMAIN_TABLES:
                raise
            frames[name] = None
    return Db(**frames)


def register_views(db: Db, prefix: str = "") -> None:
    """Publish every loaded table as a temporary view for SQL users."""
    for name in ALL_TABLES:
        df = getattr(db, name)
        if df is not None:
            df.createOrReplaceTempView(prefix + name)
