"""Building blocks shared by the streaming jobs.

* File-stream sources over the table folders, with declared schemas.
* A versioned keyed table that ``foreachBatch`` upserts into once per epoch:
  a replayed epoch after a restart finds its version committed and skips it.
* End-of-input punctuation: a finite run (a backfill, a test) appends one
  marker row far enough in event time to move the watermark past every open
  window, session and timer, so their final results are emitted.  A live
  stream never needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schema import ALL_TABLES
from ..sources.sinks import fs_path, is_committed

END = "_end"

#: State on local disk: a month of log rows and open windows would crowd an executor's heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``<data_dir>/<table>.parquet``: a folder of
    files that grows, or a single file."""
    spec = ALL_TABLES[table]
    base = data_dir.rstrip("/")
    reader = spark.readStream.schema(spec.schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The trailing character class keeps the path a pattern, so one file is
    # read as a source just like a folder of files.
    stream = reader.parquet(f"{base}/{table}.parque[t]")
    # The marker flag must be nullable like every column of a file source, so
    # the state schema is the same whether or not marker rows are present.
    key = F.col(spec.column_names[0])
    return stream.withColumn(END, F.when(key.isNull() | key.isNotNull(), F.lit(False)))


def with_punctuation(stream: DataFrame, marker_dir: str) -> DataFrame:
    """``stream`` plus the marker rows that appear in ``marker_dir``."""
    spark = stream.sparkSession
    fs, p = fs_path(spark, marker_dir)
    fs.mkdirs(p)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in stream.schema.fields])
    markers = spark.readStream.schema(schema).parquet(f"{marker_dir}/*/part-*")
    return stream.unionByName(markers)


def punctuate(stream_schema: T.StructType, marker_dir: str, time_col: str, at) -> None:
    """Append the end-of-input marker row with event time ``at`` (a Column
    over no input, e.g. a scalar subquery), once."""
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    if is_committed(spark, f"{marker_dir}/end"):
        return
    cols = []
    for f in stream_schema.fields:
        if f.name == END:
            cols.append(F.lit(True).alias(END))
        elif f.name == time_col:
            cols.append(at.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    spark.range(1).select(*cols).write.mode("overwrite").parquet(f"{marker_dir}/end")


def run_available(writer, checkpoint: str):
    """Start a query on everything available now and wait for it.

    A query copies the session's settings when it starts; the session's own stay
    as they were.
    """
    conf = SparkSession.getActiveSession().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()
    return q


class KeyedTable:
    """A table keyed by some columns, rewritten as a new version per epoch.

    ``merge(old, batch)`` returns the new rows for the keys in ``batch``;
    rows of other keys carry over.  Versions are committed folders
    ``v=<epoch>``; the newest committed one is the table.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType, merge=None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.merge = merge

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, p = fs_path(spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        versions = [v for v in self._versions(spark) if before is None or v < before]
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]:012d}")

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.path}/v={epoch_id:012d}"
        if is_committed(spark, target):
            return
        old = self.read(spark, before=epoch_id)
        fresh = self.merge(old, batch) if self.merge else batch
        fresh = fresh.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        keys = fresh.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
        cond = None
        for k in self.keys:
            c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
            cond = c if cond is None else cond & c
        kept = old.join(keys, cond, "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(target)
