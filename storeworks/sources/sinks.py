"""Writers for job outputs.

Parquet folders cannot be updated in place, so every change produces a new
table version in its own folder.  A folder counts as written once Spark's
commit protocol has left its ``_SUCCESS`` marker; a rerun after a failure
finds committed folders and skips them, and rewrites the others, so each
table ends up written exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def commit_table(df: DataFrame, path: str, partition_by=None, sort_within=None,
                 cluster_by=None, n_files: int | None = None) -> str:
    """Write ``df`` to ``path`` unless a committed copy is already there.

    ``cluster_by`` range-partitions rows across files so min/max statistics
    in each file cover a narrow key range; ``sort_within`` orders rows in
    each file; ``partition_by`` makes one folder per value.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return path
    out = df
    if cluster_by:
        n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *cluster_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_text(lines: DataFrame, path: str) -> str:
    """Write a single text column as UTF-8 lines, unless a committed copy is there."""
    if not is_committed(lines.sparkSession, path):
        lines.write.mode("overwrite").text(path)
    return path


def append_run(received: DataFrame, rows: DataFrame, path: str, run: str) -> str:
    """Add the rows of one run to the stored table at ``path``.

    A run has a partition of its own, so appending never touches earlier rows,
    and a repeated run finds its partition written.  Any Parquet reader sees
    received and appended rows as one table.  ``received`` fills the table when
    it is new.
    """
    commit_table(received, f"{path}/run=received")
    commit_table(rows, f"{path}/run={run}")
    return path


RUN_TAG_KEY = "storeworks.run.tag"


def _code_version() -> str:
    """A digest of this package's source, so outputs of older code are
    never taken for outputs of the current code."""
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for p in sorted(root.rglob("*.py")):
        h.update(p.read_bytes())
    return h.hexdigest()


def _input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Names, sizes and modification times of all files below an input folder."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    files, entries = fs.listFiles(p, True), []
    while files.hasNext():
        st = files.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(entries)


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The output folder of one job over given inputs, below the shared
    checkpoint folder.

    The folder is keyed by the job, the package code, the inputs and their
    file listing, and the optional session setting ``storeworks.run.tag``.
    A rerun after a failure therefore lands in the same folder and skips
    what was committed, while changed inputs, changed code or a new tag
    start afresh.
    """
    parts = [job, _code_version(), spark.conf.get(RUN_TAG_KEY, "") or ""]
    for path in inputs:
        parts += [path, repr(_input_files(spark, path))]
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/storeworks/{job}/{tag}"


def stream_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The lasting checkpoint and sink folder of a stream over growing inputs.

    The stream goes on from its checkpoint for as long as all files it was
    given before are still there unchanged, whatever files are new.  If one has
    changed or gone, the input is another table and a new stream starts.
    """
    name = hashlib.sha1("|".join([spark.conf.get(RUN_TAG_KEY, "") or "", *inputs]).encode()).hexdigest()[:16]
    base = f"{checkpoint_dir(spark)}/storeworks/streams/{job}/{name}"
    now = {x for path in inputs for x in _input_files(spark, path)}
    fs, p = fs_path(spark, base)
    folder, seen = f"{base}/{hashlib.sha1(repr(sorted(now)).encode()).hexdigest()[:16]}", set()
    for status in fs.listStatus(p) if fs.exists(p) else []:
        earlier = status.getPath().toString()
        if is_committed(spark, f"{earlier}/inputs"):
            files = {tuple(r) for r in spark.read.parquet(f"{earlier}/inputs").collect()}
            if files <= now and len(files) > len(seen):
                folder, seen = earlier, files
    if now - seen:
        (spark.createDataFrame(sorted(now - seen), "path string, size long, changed long").coalesce(1)
         .write.mode("append").parquet(f"{folder}/inputs"))
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table below the shared checkpoint
    folder and continue from the written table.

    Later stages then neither recompute ``df`` nor replay its lineage after
    a lost executor, and the planner sees the written size instead of an
    estimate compounded over every earlier step (which, in iterative jobs,
    grows with each round).
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/storeworks/tmp/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
