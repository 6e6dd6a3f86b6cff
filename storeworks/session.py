"""Session helpers: sane defaults for local runs and access to the shared
checkpoint folder that jobs use to cut lineage and stage their output."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "storeworks") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as zone.

    Timestamps in the domain tables carry no zone; pinning the session zone to
    UTC keeps casts between zone-less and zoned timestamps (needed for
    streaming watermarks) lossless.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their outputs below it, so it must be
    storage every executor can reach.  It is never invented here: a cluster
    names it, and tests set it themselves.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for it")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
