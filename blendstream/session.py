"""Session helpers: a UTC session builder and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics and adaptive execution
# (runtime broadcast of small join sides, skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "blendstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one, else from
    the context's checkpoint directory.  Only a session on a single machine may
    do without either; it then uses the SQL warehouse folder.
    Never a machine-local temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        ctx_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) use the configured folders only.
        ctx_dir = None
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_blendstream"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_dir` owned by one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
