"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "kiln", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here expects.

    The session time zone is pinned to UTC because event times are epoch
    seconds and calendar features are defined in UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that any executor
    can read them after a failure. It must be set by whoever starts the
    session; a machine-local folder would not survive the loss of a node.
    """
    jsc = spark.sparkContext._jsc.sc()
    opt = jsc.getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for a job's written tables.

    ``kiln.output.dir`` overrides the root; otherwise ``<checkpoint dir>/kiln``.
    """
    root = spark.conf.get("kiln.output.dir", None) or shared_dir(spark).rstrip("/") + "/kiln"
    return "/".join([root.rstrip("/"), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder, for one run's scratch output."""
    return output_path(spark, *parts, uuid.uuid4().hex[:12])
