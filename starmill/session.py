"""Session helpers: building a session for scripts and tests, and finding the
shared folder used for reliable checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "starmill", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, ``master`` stays ``None`` so the launcher decides.
    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time; skew-join splitting guards against hot keys.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as configured on the session.

    Reads ``spark.checkpoint.dir``. Only a local session without that
    setting gets a private temporary folder; a cluster session must name a
    shared folder, since a machine-local path does not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on the cluster file system) before running jobs")
        configured = tempfile.mkdtemp(prefix="starmill-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root.

    Each run gets its own folder, so a job never replaces data it did not
    write in the same run.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starmill-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, job: str) -> str:
    """A new database for the tables of one run of ``job``, its files in the run's
    own folder."""
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_folder(spark, job)}'")
    return name
