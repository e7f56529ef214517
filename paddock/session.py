"""Session helpers: building a session for the command line and finding the
shared scratch folder that jobs write their tables and lineage cuts to."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "paddock", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "128m") -> SparkSession:
    """Session with adaptive execution on and UTC as the session time zone.

    Scans split files into pieces of about partition_bytes, and adaptive
    execution coalesces shuffle output towards the same size and splits
    skewed join partitions, so tasks stay within executor memory whatever
    the scale. Checkpoint files the session made are removed once nothing
    refers to them. shuffle_partitions is the starting number of shuffle
    partitions; set it to a few times the cluster's cores for large runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
               .config("spark.sql.files.maxPartitionBytes", partition_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster this setting must point at shared storage. Without it, the
    session's checkpoint folder is used if one was set; only a local session
    with neither gets a private folder, which also becomes its checkpoint
    folder so that checkpoint() works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="paddock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that only finished steps needed.

    Spark deletes them once its driver has collected the garbage that refers to
    them, by default every half hour, and holds those of the latest query until
    another one has run, so a small one runs first. A job of several large steps calls this before each, so
    that its disks don't hold the files of all of them.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
