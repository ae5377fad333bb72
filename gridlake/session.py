"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job of the package relies on.

    All timestamps in the feeds are UTC; dates are derived in UTC, and the run-time
    labels are formatted from UTC instants, so the session time zone is pinned.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A landed JSON object that repeats a key keeps the last value, as JSON readers do.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def build_session(app_name: str = "gridlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off, for batch jobs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_settings(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a large cluster run of the refresh and reports.

    Shuffle partitions start at three per core (at least as many as 256 MB slices of
    the input when its size is given) and adaptive execution coalesces them to about
    256 MB each, splits skewed join partitions and turns joins against small sides
    into broadcasts only after measuring them. Scan splits are 256 MB.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (256 << 20))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts all live under it, so an
    executor lost mid-job never takes state with it. On a cluster the setting is
    read, never invented: a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        # A local session runs every task in this process, so a folder of this
        # machine is shared by all of them; a cluster must name its shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
        return sc.getCheckpointDir().rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/gridlake/{job}/{uuid.uuid4().hex}"
