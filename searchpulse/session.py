"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, staging data and stream checkpoints below this
    folder, so every executor can reach them and a lost executor loses
    nothing. Only a local-mode session with no setting gets a folder of its
    own; on a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="searchpulse-"))
    value = spark.sparkContext.getCheckpointDir().rstrip("/")
    log.warning("%s unset in local mode; using %s", CHECKPOINT_CONF, value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's tables under the shared folder.

    ``run`` names the run; a job that must be restartable passes a stable run
    name so a rerun finds its earlier output. Without one, a fresh name is used.
    """
    run = run or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/searchpulse/{job}/{run}"


def local_session(cores: int = 8, app: str = "searchpulse") -> SparkSession:
    """A local session with the settings the library is tuned for (UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
