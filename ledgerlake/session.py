"""Spark session construction and the shared work folder.

Jobs that write intermediate tables (loads, normalization, streaming state)
put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on storage every executor can reach, so on a cluster it
is never replaced by a machine-local temporary folder.  Only a local-mode
session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library runs with: adaptive execution to
# coalesce small shuffle partitions, split skewed join partitions and turn
# joins into broadcasts when runtime statistics prove one side small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerlake",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition
    holds roughly 128-256 MB at the target data size; adaptive execution
    coalesces it down when a stage turns out smaller.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    Read from the session (``spark.checkpoint.dir``).  A local-mode session
    without the setting gets its own temporary folder; any other session
    without it is an error, because executors on different machines could
    not see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage"
    )


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
