"""Spark session settings used by the jobs, checkpoint and result folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Setting that names where published tables (scenario parameters, forecast
# runs, the model store) are written.  When it is unset they go under the
# checkpoint folder.
RESULTS_DIR_CONF = "spark.fundcast.results.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "fundcast",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    In local mode the driver JVM also runs the tasks, so its heap and the
    number of shuffle partitions are set here; on a cluster both come from the
    submission.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Jobs that cut lineage (the month loops of the projections) write there.
    On a cluster the folder must be set in ``spark.checkpoint.dir``; it is
    never invented, so a cluster run cannot fall back to a machine-local
    folder.  A local-mode session with no folder set gets a fresh private
    folder, which is what a single-machine run needs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared, reliable folder "
                "(for example on the cluster file system) before running this job"
            )
        path = tempfile.mkdtemp(prefix="fundcast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Use ``path`` only when the session names no checkpoint folder."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def results_dir(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.fundcast.results.dir`` if set,
    else ``results`` under the checkpoint folder."""
    path = spark.conf.get(RESULTS_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/results"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its plan.

    A reliable checkpoint survives the loss of executors, unlike a local
    one, so a long month loop does not recompute from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
