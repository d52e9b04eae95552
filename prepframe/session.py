"""Session helpers: building a session and choosing where jobs write.

Jobs that write tables or keep streaming progress need a folder every executor
can reach. The cluster names it in ``spark.checkpoint.dir``; a job may also be
pointed elsewhere with ``spark.prepframe.outputDir``. Only when neither is set
and Spark runs in local mode does the library make its own folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.prepframe.outputDir"


def build_session(app_name: str = "prepframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    ``driver_memory`` only takes effect when this call starts the JVM, as in
    local mode; on a cluster the launcher sets memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return os.path.dirname(ctx_dir.rstrip("/"))
    return None


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/prepframe"
    master = spark.sparkContext.master
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="prepframe-")
        spark.sparkContext.setCheckpointDir(local + "/checkpoints")
        spark.conf.set(OUTPUT_DIR_CONF, local)
        return local
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir or " + OUTPUT_DIR_CONF)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; existing output is never replaced."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory the cluster set."""
    if spark.sparkContext.getCheckpointDir():
        return
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        spark.sparkContext.setCheckpointDir(ckpt)
    else:
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/checkpoints")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared output folder and read it back.

    Later steps then start from files instead of recomputing the lineage, and a
    lost executor costs a re-read rather than a recomputation. One job writes the
    table (a reliable ``checkpoint`` of an unpersisted plan computes it twice).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"_stages/{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
