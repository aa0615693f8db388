"""Spark session settings the reports are tuned for, and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins (broadcast only when the runtime size is below the threshold), merges
# small shuffle partitions and splits skewed ones; timestamps stay wall-clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints (lineage cuts in the shared folder) are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "bazaarlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; locally pass
    e.g. ``"local[8]"`` and a small ``shuffle_partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``.

    Jobs that need scratch space or a lineage cut use this folder, never a
    machine-local temporary directory.  A local session, where driver and
    executors are one machine, may leave it unset and gets a folder under its
    warehouse; on a cluster that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = work_folder(base, spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_folder(checkpoint_dir: str | None, master: str, warehouse: str) -> str:
    """``checkpoint_dir`` if set; else a folder beside the warehouse, for local masters only."""
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[[^]]*\])?", master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{warehouse.rstrip('/')}/_work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder and read them back.

    Spark then plans joins with them on their real size.  For a computed table it would
    first shuffle the other side of the join, and only then learn that this one is small.
    """
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def path_exists(spark: SparkSession, path_text: str, folder: bool = False) -> bool:
    """Whether a path exists (as a folder, if asked)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path_text)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and (not folder or files.getFileStatus(path).isDirectory())
