"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock for timestamps, adaptive
# execution to coalesce small shuffles and split skewed join partitions, and
# no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "unitecon",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's settings. Master and shuffle partitions are the cluster's unless given."""
    builder = SparkSession.builder.appName(app_name)
    conf = dict(BASE_CONF)
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and persisted tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh private folder, which is then recorded in the
    context's checkpoint directory so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running persistent jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="unitecon-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def is_plain_table(df: DataFrame) -> bool:
    """Whether ``df`` reads files as they are, so that each of its rows has a place of its own in a file."""
    if not df._jdf.queryExecution().analyzed().children().isEmpty():
        return False
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def _file_system(spark: SparkSession, path: str) -> tuple:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, an existing folder that this run made, when the application ends."""
    system, folder = _file_system(spark, path)
    system.deleteOnExit(folder)


def remove_now(spark: SparkSession, path: str) -> None:
    """Remove ``path``, a folder that this run made and no longer reads."""
    system, folder = _file_system(spark, path)
    system.delete(folder, True)
