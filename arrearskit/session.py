"""Spark session settings and the shared work folder.

Jobs that materialise intermediate tables or write outputs place them under
the folder the cluster names in ``spark.checkpoint.dir``.  When that setting is
absent and Spark runs in local mode (tests, a laptop), a private temporary
folder is created and registered as the checkpoint folder; on a cluster the
setting is required, because a machine-local folder is not visible to
executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution with
# skew-join splitting (one borrower can own a large share of the outreach log)
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "arrearskit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context).  Only in local mode, and only when nothing is set, a temporary
    folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that all executors can reach")
    folder = tempfile.mkdtemp(prefix="arrearskit-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder for one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that a job on the tables of ``data_dir`` writes to each time it runs.

    Reports and tables are overwritten there, and streams find their progress.
    """
    return f"{work_dir(spark)}/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def stream_dir(spark: SparkSession, root: str, *sources: str) -> str:
    """The folder under ``root`` where streams from the tables ``sources`` keep their rows and progress.

    A stream knows a file by its path and never reads it twice.  When a file taken
    in earlier has been replaced or is gone, the table is another one, and the
    streams start over in a new folder.
    """
    files = spark.read.format("binaryFile").load(list(sources)).select("path", "length", "modificationTime")
    turn = 0
    while path_exists(spark, f"{root}/inputs-{turn + 1}"):
        turn += 1
    seen = f"{root}/inputs-{turn}"
    if path_exists(spark, seen) and not spark.read.parquet(seen).join(files, files.columns, "left_anti").isEmpty():
        turn += 1
    files.write.mode("overwrite").parquet(f"{root}/inputs-{turn}")
    return f"{root}/rows-{turn}"


def reuse(df: DataFrame) -> DataFrame:
    """Run ``df`` once for the several passes of one job.

    The rows are written to a table of this call's own and read from there.
    Nothing stays cached in the session, so a job that runs after new loads have
    arrived reads them.
    """
    return materialize(df, "reused")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the work folder.

    Used before an input is scanned several times (for example by the exact
    median passes): the upstream work runs once, later passes read only the
    columns they need, and a lost executor re-reads the table instead of
    recomputing the whole lineage.  (``Dataset.checkpoint`` would compute an
    uncached input twice and store rows without column pruning.)
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"_materialized/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


