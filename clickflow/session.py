"""Session defaults and the shared working folder for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every clickflow job assumes: UTC wall clock, adaptive execution and
# skew handling for shuffles, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (copy detection, running totals) lives in RocksDB, which
    # keeps large state off the JVM heap and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keeping an exact state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with clickflow's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All log times are UTC; make the session display and cast them as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Make the session list folders and files with a few tasks per core.

    Spark's default is a task for each, up to 10,000: starting them takes far
    longer than the listing. A lower setting of the user's stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(key, min(int(spark.conf.get(key)), 4 * spark.sparkContext.defaultParallelism))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, counter stores and written tables.

    On a cluster this must be the shared folder named by
    ``spark.checkpoint.dir``. Only a local session may fall back to a fresh
    folder of its own when the setting is missing; that folder is then
    recorded in the session so later jobs reuse it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write state need a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-work-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Functions that run inside Python workers (the fold-by-key update) are
    pickled by reference to their module, so workers must be able to import
    ``clickflow``. Where it is not installed on the workers, the package is
    zipped and added with ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped_to:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="clickflow-ship-"), "clickflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _shipped_to.add(app)
