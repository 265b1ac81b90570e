"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import fresh_dir

# Makes Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders written since the innermost running ``stored_alone`` began.
written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work
    before it.
    """
    path = fresh_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(CLEAN_UP, before)
    if written.get() is not None:
        written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns and delete the tables it stored on the way there.

    Nothing else may read those tables later. If ``build`` fails, they stay.
    """
    passing: list[str] = []
    outer = written.set(passing)
    try:
        df = build()
        on_the_way = list(passing)
        result = stored(df, name)
    finally:
        written.reset(outer)
    for path in on_the_way:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if written.get() is not None:
        written.get().append(passing[-1])
    return result
