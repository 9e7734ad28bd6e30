"""Spark session settings the library relies on.

All times are UTC, so the session time zone is pinned.  Adaptive query
execution stays on so that shuffle partition counts and skewed joins are
re-planned at run time on large inputs.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def get_session(
    app: str = "barlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of the session for intermediate tables and stream state.

    It is the one the cluster names in ``spark.checkpoint.dir``.  Only a
    session that runs in a single local process may go without that setting;
    it gets a folder of its own.  Elsewhere a missing setting is an error,
    because a machine-local folder would lose rows on other executors.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not context.master.startswith("local") or "cluster" in context.master:
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="barlake-shared-")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


#: The folder of every table that ``stored`` wrote in this process and that is still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, and a table that feeds several branches is computed once.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def free(*tables: DataFrame) -> None:
    """Delete the folders that ``stored`` wrote for these tables in this run.

    Only for tables that nothing reads any more, such as those of an earlier
    step of a loop whose next step is stored.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the file system that Spark itself would use for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
