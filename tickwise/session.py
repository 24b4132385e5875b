"""Session settings and the shared working folder.

Jobs that write layers, models or reports, or that cut lineage with
``checkpoint()``, use the folder named by ``spark.checkpoint.dir``.  On a
cluster that is a shared file system every executor can reach.  Only a
local-mode session without the setting (tests, a laptop) gets a fresh
private temporary folder.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "tickwise") -> SparkSession:
    """A local session tuned for small test data (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a new temporary folder; a cluster session must name one.  The
    session's checkpoint folder is set to it if it is not set yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's written output, under the shared folder."""
    root = spark.conf.get("tickwise.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/tickwise-output"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from Parquet files in a new folder, which tell Spark its size."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Change a setting of the session for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def send_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value when Spark ships them.

    Pandas UDFs and ``mapInPandas`` functions that call helpers of this
    package would otherwise be pickled as references the Python workers must
    import; by value, the workers need only NumPy and pandas, whether or not
    the package is installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
