"""Session helpers: a local session for tests and tools, and the shared work folder.

On a cluster the session is built by the platform; the library only reads
``spark.checkpoint.dir`` from it.  A private folder is created only when the
setting is absent, which is the case in local runs and tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.host": "127.0.0.1",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  driver_memory: str = "8g", app_name: str = "clicklog") -> SparkSession:
    """A local[cores] session with the settings the library expects (UTC, AQE on)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in _LOCAL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklog-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new path below the shared work folder, another one at each call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "work", *parts, uuid.uuid4().hex])


def state_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a stream over ``data_dir`` keeps its progress: the same path at each call in a session."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "state", hashlib.sha256(data_dir.encode()).hexdigest()[:16], name])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return a frame reading it.

    Used where a plan would otherwise be recomputed (range-partition sampling is not
    repeatable) or grow too large for the analyzer.  Survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table below the work folder and read back.

    Takes the place of :func:`cut_lineage` for wide or long frames: by column and compressed they take
    a fraction of the disk, and later jobs read only the columns they need.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
