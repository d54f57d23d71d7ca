"""Session-level helpers: where jobs keep intermediate and output folders.

Jobs never invent machine-local folders. Scratch space lives under the shared folder the
cluster names in ``spark.checkpoint.dir``, or else under the checkpoint folder the caller set
on the Spark context. Only a local session without either gets a private folder.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared scratch folder; the context is ready for ``checkpoint()`` afterwards."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return (named or current.get()).rstrip("/")
    if not named:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="rosterflow-")
    context.setCheckpointDir(named)
    return named.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as a table in the shared folder and read back.

    This cuts the lineage as a checkpoint does, survives lost executors, and gives Spark the
    table's real size, so it can choose to broadcast it on its own.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark does so once the driver's JVM has collected the plans that wrote them, which can take
    half an hour; a job whose steps each move much of the data would hold all of it till then.
    """
    # The first collection frees the plans; what only they referred to goes with the second.
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
