"""Where jobs keep intermediate and stored tables.

On a cluster, every executor must see the same folder, so the jobs use the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new folder is made and registered as the checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder
    would not be visible to the executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        folder = configured.rstrip("/")
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; name a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(_CHECKPOINT_KEY, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerflow-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where a job reads and then overwrites the same stored table, where a
    result feeds several writes, and where a long plan would otherwise be
    recomputed after a lost executor. Unlike ``checkpoint()`` on an uncached
    frame, this computes the plan once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
