"""Session helpers: table loading and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and intermediate tables live below it,
    so that they survive the loss of an executor.  The setting is read from
    the session.  When it is unset, a local-mode session gets a folder of its
    own; on a cluster the caller must configure it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root and sc.master.startswith("local"):
        # A single-machine session may keep its checkpoints in a folder of its own.
        root = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="strata-checkpoints-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "strata", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used where one result feeds several later plans (models, splits), so that
    a lost executor recomputes from the checkpoint instead of from the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
