"""Where jobs keep the files they write: models, stored tables, count files.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``;
every executor and the driver can reach it, so checkpoints and job outputs
survive the loss of any single machine.  Jobs never fall back to a local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/runestat``; raises when the setting is missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/") + "/runestat"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` when the context has no folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
        if not root:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(root)


def checkpointed(df):
    """``df`` written to the checkpoint folder and read back, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, to keep outputs of datasets apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """A folder path under the work root that is the same for every run on ``data_dir``."""
    return f"{work_root(spark)}/{purpose}/{dataset_key(data_dir)}"
