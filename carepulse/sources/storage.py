"""Where jobs keep the tables, checkpoints and logs they write.

Jobs that store results need a folder every executor can reach. The session's
``spark.checkpoint.dir`` names that shared folder on a cluster, and it is the
only place used here. Only a local-mode session without that setting gets a
fresh folder of its own (tests and laptops), and the setting is then filled in
so that ``DataFrame.checkpoint`` uses the same place.

Each run works in a new sub-folder, so nothing ever has to be cleared.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session, set up for local runs if missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        _ensure_checkpoint_dir(spark, root)
        return root
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep their tables and checkpoints there."
        )
    root = tempfile.mkdtemp(prefix="carepulse-")
    spark.conf.set(CHECKPOINT_CONF, root)
    _ensure_checkpoint_dir(spark, root)
    return root


def _ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        return
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run of job ``label`` under the shared root."""
    return os.path.join(shared_root(spark), "carepulse", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier step again. What is
    read back has no partitioning, so a join over it shuffles both sides and adaptive
    execution can split a key with very many rows.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
