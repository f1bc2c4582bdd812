"""Session helpers: shared checkpoint folder and per-run scratch locations.

Lineage is cut with reliable ``DataFrame.checkpoint`` into the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from starmart.errors import MissingInputError


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
        return sc.getCheckpointDir()
    raise MissingInputError(
        "spark.checkpoint.dir is not set; a cluster run needs a shared checkpoint folder"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starmart-run-{uuid.uuid4().hex}/{name}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
