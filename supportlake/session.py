"""Session settings and the shared work folder.

Every job runs with the session time zone set to UTC: raw times are ISO text
with an explicit offset and the typed tables store UTC wall-clock values as
``timestamp_ntz``.

Jobs that persist state (upserted tables, landed files, stream checkpoints)
write under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Scratch roots taken for local sessions without a checkpoint folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Make the session evaluate times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a single-machine (``local``) master, a fresh
    scratch folder is taken and remembered for the application, so later jobs
    of the same session share it (the setting itself cannot change once the
    session runs). On a cluster a missing setting raises: a
    machine-local fallback would break there, where executors must see the
    same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        root = getter() if getter else None
    if not root:
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="supportlake-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/supportlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured folder for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is None or not getter():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
