"""Where jobs keep intermediate data that all executors must see."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one only where it is unset.

    A session without the setting is a local one, so its own temporary folder
    is visible to every task.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        context = spark.sparkContext
        folder = context.getCheckpointDir()
        if not folder:
            folder = f"file://{tempfile.mkdtemp(prefix='marketframe-')}"
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the shared folder; nothing exists there yet."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def settle(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared folder.

    Lost executors then cost a reread, not the whole lineage.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def settle_compressed(frame: DataFrame) -> DataFrame:
    """Like :func:`settle`, as a compressed table: for results with very many rows.

    The table stays in the shared folder until that is cleaned up.
    """
    place = new_folder(frame.sparkSession, "settled")
    frame.write.parquet(place)
    return frame.sparkSession.read.parquet(place)
