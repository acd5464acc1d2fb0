"""Helpers that read storage settings from the active Spark session."""

from __future__ import annotations

import uuid
from contextvars import ContextVar, Token

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_handed_out: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints live there, so that a lost
    executor never takes the only copy of a stage with it. The setting is
    required: a machine-local fallback would break on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    folder = f"{checkpoint_root(spark)}/tabulae/{name}-{uuid.uuid4().hex[:12]}"
    if (record := _handed_out.get()) is not None:
        record.append(folder)
    return folder


class RunFolders:
    """The folders that ``run_folder`` hands out inside a ``with`` block; no others are ever deleted.

    A job of several steps uses it to drop what a step stored once the next one has stored its own result.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []
        self._token: Token | None = None

    def __enter__(self) -> RunFolders:
        self._token = _handed_out.set(self._folders)
        return self

    def __exit__(self, *error: object) -> None:
        _handed_out.reset(self._token)

    def keep_newest(self) -> None:
        """Delete all of them but the newest. Frames that read the others can't be used any more."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self._folders[:-1]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        del self._folders[:-1]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the session setting, once."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
