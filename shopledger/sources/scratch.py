"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.folders import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    return _create_managed_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table provides
    size statistics for join planning and supports column pruning.
    """
    return ScratchSpace().keep(rows)


class ScratchSpace:
    """Manages scratch tables that are deleted at the end of a ``with`` block or loop iteration.

    ``compression`` sets their Parquet codec and defaults to the session's setting.
    """

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(len(self._folders))

    def keep(
        self, rows: DataFrame, read_session: SparkSession | None = None
    ) -> DataFrame:
        """Materialize ``rows`` for the lifetime of this scratch space.

        The table is read back in ``read_session``, if given.
        """
        folder = _create_managed_folder(rows.sparkSession)
        self._folders.append(folder)
        path = f"{folder.path}/rows"
        rows.write.parquet(path, compression=self._compression)
        return (
            (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
        )

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete all earlier tables in this scratch space."""
        materialized_df = self.keep(rows)
        self._release(len(self._folders) - 1)
        return materialized_df

    def _release(self, count: int) -> None:
        for folder in self._folders[:count]:
            folder.remove()
        del self._folders[:count]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is kept to recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), "shopledger")
    folder.remove_when_application_ends()
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )
