"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockweather.session import checkpoint_dir, work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage: later stages and retries read the files, which every
    executor reaches, instead of computing the rows again.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint a narrow table; Spark removes its files once nothing refers to them."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
