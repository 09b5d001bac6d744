"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` worked out now and read from the shared folder, so a lost executor costs no more than its tasks."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()
