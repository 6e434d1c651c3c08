"""Cuts in long plans and shared folders for the operators' own files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagepulse.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back from it."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new Parquet table and read back: more compact than a checkpoint, for large tables."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
