"""Intermediate tables that the jobs of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagwave import session


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor does not repeat the work behind them.
    """
    return saved_at(df, session.run_dir(df.sparkSession, name))


def saved_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
