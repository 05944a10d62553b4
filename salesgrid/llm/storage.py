"""Intermediate tables.

A multi-step job writes what later steps read more than once to the shared
work folder.  That cuts the lineage at a point any executor can read again, so
the loss of an executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgrid.session import work_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
