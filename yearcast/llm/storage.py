"""Tables that a job writes to the shared folder and reads again, to cut lineage and recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearcast.plans.workspace import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared one and read from there."""
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
