"""Tables written between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.session import fresh_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps read the files, so a lost executor costs only its own tasks, a
    step that two branches need runs once, and both see the same rows.
    """
    spark = df.sparkSession
    path = fresh_run_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, prefix: str = "in") -> DataFrame:
    """``df`` with its columns named by position, so that no added column can clash."""
    return df.toDF(*[f"{prefix}{i}" for i in range(len(df.columns))])
