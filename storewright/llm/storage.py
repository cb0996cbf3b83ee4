"""Intermediate tables and column helpers the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewright.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later reads survive lost executors and repeat no work, and Spark knows the
    true size of the table, so it broadcasts it in joins only if it is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores appended until no column of ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
