"""Intermediate tables of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starworks.session import scratch_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later passes then read a plain table, which survives lost executors and is never
    computed twice.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
