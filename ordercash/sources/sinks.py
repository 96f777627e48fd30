"""Writing ordered report files.

A rerun with the same parameters replaces what the earlier run wrote instead of
adding to it. Only the folder that a job itself names is ever replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_ordered(df: DataFrame, folder: str, keys: tuple[Column, ...]) -> None:
    """Write ``df`` as Parquet files ordered by ``keys``, replacing the folder's content.

    The global sort range-partitions the rows, so file ``part-00000`` holds the
    first keys, ``part-00001`` the next, and each file is sorted within.
    """
    df.orderBy(*keys).write.mode("overwrite").parquet(folder)


def read_ordered(spark: SparkSession, folder: str, schema: StructType, keys: tuple[Column, ...]) -> DataFrame:
    """Read files written by ``write_ordered`` back with their schema and order."""
    return spark.read.schema(schema).parquet(folder).orderBy(*keys)
