"""Intermediate tables that jobs write on their way to a result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordercash.session import shared_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    The table cuts the lineage: executors lost later never cause its inputs to be
    read again, and readers of several branches share one computation.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/ordercash/working/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
