"""Join helper for keys that are often NULL.

In a shuffled left join every row with a NULL key hashes to the same
partition, although none of them can match. When a fifth of a fact table has
no link, that partition holds a fifth of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partitions' worth of salts over which rows with a NULL key are spread.
SALTS = 4096


def left_join_on_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, 'left')`` with the rows whose key is NULL spread over all partitions.

    The join has a second key, a salt: 0 wherever there is a key, and a hash of the row where there is none.
    """
    missing = F.col(key).isNull()
    salted = left.withColumn("_salt", F.when(missing, F.pmod(F.xxhash64(*left.columns), F.lit(SALTS)) + 1).otherwise(0))
    # The same expression on the right keeps the salt from being folded into a constant.
    return salted.join(right.withColumn("_salt", F.when(missing, -1).otherwise(0).cast("long")), [key, "_salt"], "left").drop("_salt")


def broadcast_within(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, of a few numbers a row, marked for broadcast if it has at most ``rows`` rows; else the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
