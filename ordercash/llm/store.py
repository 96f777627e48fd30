"""Table reads, checked broadcasts and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words everywhere in this package.
SPACE = r"[\x20\x09-\x0D]+"

#: Most rows a side may have to be broadcast, some 20 MB; beyond it the join is shuffled.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows (of a few numbers each), else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def join_few(rows: DataFrame, key: Column, few: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with ``few`` by ``key`` and the first column of ``few``, which only a small part of ``rows`` matches.

    ``how`` is ``inner``, ``left`` or ``left_anti``; NULL equals NULL, and no column name may be in both tables.
    Where ``few`` is too large to be broadcast, a bit for each hash of its keys is, some 16 bits a key. So only
    rows that may have a match are exchanged, and wide rows such as whole texts stay where they are.
    """
    match = key.eqNullSafe(F.col(few.columns[0]))
    if few.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(few), match, how)

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits))

    bits = 16 * few.count()
    held = few.select(place(F.col(few.columns[0])).alias("place")).select(
        F.expr("place div 64").alias("_word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit")
    )
    held = F.broadcast(held.groupBy("_word").agg(F.bit_or("bit").alias("_bits")))
    marked = rows.join(held, F.floor(place(key) / 64) == F.col("_word"), "left")
    possible = F.coalesce(F.getbit("_bits", place(key) % 64) == 1, F.lit(False))
    joined = marked.filter(possible).select(*rows.columns).join(few, match, how)
    if how == "inner":
        return joined
    return joined.unionByName(marked.filter(~possible).select(*rows.columns), allowMissingColumns=True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def numbered(df: DataFrame, *columns: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns called c0, c1, ... so that no name can clash, and those that were ``columns``.

    ``toDF(*df.columns)`` gives the old names back.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), [F.col(names[df.columns.index(c)]) for c in columns]


def one_row_each(rows: DataFrame, key: Column, repeated: DataFrame) -> DataFrame:
    """``rows`` with a single row left for each key in ``repeated``, a table of one column, often empty."""
    if repeated.isEmpty():
        return rows
    twin = F.col("_twin")
    repeated = repeated.toDF("_twin")
    single = rows.join(repeated, key.eqNullSafe(twin), "left_semi").withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")
    return rows.join(repeated, key.eqNullSafe(twin), "left_anti").unionByName(single)
