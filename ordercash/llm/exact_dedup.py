"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition is a run of digests. In each round, ``fan_in`` neighbouring
runs are merged: their rows are exchanged by (merged run, digest), sorted, and
only the smallest identifier and the count of each digest go up to the next
level. A text that a third of all documents share is therefore reduced inside
its partition first and again at each level, and never meets in one task. The
last round leaves one run that is spread over tasks by digest.

Texts are compared without white space, by their SHA-256. A NULL text counts as
empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.llm.store import SPACE, join_few, numbered, one_row_each
from ordercash.sources.working import materialise

FAN_IN = 32


def digest(text: Column) -> Column:
    """SHA-256 of ``text`` without its white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, ""), 256))


def rank(id_col: Column, text: Column, *rest: Column) -> Column:
    """Sorts the row that stays first: most characters, then smallest id (NULL last), then a hash of the row."""
    n_chars = F.coalesce(F.length(text), F.lit(0))
    return F.struct((-n_chars).alias("n"), id_col.isNull().alias("no_id"), id_col.alias("id"), F.xxhash64(text, *rest).alias("row"))


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge rows of ``run``, ``digest`` and ``rank`` into one run, with the smallest rank as ``best`` and ``group_size``."""
    last = runs.agg(F.max("run")).first()[0] or 0
    level = runs.select("run", "digest", F.col("rank").alias("best"), F.lit(1).cast("long").alias("group_size"))
    while True:
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest")
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
        last //= fan_in
        if not last:
            return level.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with the one that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Empty and
    NULL texts form one group. Of rows equal in id and text, all are marked alike;
    ``drop_copies`` leaves only one of them. An empty table gives an empty result.
    """
    key, text = F.col(id_col), F.col(text_col)
    rows = docs.select(
        key.alias("doc_id"), digest(text).alias("digest"), rank(key, text).alias("rank"), F.spark_partition_id().alias("run")
    )
    rows = materialise(rows, "digests")
    copied = merge_runs(rows).filter("group_size > 1")
    alone = F.col("group_size").isNull()
    return rows.join(copied, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("best") == F.col("rank"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row left of each text, all columns as they were.

    The row that stays is that of ``exact_groups``; of rows equal in every column, one stays.
    """
    rows, (key, text) = numbered(docs, id_col, text_col)
    names = rows.columns
    rows = rows.withColumns({"digest": digest(text), "rank": rank(key, text, *map(F.col, names))})
    runs = materialise(rows.select("digest", "rank", F.spark_partition_id().alias("run")), "digests")
    copied = materialise(merge_runs(runs).filter("group_size > 1").select("digest", "best"), "copied")
    first = F.col("best").isNull() | (F.col("best") == F.col("rank"))
    kept = join_few(rows, F.col("digest"), copied.withColumnRenamed("digest", "_digest"), "left").filter(first)
    twins = runs.join(copied, "digest").filter("best = rank").groupBy("digest").count().filter("count > 1").select("digest")
    return one_row_each(kept, F.col("digest"), twins).select(*names).toDF(*docs.columns)
