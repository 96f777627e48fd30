"""What an amendment changes in an order: its present lines against the lines drafted for its next version.

Lines have no identity across versions, so they are paired within an order and product such that
the totals change least. Equal totals are paired first, which never makes the rest dearer: two
pairs that each hold one of the equal lines cost at least as much as these lines together and
the other two. What is left of an order and product, often nothing, is paired in order of total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ordercash.codes import CODES, Codes
from ordercash.sources.tables import Tables

GROUP = ("doc_id", "product_id")


def cheapest_places(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """For each of ``few``, its partner's place in ``many``, so that the differences add up to the least; both are sorted.

    Partners never cross, so the i-th of ``few`` has one of the places i to i + the surplus of ``many``.
    """
    width = len(many) - len(few) + 1
    costs = np.empty((len(few), width), np.int64)
    best = np.zeros(width, np.int64)
    for i, value in enumerate(few):
        costs[i] = best + np.abs(many[i : i + width] - value)
        best = np.minimum.accumulate(costs[i])
    places, last = np.empty(len(few), np.int64), width
    for i in reversed(range(len(few))):
        last = int(np.argmin(costs[i, :last])) + 1
        places[i] = i + last - 1
    return places


@F.pandas_udf(ArrayType(IntegerType()))
def partners(before: pd.Series, after: pd.Series) -> pd.Series:
    """For each total before, in order, the place from 0 of its partner among the totals after, or -1."""

    def places(old: np.ndarray, new: np.ndarray) -> np.ndarray:
        if len(old) <= len(new):
            return cheapest_places(old, new)
        found = np.full(len(old), -1)
        found[cheapest_places(new, old)] = np.arange(len(new))
        return found

    return pd.Series([places(np.asarray(a, np.int64), np.asarray(b, np.int64)).astype(np.int32) for a, b in zip(before, after, strict=True)])


def pair_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which line before is paired with which line after, NULL where a line has no partner.

    Both have ``doc_id``, ``product_id``, ``line_id`` and ``total``; NULL is a product of its own, and a NULL
    total counts as 0. Returns the first two with ``line_before``, ``line_after``, ``total_before`` and
    ``total_after``.
    """
    columns = [*GROUP, "line_id", F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total")]
    sides = before.select(*columns, F.lit(True).alias("old")).unionByName(after.select(*columns, F.lit(False).alias("old")))
    equal = Window.partitionBy(*GROUP, "total", "old").orderBy("line_id")
    old, new = F.when(F.col("old"), F.col("line_id")), F.when(~F.col("old"), F.col("line_id"))
    met = (
        sides.withColumn("copy", F.row_number().over(equal))
        .groupBy(*GROUP, "total", "copy")
        .agg(F.max(old).alias("line_before"), F.max(new).alias("line_after"))
    )
    lines = ["line_before", "line_after", "total_before", "total_after"]
    both = F.col("line_before").isNotNull() & F.col("line_after").isNotNull()
    kept = met.filter(both).select(*GROUP, *lines[:2], F.col("total").alias("total_before"), F.col("total").alias("total_after"))

    def left_over(line: str):
        rest = F.when(F.col(line).isNotNull(), F.struct("total", F.col(line).alias("line")))
        return F.sort_array(F.collect_list(rest)).alias(line)

    rest = met.filter(~both).groupBy(*GROUP).agg(left_over("line_before"), left_over("line_after"))

    def cents(line: str):
        return F.transform(line, lambda x: (x["total"] * 100).cast("long"))

    placed = rest.withColumn("partners", partners(cents("line_before"), cents("line_after")))
    changed = F.transform("line_before", lambda x, i: F.struct(x.alias("a"), F.get("line_after", F.nullif(F.get("partners", i), F.lit(-1))).alias("b")))
    none = F.lit(None).cast(rest.schema["line_before"].dataType.elementType)
    taken = F.col("partners")
    added = F.transform(
        F.filter("line_after", lambda x, i: ~F.array_contains(taken, i)), lambda x: F.struct(none.alias("a"), x.alias("b"))
    )
    pairs = placed.select(*GROUP, F.explode(F.concat(changed, added)).alias("pair"))
    return kept.unionByName(
        pairs.select(
            *GROUP,
            F.col("pair.a.line").alias("line_before"),
            F.col("pair.b.line").alias("line_after"),
            F.col("pair.a.total").alias("total_before"),
            F.col("pair.b.total").alias("total_after"),
        )
    )


def amendment_pairs(t: Tables, codes: Codes = CODES) -> DataFrame:
    """``pair_lines`` for every order that has drafted lines, whatever its status."""
    orders = t.trade_doc.filter(F.col("doc_type") == codes.order_type).select("doc_id")
    drafts = t.draft_line.join(orders, "doc_id", "left_semi").withColumnRenamed("draft_line_id", "line_id")
    return pair_lines(t.trade_line.join(drafts, "doc_id", "left_semi"), drafts)


def changes_of_pairs(pairs: DataFrame) -> DataFrame:
    """Per order and product, the numbers of lines kept, changed, added and removed, and what that does to the totals."""
    before, after = F.col("total_before"), F.col("total_after")
    old, new = F.col("line_before").isNotNull(), F.col("line_after").isNotNull()

    def money(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")

    return pairs.groupBy(*GROUP).agg(
        F.count_if(old & new & (before == after)).alias("kept"),
        F.count_if(old & new & (before != after)).alias("changed"),
        F.count_if(~old).alias("added"),
        F.count_if(~new).alias("removed"),
        money(F.abs(before - after)).alias("difference"),
        money(before).alias("total_before"),
        money(after).alias("total_after"),
    )
