"""One in-scope stage feeding the coverage counts, the allocations and the uninvoiced branch.

The instalments of the year on live orders are computed once and cut from
their lineage with a reliable checkpoint in the cluster's shared checkpoint
folder; every branch then reads that stored result instead of re-joining the
instalment table, and a lost executor does not force the joins to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.ledger import ledger_detail, scoped_instalments
from ordercash.session import shared_dir
from ordercash.sources.tables import Tables

AMOUNTS = ("scheduled", "invoiced", "paid")


def staged_scope(t: Tables, year: int, codes: Codes = CODES) -> DataFrame:
    """The year's in-scope stage, checkpointed to the shared folder."""
    shared_dir(t.spark)
    return scoped_instalments(t, [year], codes).checkpoint(eager=True)


def stage_summary(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Rows and amounts of each branch, all computed from one staged scope.

    Columns: branch, invoice_lines, rows, scheduled, invoiced, paid.
    """
    scoped = staged_scope(t, year, codes)
    detail = ledger_detail(t, [year], codes, scoped=scoped, structure_id=structure_id)
    kind = F.when(F.col("n") == 1, "single").when(F.col("n") > 1, "multi").otherwise("none")
    # A line's rows carry its instalment count n each; summed over its m, they count the instalments.
    per_line = detail.groupBy(kind.alias("kind"), "invoice_line_id").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("rows"), *(F.sum(a).alias(a) for a in AMOUNTS)
    )
    kinds = per_line.groupBy("kind").agg(
        F.count("invoice_line_id").alias("invoice_lines"), F.sum("n").alias("n"), F.sum("rows").alias("rows"),
        *(F.sum(a).alias(a) for a in AMOUNTS),
    )
    names = t.spark.createDataFrame(
        [("coverage_single", "single"), ("coverage_multi", "multi"), ("allocate_single", "single"),
         ("allocate_multi", "multi"), ("uninvoiced_schedule", "none")], "branch string, kind string"
    )
    covered = F.col("branch").startswith("coverage")
    lines = F.coalesce("invoice_lines", F.lit(0)).alias("invoice_lines")
    rows = F.when(covered, F.col("n")).otherwise(F.coalesce("rows", F.lit(0))).alias("rows")
    return names.join(kinds, "kind", "left").select(
        "branch", lines, rows, *(F.when(~covered, F.col(a)).cast("decimal(38,6)").alias(a) for a in AMOUNTS)
    )
