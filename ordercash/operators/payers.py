"""How many payers units share, answered from small summaries instead of the documents.

A summary is a sketch of the parties that a unit billed in one month. Sketches of any units and months can be
merged and intersected, so one pass over the documents serves every later question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.sources.tables import Tables

#: Sketches keep up to 2**14 hashes, at most 128 KB: the standard error is then under 1 % of the merged payers.
LOG_SIZE = 14


def _invoices(t: Tables, codes: Codes) -> DataFrame:
    billed = F.col("structure_id").isNotNull() & F.col("billed_id").isNotNull()
    month = F.trunc("created_at", "month").alias("month")
    return t.trade_doc.filter((F.col("doc_type") == codes.invoice_type) & billed).select("structure_id", month, "billed_id")


def payer_summaries(t: Tables, codes: Codes = CODES) -> DataFrame:
    """One summary for each unit and month with invoices: (structure_id, month, payers), ``payers`` a sketch."""
    return _invoices(t, codes).groupBy("structure_id", "month").agg(F.theta_sketch_agg("billed_id", LOG_SIZE).alias("payers"))


def _pairs(units: DataFrame) -> tuple[DataFrame, F.Column]:
    others = units.select(*(F.col(c).alias(f"other_{c}") for c in units.columns))
    return others, F.col("structure_id") < F.col("other_structure_id")


def payer_overlap(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated payers of each two units, and those they share, from the month of ``first`` to that of ``last``.

    Every two units with an invoice in these months have a row, so the result has as many rows as there are such
    pairs; units are few.
    """
    months = F.col("month").between(F.lit(first.replace(day=1)), F.lit(last))
    units = summaries.filter(months).groupBy("structure_id").agg(F.theta_union_agg("payers", LOG_SIZE).alias("payers"))
    others, apart = _pairs(units)
    shared = F.theta_sketch_estimate(F.theta_intersection("payers", "other_payers"))
    return units.join(others, apart).select(
        "structure_id",
        "other_structure_id",
        F.theta_sketch_estimate("payers").alias("payers"),
        F.theta_sketch_estimate("other_payers").alias("other_payers"),
        shared.alias("shared"),
    )


def overlap_errors(t: Tables, overlap: DataFrame, first: dt.date, last: dt.date, codes: Codes = CODES) -> DataFrame:
    """The measured error of ``overlap``: its largest difference from exact numbers, as a share of both units' payers.

    Columns: structure_id, other_structure_id, error. It counts all documents, so it is a check for now and then.
    """
    months = F.col("month").between(F.lit(first.replace(day=1)), F.lit(last))
    payers = _invoices(t, codes).filter(months).select("structure_id", "billed_id").distinct()
    sizes = payers.groupBy("structure_id").agg(F.count(F.lit(1)).alias("exact"))
    others = payers.withColumnRenamed("structure_id", "other_structure_id")
    shared = payers.join(others, "billed_id").filter(F.col("structure_id") < F.col("other_structure_id"))
    shared = shared.groupBy("structure_id", "other_structure_id").agg(F.count(F.lit(1)).alias("both"))
    rows = overlap.join(sizes, "structure_id").join(sizes.toDF("other_structure_id", "other_exact"), "other_structure_id")
    rows = rows.join(shared, ["structure_id", "other_structure_id"], "left").fillna(0, "both")
    off = F.greatest(*(F.abs(F.col(a) - F.col(b)) for a, b in (("payers", "exact"), ("other_payers", "other_exact"), ("shared", "both"))))
    return rows.select("structure_id", "other_structure_id", (off / (F.col("exact") + F.col("other_exact") - F.col("both"))).alias("error"))
