"""What a year's close has to move between years, and what has changed since a ledger was issued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.ledger import billing_lines, ledger_detail, scoped_instalments
from ordercash.operators.totals import AMOUNTS, amounts_of, changes
from ordercash.sources.tables import Tables


def year_end_cutoff(t: Tables, first_year: int, last_year: int, codes: Codes = CODES) -> DataFrame:
    """Per close and order, instalments to accrue (due, not yet invoiced) and to defer (invoiced ahead of their year).

    A year closes at the end of 31 December. An instalment of year F, first invoiced in year B, is
    accrued at the closes F to B - 1 and deferred at the closes B to F - 1. So instalments are summed
    by order, F and B before these sums are repeated for the closes, at most one for each year.
    """
    scoped = scoped_instalments(t, None, codes)
    created = t.trade_doc.select(F.col("doc_id").alias("invoice_id"), F.year("created_at").alias("billed_year"))
    invoices = billing_lines(t, codes).select("invoice_line_id", "invoice_id").join(created, "invoice_id")
    columns = ["order_id", "order_structure_id", "fiscal_year", "billed_year", "amount"]
    linked = F.col("invoice_line_id").isNotNull()
    rows = scoped.where(linked).join(invoices, "invoice_line_id").select(*columns)
    open_rows = scoped.where(~linked).withColumn("billed_year", F.lit(None).cast("int")).select(*columns)
    sums = rows.unionByName(open_rows).groupBy(*columns[:-1]).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    due, billed = F.col("fiscal_year"), F.coalesce("billed_year", F.lit(last_year + 1))
    start = F.greatest(F.least(due, billed), F.lit(first_year))
    end = F.least(F.greatest(due, billed) - 1, F.lit(last_year))
    closes = sums.where(start <= end).withColumn("accrue", due < billed).withColumn("close_year", F.explode(F.sequence(start, end)))
    columns = []
    for name, side in (("accrued", F.col("accrue")), ("deferred", ~F.col("accrue"))):
        columns += [
            F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).cast("long").alias(f"{name}_instalments"),
            F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias(name),
        ]
    return closes.groupBy("close_year", "order_id", F.col("order_structure_id").alias("structure_id")).agg(*columns)


def ledger_restatement(before: Tables, now: Tables, year: int, codes: Codes = CODES) -> DataFrame:
    """Orders whose ledger amounts of ``year`` differ between two states of the documents, lines and instalments.

    An amount is 0 for an order without ledger rows, and NULL when it has rows but no known value.
    """
    is_now = F.col("is_now")
    rows = ledger_detail(before, [year], codes).withColumn("is_now", F.lit(False)).unionByName(
        ledger_detail(now, [year], codes).withColumn("is_now", F.lit(True))
    )
    per_order = rows.groupBy("order_id").agg(
        F.max_by("order_structure_id", is_now).alias("structure_id"), *amounts_of("before", ~is_now), *amounts_of("now", is_now)
    )
    compared = changes(per_order, "before", "now")
    same = F.lit(True)
    for amount in AMOUNTS:
        same &= F.col(f"{amount}_before").eqNullSafe(F.col(f"{amount}_now"))
    return compared.where(~same)
