"""The likeliest invoice line for credit lines whose source line doesn't exist.

All pairs of such a credit and an invoice line are ranked, and a pair is accepted unless one
of its lines has been. That result is also reached from the credits' side, without storing
pairs: each credit asks for its best line, a line keeps the best credit that asked, and credits
turned away ask for their next best line that would prefer them. Few credits are left after a
round or two. As credits without a source are few, they are sent to the invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.joins import broadcast_within
from ordercash.sources.tables import Tables
from ordercash.sources.working import materialise

KEY = ["product_id", "billed_id"]


def broken_credits(t: Tables) -> DataFrame:
    """Lines whose ``source_line_id`` is set but is no line, as stored."""
    lines = t.trade_line.select(F.col("line_id").alias("source_line_id"))
    return t.trade_line.filter(F.col("source_line_id").isNotNull()).join(lines, "source_line_id", "left_anti")


def match_credits(credits: DataFrame, lines: DataFrame) -> DataFrame:
    """``credit_line_id``, ``invoice_line_id`` and ``gap`` of the accepted pairs.

    Both tables have the columns of ``KEY``, ``total``, ``created_at`` and their line id. A line may be paired
    with a credit of the same key that isn't older. Pairs rank by the amount left of the credit (``gap``), then
    the time between both, then the ids.
    """
    rank = F.struct(
        F.abs(F.col("credit_total") + F.col("total")).cast("decimal(18,2)").alias("gap"),
        (F.col("credited_at") - F.col("created_at")).alias("apart"),
        "credit_line_id",
        "invoice_line_id",
    )
    asking = credits.withColumnsRenamed({"total": "credit_total", "created_at": "credited_at"})
    held = None
    while not asking.isEmpty():
        pairs = lines.join(broadcast_within(asking), KEY).filter("created_at <= credited_at").withColumn("rank", rank)
        if held is not None:
            kept = held.select("invoice_line_id", F.col("rank").alias("kept"))
            pairs = pairs.join(broadcast_within(kept), "invoice_line_id", "left").filter("kept IS NULL OR rank < kept")
        asked = pairs.groupBy("credit_line_id").agg(F.min("rank").alias("rank")).select("rank.invoice_line_id", "rank")
        asked = materialise(asked if held is None else asked.unionByName(held), "asked")
        held = materialise(asked.groupBy("invoice_line_id").agg(F.min("rank").alias("rank")), "held")
        # Credits that found no line are out: lines only ever change to a better credit.
        away = asked.select("rank.credit_line_id").join(held.select("rank.credit_line_id"), "credit_line_id", "left_anti")
        asking = credits.join(away, "credit_line_id", "left_semi").withColumnsRenamed({"total": "credit_total", "created_at": "credited_at"})
    if held is None:
        return credits.select("credit_line_id", F.lit(None).cast("long").alias("invoice_line_id"), F.col("total").alias("gap")).limit(0)
    return held.select("rank.credit_line_id", "invoice_line_id", "rank.gap")


def credit_source_candidates(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each credit line without its source, with the invoice line that it is most likely to correct, if any."""
    broken = materialise(broken_credits(t).select("line_id", "doc_id", "product_id", "total"), "credits")
    headers = t.trade_doc.filter(F.col("billed_id").isNotNull())
    known = F.col("total").isNotNull() & F.col("product_id").isNotNull()
    credits = broken.filter(known).withColumnRenamed("line_id", "credit_line_id").join(headers.select("doc_id", "billed_id", "created_at"), "doc_id")
    credits = materialise(credits.drop("doc_id"), "credits")
    invoices = headers.filter(F.col("doc_type") == codes.invoice_type).select(F.col("doc_id").alias("invoice_id"), "billed_id", "created_at")
    lines = t.trade_line.filter(known).select(
        F.col("line_id").alias("invoice_line_id"), F.col("doc_id").alias("invoice_id"), "product_id", "total"
    )
    wanted = broadcast_within(credits.select(*KEY).distinct())
    products = broadcast_within(credits.select("product_id").distinct())
    lines = lines.join(products, "product_id", "left_semi").join(invoices, "invoice_id").join(wanted, KEY, "left_semi")
    lines = materialise(lines, "lines")
    found = match_credits(credits, lines.drop("invoice_id")).join(lines.select("invoice_line_id", "invoice_id"), "invoice_line_id")
    columns = ["credit_line_id", "credit_doc_id", "credit_total", "invoice_line_id", "invoice_id", "gap"]
    named = broken.select(F.col("line_id").alias("credit_line_id"), F.col("doc_id").alias("credit_doc_id"), F.col("total").alias("credit_total"))
    return named.join(found, "credit_line_id", "left").select(*columns)
