"""Groups of orders and invoices that shared billing ties together.

An invoice may bill several orders, and an order may be billed by several
invoices. Payments and credits can then only be matched for all of them at
once. The groups are the connected components of the billing links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.billing import invoice_docs
from ordercash.operators.components import components
from ordercash.operators.ledger import line_credits, order_lines
from ordercash.sources.tables import Tables


def billing_links(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Distinct pairs of a live order and an invoice that bills one of its instalments."""
    invoice_lines = t.trade_line.select(F.col("line_id").alias("invoice_line_id"), F.col("doc_id").alias("invoice_id")).join(
        invoice_docs(t, codes).select("invoice_id"), "invoice_id", "left_semi"
    )
    return (
        t.instalment.where(F.col("invoice_line_id").isNotNull())
        .select("order_line_id", "invoice_line_id")
        .join(order_lines(t, codes), "order_line_id")
        .join(invoice_lines, "invoice_line_id")
        .select("order_id", "invoice_id")
        .distinct()
    )


def settlement_members(t: Tables, codes: Codes = CODES) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest document of its group, for every linked order and invoice."""
    found = components(billing_links(t, codes)).select(F.col("node").alias("doc_id"), F.col("root").alias("group_id"))
    return found.unionByName(found.select(F.col("group_id").alias("doc_id"), "group_id").distinct())


def settlement_groups(t: Tables, members: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Number and amounts of the orders and invoices of each group; ``members`` is that of ``settlement_members``.

    Each document and each credit line counts once. Unknown amounts are left out; a sum of nothing is 0.
    """
    line_docs = t.trade_line.select("line_id", "doc_id")
    credits = line_credits(t).join(line_docs, "line_id").groupBy("doc_id").agg(F.sum("credit_total").alias("credited"))
    docs = t.trade_doc.select("doc_id", "doc_type", "total", "paid").join(members, "doc_id").join(credits, "doc_id", "left")
    is_order = F.col("doc_type") == codes.order_type

    def amount(side: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(name))), F.lit(0)).cast("decimal(18,2)")

    return docs.groupBy("group_id").agg(
        F.count_if(is_order).alias("orders"),
        F.count_if(~is_order).alias("invoices"),
        amount(is_order, "total").alias("ordered"),
        amount(~is_order, "total").alias("invoiced"),
        amount(~is_order, "credited").alias("credited"),
        amount(~is_order, "paid").alias("paid"),
    )
