"""Instalments, invoice lines and invoices: links, counts and reconciliations.

These jobs look at the billing chain instalment → order line → order and
instalment → invoice line → invoice, over all years, to explain and check the
ledger: where instalments are billed, what each invoice carries, which lines
are outstanding, and which links amendments duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import fiscal_year, fiscal_year_bounds, moment
from ordercash.operators.attributes import order_docs
from ordercash.operators.joins import left_join_on_nullable
from ordercash.operators.ledger import billing_lines, doc_line_counts, line_credits, order_lines, scoped_instalments
from ordercash.sources.tables import Tables


def instalment_fiscal_year(t: Tables) -> DataFrame:
    """Fiscal year of every instalment (NULL when the due date is NULL)."""
    return t.instalment.select("instalment_id", fiscal_year("starts_at", "due_at").alias("fiscal_year"))


def instalments_of_year(t: Tables, year: int) -> DataFrame:
    """Instalments whose fiscal year is ``year``; links and statuses are not tested."""
    fy = fiscal_year("starts_at", "due_at")
    return t.instalment.where(
        (fy == year) & fiscal_year_bounds(F.col("starts_at"), F.col("due_at"), year, year)
    ).select("instalment_id", "order_line_id", "invoice_line_id", "amount")


def uninvoiced_instalments(t: Tables) -> DataFrame:
    """Instalments with no invoice link, any year."""
    return t.instalment.where(F.col("invoice_line_id").isNull()).select(
        "instalment_id", "order_line_id", "amount", "due_at"
    )


def instalments_per_invoice_line(t: Tables) -> DataFrame:
    """Instalment count per invoice link over the whole table; unlinked ones form one group.

    The NULL group is the largest; partial aggregation folds it on the map side
    so only one row per task reaches the shuffle.
    """
    return t.instalment.groupBy("invoice_line_id").agg(
        F.count(F.lit(1)).alias("instalments"), F.count("amount").alias("with_amount")
    )


def invoice_headers(t: Tables) -> DataFrame:
    """(invoice_id, invoice_doc_type, invoice_structure_id, invoice_paid) of every document."""
    return t.trade_doc.select(
        F.col("doc_id").alias("invoice_id"),
        F.col("doc_type").alias("invoice_doc_type"),
        F.col("structure_id").alias("invoice_structure_id"),
        F.col("paid").alias("invoice_paid"),
    )


def instalment_invoice_chain(t: Tables) -> DataFrame:
    """Every instalment with its invoice line and that line's header, where they exist."""
    lines = t.trade_line.select(
        F.col("line_id").alias("invoice_line_id"), F.col("total").alias("line_total"), F.col("doc_id").alias("invoice_id")
    )
    inst = t.instalment.select("instalment_id", "invoice_line_id")
    chained = left_join_on_nullable(left_join_on_nullable(inst, lines, "invoice_line_id"), invoice_headers(t), "invoice_id")
    return chained.select(
        "instalment_id", "invoice_line_id", "line_total", "invoice_id", "invoice_doc_type", "invoice_structure_id",
        "invoice_paid",
    )


def instalment_order_header(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Every instalment with its line's document, and the order when that document is one."""
    lines = t.trade_line.select(F.col("line_id").alias("order_line_id"), F.col("doc_id").alias("line_doc_id"))
    orders = order_docs(t, codes).select(
        F.col("order_id").alias("line_doc_id"),
        F.col("order_id"),
        F.col("status_id").alias("order_status_id"),
        F.col("structure_id").alias("order_structure_id"),
    )
    inst = t.instalment.select("instalment_id", "order_line_id")
    return (
        inst.join(lines, "order_line_id", "left")
        .join(orders, "line_doc_id", "left")
        .select("instalment_id", "order_line_id", "line_doc_id", "order_id", "order_status_id", "order_structure_id")
    )


def billing_or_untyped_links(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Instalments whose link leads to an invoice, a credit note, or no typed header."""
    chain = instalment_invoice_chain(t)
    kind = F.col("invoice_doc_type")
    return chain.where(kind.isNull() | kind.isin(*codes.billing_types)).select(
        "instalment_id", "invoice_line_id", "invoice_doc_type"
    )


def invoice_line_credits(t: Tables) -> DataFrame:
    """Each corrected line with its credit-line count and signed credit total."""
    return (
        line_credits(t)
        .join(t.trade_line.select("line_id", "doc_id", "total"), "line_id")
        .select("line_id", "doc_id", "total", "credit_lines", "credit_total")
    )


def invoice_line_counts(t: Tables) -> DataFrame:
    """Each line with the number of lines of its document."""
    return t.trade_line.select("line_id", "doc_id").join(doc_line_counts(t), "doc_id").select(
        "line_id", "doc_id", "doc_line_count"
    )


def invoice_docs(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Invoice documents (not credit notes) as (invoice_id, ...header columns)."""
    return t.trade_doc.where(F.col("doc_type") == codes.invoice_type).withColumnRenamed("doc_id", "invoice_id")


def invoice_lines_without_instalments(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Invoice lines that bill no instalment, such as fees."""
    billed = t.instalment.where(F.col("invoice_line_id").isNotNull()).select(F.col("invoice_line_id").alias("line_id"))
    return (
        t.trade_line.join(invoice_docs(t, codes).select(F.col("invoice_id").alias("doc_id")), "doc_id", "left_semi")
        .join(billed, "line_id", "left_anti")
        .select("line_id", "doc_id", "product_id", "total")
    )


def invoice_line_reconciliation(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each invoice line billed by live orders' instalments: its total against what they schedule."""
    inst = (
        t.instalment.where(F.col("invoice_line_id").isNotNull())
        .select("order_line_id", F.col("invoice_line_id").alias("line_id"), "amount")
        .join(order_lines(t, codes), "order_line_id")
    )
    per_order = inst.groupBy("line_id", "order_id").agg(F.count(F.lit(1)).alias("m"), F.sum("amount").alias("a"))
    per_line = per_order.groupBy("line_id").agg(
        F.sum("m").alias("instalments"), F.count(F.lit(1)).alias("orders"), F.sum("a").alias("billed")
    )
    lines = t.trade_line.join(invoice_docs(t, codes).select(F.col("invoice_id").alias("doc_id")), "doc_id", "left_semi")
    return lines.select("line_id", "total").join(per_line, "line_id").select(
        "line_id",
        "total",
        F.col("instalments").cast("long").alias("instalments"),
        "orders",
        F.col("billed").cast("decimal(18,2)").alias("billed"),
        (F.col("total") - F.col("billed")).cast("decimal(18,2)").alias("gap"),
    )


def _credits_per_doc(t: Tables) -> DataFrame:
    """Signed credit total of each document's lines: (doc_id, credit_total)."""
    credits = line_credits(t).select("line_id", "credit_total")
    return (
        t.trade_line.select("line_id", "doc_id")
        .join(credits, "line_id")
        .groupBy("doc_id")
        .agg(F.sum("credit_total").alias("credit_total"))
    )


def invoice_summary(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each invoice with its line count and total, the credits against its lines and the instalments it bills."""
    billed = t.instalment.where(F.col("invoice_line_id").isNotNull()).groupBy(
        F.col("invoice_line_id").alias("line_id")
    ).agg(F.count(F.lit(1)).alias("inst"))
    credits = line_credits(t).select("line_id", "credit_total")
    per_line = (
        t.trade_line.select("line_id", "doc_id", "total")
        .join(invoice_docs(t, codes).select(F.col("invoice_id").alias("doc_id")), "doc_id", "left_semi")
        .join(credits, "line_id", "left")
        .join(billed, "line_id", "left")
    )
    per_doc = per_line.groupBy(F.col("doc_id").alias("invoice_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("lines_total"),
        F.sum("credit_total").alias("credit_total"),
        F.sum("inst").alias("instalments"),
    )
    zero = F.lit(0)
    return (
        invoice_docs(t, codes)
        .select("invoice_id", "structure_id", "total", "paid")
        .join(per_doc, "invoice_id", "left")
        .select(
            "invoice_id",
            "structure_id",
            "total",
            "paid",
            F.coalesce(F.col("lines"), zero).cast("long").alias("lines"),
            F.col("lines_total").cast("decimal(18,2)").alias("lines_total"),
            F.coalesce(F.col("credit_total"), zero).cast("decimal(18,2)").alias("credit_total"),
            F.coalesce(F.col("instalments"), zero).cast("long").alias("instalments"),
        )
    )


def invoice_outstanding(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Invoices whose total net of credits is not exactly paid (NULL paid counts as 0)."""
    credits = _credits_per_doc(t).withColumnRenamed("doc_id", "invoice_id")
    rows = (
        invoice_docs(t, codes)
        .select("invoice_id", "billed_id", "total", "paid")
        .join(credits, "invoice_id", "left")
        .withColumn("credits", F.coalesce(F.col("credit_total"), F.lit(0)).cast("decimal(18,2)"))
        .withColumn(
            "balance",
            (F.col("total") + F.col("credits") - F.coalesce(F.col("paid"), F.lit(0))).cast("decimal(18,2)"),
        )
    )
    return rows.where(F.col("balance").isNull() | (F.col("balance") != 0)).select(
        "invoice_id", "billed_id", "total", "paid", "credits", "balance"
    )


def order_invoice_pairs(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Which invoices bill which orders (any status), with both references and units."""
    order_side = t.trade_line.select(F.col("line_id").alias("order_line_id"), F.col("doc_id").alias("order_id")).join(
        order_docs(t, codes).select("order_id"), "order_id", "left_semi"
    )
    invoice_side = t.trade_line.select(
        F.col("line_id").alias("invoice_line_id"), F.col("doc_id").alias("invoice_id")
    ).join(invoice_docs(t, codes).select("invoice_id"), "invoice_id", "left_semi")
    pairs = (
        t.instalment.where(F.col("invoice_line_id").isNotNull())
        .select("order_line_id", "invoice_line_id")
        .join(order_side, "order_line_id")
        .join(invoice_side, "invoice_line_id")
        .groupBy("order_id", "invoice_id")
        .agg(F.count(F.lit(1)).alias("instalments"))
    )
    orders = order_docs(t, codes).select(
        "order_id", F.col("reference").alias("order_reference"), F.col("structure_id").alias("order_structure_id")
    )
    invoices = invoice_docs(t, codes).select(
        "invoice_id",
        F.col("reference").alias("invoice_reference"),
        F.col("structure_id").alias("invoice_structure_id"),
    )
    return (
        pairs.join(orders, "order_id")
        .join(invoices, "invoice_id")
        .select(
            "order_id",
            "invoice_id",
            "order_reference",
            "invoice_reference",
            "order_structure_id",
            "invoice_structure_id",
            "instalments",
            (F.col("order_structure_id") == F.col("invoice_structure_id")).alias("same_structure"),
        )
    )


def amendment_shared_links(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Invoice lines billed both through a replaced order version and through another order."""
    orders = order_docs(t, codes).select("order_id", "status_id")
    lines = t.trade_line.select(F.col("line_id").alias("order_line_id"), F.col("doc_id").alias("order_id"))
    links = (
        t.instalment.where(F.col("invoice_line_id").isNotNull())
        .select("order_line_id", "invoice_line_id")
        .join(lines, "order_line_id")
        .join(orders, "order_id")
        .select("invoice_line_id", "order_id", F.coalesce(F.col("status_id") == codes.replaced_status, F.lit(False)).alias("replaced"))
        .distinct()
    )
    per_line = links.groupBy("invoice_line_id").agg(
        F.count(F.when(F.col("replaced"), F.lit(1))).alias("replaced_orders"),
        F.count(F.when(~F.col("replaced"), F.lit(1))).alias("other_orders"),
    )
    return per_line.where((F.col("replaced_orders") > 0) & (F.col("other_orders") > 0))


def lines_spanning_years(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Invoice lines whose in-scope instalments fall in two or more fiscal years."""
    valid = billing_lines(t, codes).select("invoice_line_id")
    rows = (
        scoped_instalments(t, None, codes)
        .where(F.col("invoice_line_id").isNotNull())
        .join(valid, "invoice_line_id", "left_semi")
    )
    # One shuffle by line: the orders of a line arrive as counts for each order, with the years as a set.
    per_order = rows.groupBy("invoice_line_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("fiscal_year").alias("order_years")
    )
    per_line = per_order.groupBy("invoice_line_id").agg(
        F.array_distinct(F.flatten(F.collect_set("order_years"))).alias("all_years"),
        F.sum("n").cast("long").alias("instalments"),
        F.count(F.lit(1)).alias("orders"),
    )
    return per_line.where(F.size("all_years") >= 2).select(
        "invoice_line_id",
        F.array_min("all_years").alias("first_year"),
        F.array_max("all_years").alias("last_year"),
        F.size("all_years").cast("long").alias("years"),
        "instalments",
        "orders",
    )


def billing_backlog(t: Tables, as_of: dt.datetime, codes: Codes = CODES) -> DataFrame:
    """Per live order, its instalments due before ``as_of`` that no invoice covers yet."""
    due = t.instalment.where(F.col("invoice_line_id").isNull() & (F.col("due_at") < moment(as_of)))
    return (
        due.select("order_line_id", "amount", "due_at")
        .join(order_lines(t, codes), "order_line_id")
        .groupBy("order_id", F.col("order_structure_id").alias("structure_id"))
        .agg(
            F.count(F.lit(1)).alias("instalments"),
            F.sum("amount").cast("decimal(18,2)").alias("amount"),
            F.min("due_at").alias("oldest_due"),
        )
    )


def order_schedule_totals(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each order's total against the sum of all its instalments, any status or year."""
    lines = t.trade_line.select(F.col("line_id").alias("order_line_id"), F.col("doc_id").alias("order_id"))
    per_order = (
        t.instalment.select("order_line_id", "amount")
        .join(lines, "order_line_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    return (
        order_docs(t, codes)
        .select("order_id", "total")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "total",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("instalments"),
            F.col("s").cast("decimal(18,2)").alias("scheduled_total"),
            (F.col("total") - F.col("s")).cast("decimal(18,2)").alias("difference"),
        )
    )
