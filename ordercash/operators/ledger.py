"""The order ledger: how much of each order was scheduled, invoiced and paid in a fiscal year.

An instalment schedules part of an order line; an invoice line may bill one or
several instalments, of one or several orders. The ledger attributes every
invoice line's total, its credits and its invoice's payment to the orders it
bills:

* ``m``, ``A``: count and amount of one order's in-scope instalments on the line;
* ``n``: count of in-scope instalments on the line over all orders;
* ``T``: the line total; ``P``: the paid amount of its whole invoice;
* ``L``: the number of lines of that invoice, whatever they bill;
* ``k``: the number of credit lines correcting the line, taken as 1 when none;
* ``C``: their signed total, 0 when none.

    scheduled = k*A      invoiced = m*(k*T + C)/n      paid = m*(k*P + C)/(n*L)

Two behaviours are kept on purpose because published figures depend on
them: several credit lines multiply the scheduled, invoiced and
paid base by ``k``, and ``n`` counts only the requested year's instalments,
so a line billing two years is counted in full in each.

Plan shape: instalments of the year are joined to live order lines and folded
there to one row per order line, year and invoice line, *before* the invoice
side is joined, so a heavily billed invoice line reaches the invoice join as a
few rows instead of all its instalments. These rows are exchanged once, by
invoice line; the sums per order and the invoice join both use that exchange.
Uninvoiced instalments (NULL link) are split off before any join on the link,
so their shared NULL key never lands in one shuffle partition. ``n`` is counted
apart, folded before its shuffle, and joined as one row per invoice line that
holds the count of each year: the wide rows need no second exchange by year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import LEDGER_MONEY, fiscal_year, fiscal_year_bounds, share, to_ledger_money
from ordercash.sources.tables import Tables

LEDGER_COLUMNS = ("order_id", "invoice_line_id", "scheduled", "invoiced", "paid")


def live_orders(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Order documents whose status is set and neither replaced nor abandoned."""
    status = F.col("status_id")
    return t.trade_doc.where(
        (F.col("doc_type") == codes.order_type) & status.isNotNull() & ~status.isin(*codes.excluded_statuses)
    ).select(F.col("doc_id").alias("order_id"), F.col("structure_id").alias("order_structure_id"))


def order_lines(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Lines of live orders: (order_line_id, order_id, order_structure_id)."""
    return t.trade_line.select(F.col("line_id").alias("order_line_id"), F.col("doc_id").alias("order_id")).join(
        live_orders(t, codes), "order_id"
    )


def billing_lines(t: Tables, codes: Codes = CODES, structure_id: int | None = None) -> DataFrame:
    """Lines of invoices and credit notes with their header: the valid targets of a billing link.

    With ``structure_id``, only documents of that structure; the test reaches the header scan.
    """
    kind = F.col("doc_type")
    docs = t.trade_doc.where(kind.isin(*codes.billing_types) | kind.isNull())
    if structure_id is not None:
        docs = docs.where(F.col("structure_id") == structure_id)
    docs = docs.select(
        F.col("doc_id").alias("invoice_id"),
        F.col("structure_id").alias("invoice_structure_id"),
        F.col("paid").alias("invoice_paid"),
    )
    lines = t.trade_line.select(
        F.col("line_id").alias("invoice_line_id"), F.col("doc_id").alias("invoice_id"), F.col("total").alias("line_total")
    )
    return lines.join(docs, "invoice_id")


def doc_line_counts(t: Tables) -> DataFrame:
    """Number of lines of every document id, header or not: (doc_id, doc_line_count)."""
    return t.trade_line.groupBy("doc_id").agg(F.count(F.lit(1)).alias("doc_line_count"))


def line_credits(t: Tables) -> DataFrame:
    """Credit lines per corrected line: (line_id, credit_lines, credit_total); NULL totals not summed."""
    return (
        t.trade_line.where(F.col("source_line_id").isNotNull())
        .groupBy(F.col("source_line_id").alias("line_id"))
        .agg(F.count(F.lit(1)).alias("credit_lines"), F.sum("total").alias("credit_total"))
    )


def billing_line_facts(t: Tables, codes: Codes = CODES, structure_id: int | None = None) -> DataFrame:
    """Everything the allocation needs about an invoice line: T, P, L, k and C with its header.

    ``L`` counts every line of the document. It is a grouped count joined
    back rather than a window over the document: partial aggregation folds a
    document with a huge number of lines on the map side, and the join can be
    split by AQE, so no task ever holds one document's lines at once.
    """
    credits = line_credits(t).withColumnRenamed("line_id", "invoice_line_id")
    counts = doc_line_counts(t).select(F.col("doc_id").alias("invoice_id"), F.col("doc_line_count").alias("L"))
    lines = billing_lines(t, codes, structure_id).join(counts, "invoice_id")
    return lines.join(credits, "invoice_line_id", "left").select(
        "invoice_line_id",
        "invoice_id",
        "invoice_structure_id",
        F.col("line_total").alias("T"),
        F.col("invoice_paid").alias("P"),
        "L",
        F.coalesce(F.col("credit_lines"), F.lit(1)).alias("k"),
        F.coalesce(F.col("credit_total"), F.lit(0).cast("decimal(28,2)")).alias("C"),
    )


def instalments_with_year(t: Tables, years: Iterable[int] | None = None) -> DataFrame:
    """Instalments with their fiscal year, restricted to ``years`` (all non-NULL years when None)."""
    inst = t.instalment
    fy = fiscal_year("starts_at", "due_at")
    if years is None:
        cond = fy.isNotNull()
    else:
        years = sorted(set(int(y) for y in years))
        cond = fy.isin(*years) & fiscal_year_bounds(F.col("starts_at"), F.col("due_at"), years[0], years[-1])
    return inst.where(cond).select(
        "instalment_id", "order_line_id", "invoice_line_id", "amount", fy.alias("fiscal_year")
    )


def scoped_instalments(t: Tables, years: Iterable[int] | None = None, codes: Codes = CODES) -> DataFrame:
    """Instalments of the years on lines of live orders, before any invoice test.

    Columns: fiscal_year, instalment_id, order_line_id, invoice_line_id, amount,
    order_id, order_structure_id. This is the stage that the coverage counts,
    the allocation and the uninvoiced branch all start from.
    """
    return instalments_with_year(t, years).join(order_lines(t, codes), "order_line_id")


def _structure_test(df: DataFrame, structure_id: int | None) -> DataFrame:
    if structure_id is None:
        return df
    on_invoice = F.col("invoice_line_id").isNotNull() & (F.col("invoice_structure_id") == structure_id)
    on_order = F.col("invoice_line_id").isNull() & (F.col("order_structure_id") == structure_id)
    return df.where(on_invoice | on_order)


def instalments_in_scope(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES,
                         scoped: DataFrame | None = None) -> DataFrame:
    """Instalments of ``year`` on live orders, with their invoice line and invoice when validly billed.

    A linked instalment counts only if the line exists, its header is an
    invoice or a credit note, and (with a structure) the invoice belongs to it;
    an unlinked one counts if (with a structure) its order belongs to it.
    """
    scoped = scoped if scoped is not None else scoped_instalments(t, [year], codes)
    scoped = scoped.where(F.col("fiscal_year") == year)
    cols = ["instalment_id", "order_id", "order_line_id", "invoice_id", "invoice_line_id", "amount"]
    uninvoiced = scoped.where(F.col("invoice_line_id").isNull()).withColumn(
        "invoice_id", F.lit(None).cast("long")
    ).withColumn("invoice_structure_id", F.lit(None).cast("long"))
    invoiced = scoped.where(F.col("invoice_line_id").isNotNull()).join(
        billing_lines(t, codes, structure_id).select("invoice_line_id", "invoice_id", "invoice_structure_id"), "invoice_line_id"
    )
    both = uninvoiced.select(*cols, "order_structure_id", "invoice_structure_id").unionByName(
        invoiced.select(*cols, "order_structure_id", "invoice_structure_id")
    )
    return _structure_test(both, structure_id).select(*cols)


def coverage(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES,
             scoped: DataFrame | None = None) -> DataFrame:
    """In-scope instalment count per invoice line: (invoice_id, invoice_line_id, n)."""
    rows = instalments_in_scope(t, year, structure_id, codes, scoped).where(F.col("invoice_line_id").isNotNull())
    return rows.groupBy("invoice_id", "invoice_line_id").agg(F.count(F.lit(1)).alias("n"))


def coverage_multi(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Invoice lines billing more than one in-scope instalment of the year."""
    return coverage(t, year, structure_id, codes).where(F.col("n") > 1)


def coverage_single(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Invoice lines billing exactly one in-scope instalment of the year."""
    return coverage(t, year, structure_id, codes).where(F.col("n") == 1)


def _counts_by_year(linked: DataFrame) -> DataFrame:
    """``n`` of each invoice line as a map from fiscal year to count: (invoice_line_id, n_by_year)."""
    counts = linked.groupBy("invoice_line_id", "fiscal_year").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.repartition("invoice_line_id")
        .groupBy("invoice_line_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("fiscal_year", "n"))).alias("n_by_year"))
    )


def ledger_detail(t: Tables, years: Iterable[int] | None = None, codes: Codes = CODES,
                  scoped: DataFrame | None = None, structure_id: int | None = None) -> DataFrame:
    """Ledger rows of the given years (all years when None).

    Columns: fiscal_year, order_id, order_structure_id, invoice_line_id,
    invoice_id, invoice_structure_id, n, scheduled, invoiced, paid. Invoiced rows
    carry their invoice line; each order's uninvoiced row has NULL line and n.

    With ``structure_id`` only the rows that structure sees are computed:
    lines of its invoices, and uninvoiced instalments of its orders. Every
    instalment on one line shares that line's invoice, so keeping or dropping
    whole lines before the counts never changes ``n``; the test reaches the
    header scans. Without it every structure is computed at once, and
    ``scope_to_structure`` restricts the result the same way.
    """
    one = F.lit(1)
    facts = billing_line_facts(t, codes, structure_id)
    linked_id = F.col("invoice_line_id").isNotNull()
    if scoped is not None:
        linked, unlinked = scoped.where(linked_id), scoped.where(~linked_id)
    else:
        inst = instalments_with_year(t, years)
        lines = order_lines(t, codes)
        linked = inst.where(linked_id).join(lines, "order_line_id")
        unlinked = inst.where(~linked_id).join(lines, "order_line_id")
    if structure_id is not None:
        unlinked = unlinked.where(F.col("order_structure_id") == structure_id)

    pair = ["fiscal_year", "order_id", "order_structure_id", "invoice_line_id"]
    pairs = (
        linked.groupBy("order_line_id", *pair)
        .agg(F.count(one).alias("m"), F.sum("amount").alias("A"))
        .repartition("invoice_line_id")
        .groupBy(*pair)
        .agg(F.sum("m").alias("m"), F.sum("A").alias("A"))
    )
    billed = pairs.join(facts, "invoice_line_id").join(_counts_by_year(linked), "invoice_line_id")
    m, n, k, L = (F.col(c) for c in ("m", "n", "k", "L"))
    invoiced = billed.withColumn("n", F.col("n_by_year")[F.col("fiscal_year")]).select(
        "fiscal_year",
        "order_id",
        "order_structure_id",
        "invoice_line_id",
        "invoice_id",
        "invoice_structure_id",
        "n",
        to_ledger_money(k * F.col("A")).alias("scheduled"),
        share(m * (k * F.col("T") + F.col("C")), n).alias("invoiced"),
        share(m * (k * F.col("P") + F.col("C")), n * L).alias("paid"),
    )

    zero = F.lit(0).cast(LEDGER_MONEY)
    uninvoiced = (
        unlinked.groupBy("fiscal_year", "order_id", "order_structure_id")
        .agg(to_ledger_money(F.sum("amount")).alias("scheduled"))
        .select(
            "fiscal_year",
            "order_id",
            "order_structure_id",
            F.lit(None).cast("long").alias("invoice_line_id"),
            F.lit(None).cast("long").alias("invoice_id"),
            F.lit(None).cast("long").alias("invoice_structure_id"),
            F.lit(None).cast("long").alias("n"),
            "scheduled",
            zero.alias("invoiced"),
            zero.alias("paid"),
        )
    )
    return invoiced.unionByName(uninvoiced)


def scope_to_structure(detail: DataFrame, structure_id: int | None) -> DataFrame:
    """Ledger rows as seen by one structure: invoiced by it, or uninvoiced on its orders."""
    return _structure_test(detail, structure_id)


def order_year_ledger(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES,
                      scoped: DataFrame | None = None) -> DataFrame:
    """The ledger of one fiscal year: one row per (order_id, invoice_line_id)."""
    detail = ledger_detail(t, [year], codes, scoped, structure_id).where(F.col("fiscal_year") == year)
    return detail.select(*LEDGER_COLUMNS)


def allocate_single(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Ledger rows of invoice lines billing a single in-scope instalment (m = n = 1)."""
    detail = ledger_detail(t, [year], codes, structure_id=structure_id)
    return detail.where(F.col("n") == 1).select(*LEDGER_COLUMNS)


def allocate_multi(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Ledger rows of invoice lines billing several in-scope instalments, shared by instalment count."""
    detail = ledger_detail(t, [year], codes, structure_id=structure_id)
    return detail.where(F.col("n") > 1).select(*LEDGER_COLUMNS)


def uninvoiced_schedule(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Per order, the scheduled amount of the year that no invoice covers; invoiced and paid are 0."""
    detail = ledger_detail(t, [year], codes, structure_id=structure_id)
    return detail.where(F.col("invoice_line_id").isNull()).select(*LEDGER_COLUMNS)


def ledger_all_years(t: Tables, codes: Codes = CODES) -> DataFrame:
    """The ledger of every non-NULL fiscal year at once, no structure test."""
    return ledger_detail(t, None, codes).select("fiscal_year", *LEDGER_COLUMNS)


def ledger_by_instalment(t: Tables, year: int, structure_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Each in-scope instalment of the year with its share of the scheduled, invoiced and paid amounts.

    Instalments on one invoice line share its amounts equally. Summed per order and line, the shares are
    the ledger's row, but for rounding.
    """
    rows = instalments_in_scope(t, year, structure_id, codes)
    zero = F.lit(0).cast(LEDGER_MONEY)
    columns = ["instalment_id", "order_id", "order_line_id", "invoice_id", "invoice_line_id", "amount"]
    invoiced = rows.where(F.col("invoice_line_id").isNotNull())
    counts = invoiced.groupBy("invoice_line_id").agg(F.count(F.lit(1)).alias("n"))
    facts = billing_line_facts(t, codes, structure_id).drop("invoice_id", "invoice_structure_id").join(counts, "invoice_line_id")
    n, k, L = (F.col(c) for c in ("n", "k", "L"))
    shared = invoiced.join(facts, "invoice_line_id").select(
        *columns,
        to_ledger_money(k * F.col("amount")).alias("scheduled"),
        share(k * F.col("T") + F.col("C"), n).alias("invoiced"),
        share(k * F.col("P") + F.col("C"), n * L).alias("paid"),
    )
    uninvoiced = rows.where(F.col("invoice_line_id").isNull()).select(
        *columns, to_ledger_money(F.col("amount")).alias("scheduled"), zero.alias("invoiced"), zero.alias("paid")
    )
    return shared.unionByName(uninvoiced)
