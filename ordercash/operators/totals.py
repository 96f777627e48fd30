"""Roll-ups of the all-years ledger: per unit, per billed party, per order.

Each roll-up aggregates with map-side partial sums, so a unit holding a third
of all documents, or a funder billed for a tenth of the orders, reaches the
shuffle as one partial row per task rather than as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.attributes import order_docs
from ordercash.operators.ledger import ledger_detail
from ordercash.sources.tables import Tables

AMOUNTS = ("scheduled", "invoiced", "paid")


def _sums() -> list:
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum("scheduled").alias("scheduled"),
        F.sum("invoiced").alias("invoiced"),
        F.sum("paid").alias("paid"),
    ]


def structure_year_totals(t: Tables, codes: Codes = CODES, ledger: DataFrame | None = None) -> DataFrame:
    """Scheduled, invoiced and paid per fiscal year and the order's own unit."""
    detail = ledger if ledger is not None else ledger_detail(t, None, codes)
    return detail.groupBy("fiscal_year", F.col("order_structure_id").alias("structure_id")).agg(*_sums())


def billed_party_year_totals(t: Tables, codes: Codes = CODES, ledger: DataFrame | None = None) -> DataFrame:
    """Scheduled, invoiced and paid per fiscal year and the party billed for the order."""
    detail = ledger if ledger is not None else ledger_detail(t, None, codes)
    billed = order_docs(t, codes).select("order_id", "billed_id")
    return detail.join(billed, "order_id").groupBy("fiscal_year", "billed_id").agg(*_sums())


def order_lifetime_amounts(t: Tables, codes: Codes = CODES, ledger: DataFrame | None = None) -> DataFrame:
    """Each order's amounts summed over all fiscal years, next to its total."""
    detail = ledger if ledger is not None else ledger_detail(t, None, codes)
    per_order = detail.groupBy("order_id").agg(
        F.count_distinct("fiscal_year").alias("years"),
        F.sum("scheduled").alias("scheduled"),
        F.sum("invoiced").alias("invoiced"),
        F.sum("paid").alias("paid"),
    )
    totals = order_docs(t, codes).select("order_id", "total")
    return per_order.join(totals, "order_id").select("order_id", "total", "years", "scheduled", "invoiced", "paid")


def cross_unit_invoicing(t: Tables, codes: Codes = CODES, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger amounts that one unit's invoices carry for another unit's orders, per fiscal year.

    A one-unit report leaves these amounts out of the order's own unit (they
    follow the invoice), so this shows, per (fiscal_year, order unit, invoicing
    unit), how many orders and invoice lines cross units and for how much.
    A NULL unit on either side counts as a unit of its own.
    """
    detail = ledger if ledger is not None else ledger_detail(t, None, codes)
    crossing = detail.where(
        F.col("invoice_line_id").isNotNull() & ~F.col("order_structure_id").eqNullSafe(F.col("invoice_structure_id"))
    )
    return crossing.groupBy("fiscal_year", "order_structure_id", "invoice_structure_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("invoice_line_id").alias("invoice_lines"),
        F.sum("scheduled").alias("scheduled"),
        F.sum("invoiced").alias("invoiced"),
        F.sum("paid").alias("paid"),
    )


def amounts_of(side: str, here: Column) -> list[Column]:
    """The sums of an order's ledger rows ``here``: 0 without such rows, NULL if they have no known value."""
    none = F.count_if(here) == 0
    return [
        F.when(none, F.lit(0)).otherwise(F.sum(F.when(here, F.col(a)))).cast("decimal(38,6)").alias(f"{a}_{side}") for a in AMOUNTS
    ]


def changes(per_order: DataFrame, first: str, second: str) -> DataFrame:
    """Each order's amounts on two sides, as ``amounts_of`` names them, with the change from the first to the second."""
    change = [(F.col(f"{a}_{second}") - F.col(f"{a}_{first}")).cast("decimal(38,6)").alias(f"{a}_change") for a in AMOUNTS]
    return per_order.select("*", *change).select(
        "order_id", "structure_id", *(f"{a}_{c}" for a in AMOUNTS for c in (first, second, "change"))
    )


def order_year_movements(t: Tables, from_year: int, to_year: int, codes: Codes = CODES) -> DataFrame:
    """Each order's amounts in two fiscal years and the change, for orders with a ledger row in either."""
    year = F.col("fiscal_year")
    per_order = ledger_detail(t, [from_year, to_year], codes).groupBy("order_id", F.col("order_structure_id").alias("structure_id"))
    return changes(per_order.agg(*amounts_of("from", year == from_year), *amounts_of("to", year == to_year)), "from", "to")
