"""Totals of the yearly report with subtotals, each order counted once.

The report repeats an order for each family of its product and each set of its
attributes, so its rows can't be added up. These totals start from the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.attributes import order_docs
from ordercash.operators.courses import order_enrolment_count
from ordercash.operators.documents import structure_codes
from ordercash.operators.ledger import ledger_detail
from ordercash.operators.parties import party_profile
from ordercash.operators.products import product_theme
from ordercash.plans.report import orders_in_scope
from ordercash.sources.tables import Tables

LEVELS = ("CODE_STRUCTURE", "TYPOLOGIE_PRODUIT", "TIERS_CAT")


def report_totals(t: Tables, year: int, user_id: int, codes: Codes = CODES) -> DataFrame:
    """Orders, enrolments and ledger amounts of a user's units: in all (level 0), by unit, product theme and payer category."""
    amounts = ledger_detail(t, [year], codes).groupBy("order_id").agg(
        F.sum("scheduled").alias("scheduled"), F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid")
    )
    payers = party_profile(t, codes).select(F.col("party_id").alias("billed_id"), F.col("category").alias("TIERS_CAT"))
    orders = (
        orders_in_scope(t, year, None, user_id, codes)
        .join(order_docs(t, codes).select("order_id", "product_id", "billed_id"), "order_id")
        .join(payers, "billed_id")
        .join(t.bounded_by(product_theme(t), "product").select("product_id", "TYPOLOGIE_PRODUIT"), "product_id")
        .join(structure_codes(t), "structure_id", "left")
        .join(order_enrolment_count(t, codes), "order_id")
        .join(amounts, "order_id", "left")
    )
    sums = orders.rollup(*LEVELS).agg(
        (F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("NB_INS").alias("NB_INS"),
        F.sum("scheduled").cast("decimal(38,6)").alias("MONTANT_ECH_EX"),
        F.sum("invoiced").cast("decimal(38,6)").alias("MONTANT_FACTURE_EX"),
        F.sum("paid").cast("decimal(38,6)").alias("MONTANT_REGLE_EX"),
    )
    return sums.select("level", *LEVELS, "orders", "NB_INS", "MONTANT_ECH_EX", "MONTANT_FACTURE_EX", "MONTANT_REGLE_EX")
