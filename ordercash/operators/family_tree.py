"""Ledger totals for product families, each with everything below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.ledger import ledger_detail
from ordercash.operators.totals import AMOUNTS
from ordercash.sources.tables import Tables
from ordercash.sources.working import materialise


def families_above(t: Tables) -> DataFrame:
    """Each family with itself and all families above it, at any distance: (family_id, above_id).

    Every pass joins the pairs with themselves, which doubles the distance they span, until none is new.
    So parents that form a loop end it too: they are above each other.
    """
    families = t.family.select("family_id").distinct()
    parents = t.family.select("family_id", F.col("parent_id").alias("above_id"))
    known = parents.join(families.withColumnRenamed("family_id", "above_id"), "above_id", "left_semi").select("family_id", "above_id")
    pairs = materialise(known.unionByName(families.withColumn("above_id", F.col("family_id"))).distinct(), "families")
    before, now = 0, pairs.count()
    while now > before:
        upper = pairs.toDF("above_id", "top_id")
        further = pairs.join(upper, "above_id").select("family_id", F.col("top_id").alias("above_id"))
        pairs = materialise(further.distinct(), "families")
        before, now = now, pairs.count()
    return pairs


def family_tree_totals(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Orders, scheduled, invoiced and paid per fiscal year and family, with all that lies below the family.

    A product counts once for a family, however many ways lead there. Families overlap, so their rows don't
    add up to the ledger. The ledger is summed per product first: an order has one product, so its orders can
    be added up, and only a few rows per product meet the families.
    """
    orders = ledger_detail(t, None, codes).groupBy("fiscal_year", "order_id").agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    product = t.trade_doc.select(F.col("doc_id").alias("order_id"), "product_id").filter("product_id IS NOT NULL")
    sums = [F.count(F.lit(1)).alias("orders"), *(F.sum(a).alias(a) for a in AMOUNTS)]
    products = orders.join(product, "order_id").groupBy("fiscal_year", "product_id").agg(*sums)
    links = t.product.select("product_id", F.explode("family_ids").alias("family_id")).join(families_above(t), "family_id")
    links = links.select("product_id", F.col("above_id").alias("family_id")).distinct()
    totals = products.join(links, "product_id").groupBy("fiscal_year", "family_id")
    totals = totals.agg(F.sum("orders").alias("orders"), *(F.sum(a).cast("decimal(38,6)").alias(a) for a in AMOUNTS))
    return totals.join(t.dim("family").select("family_id", "code"), "family_id").select("fiscal_year", "family_id", "code", "orders", *AMOUNTS)
