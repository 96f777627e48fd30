"""The yearly order report: each live order of the period with its details and amounts.

The report lists, per order and fiscal year, product classification, course,
customer and attribute details, and the scheduled, invoiced and paid amounts
of the year from the ledger.

Row semantics are those the finance team's figures rely on. An order is combined with every
classification row of its product and with every row of attributes 34, 35, 43
and 33 (NULL when absent); combinations whose period does not enclose the
year are dropped; combinations with equal visible values merge, and each
merged row carries the order's ledger sums times the number of combinations
that formed it.

Plan shape: instead of emitting every combination and grouping 35 columns,
identical attribute rows are first counted per order (all attributes in one
pass), so each output row is formed once and the multiplier is the
product of the counts. The ledger is summed per order before it is joined.
Bounded reference tables are broadcast; the party table, which grows with the
business, is joined by shuffle and reused for served, billed and author roles.
One builder serves one unit, a user's units, or every unit at once, for any
set of years, so batch reports are one Spark job rather than a loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import code_id_text, contract_amount, period_date
from ordercash.operators.attributes import attribute_rows, domain_texts, period_year_span
from ordercash.operators.courses import link_summary, linked_courses
from ordercash.operators.documents import is_live, status_labels, structure_codes, user_structures
from ordercash.operators.joins import left_join_on_nullable
from ordercash.operators.ledger import ledger_detail
from ordercash.operators.parties import attach_parties, author_names
from ordercash.operators.products import CLASS_COLUMNS, classify_products
from ordercash.sources.tables import Tables

REPORT_COLUMNS = (
    "CODE_STRUCTURE", "ANNEE", "CODE_FAMILLE", "LIB_FAMILLE", "CODE_SS_FAM", "LIB_SS_FAMILLE", "CODE_PRODUIT",
    "CODE_TYPOLOGIE_PRODUIT", "TYPOLOGIE_PRODUIT", "ACTION", "LIB_ACTION", "MODALITE_APP", "CODE_LIEU_ACTION",
    "LIEU_ACTION", "NB_INS", "REF_COMMANDE", "VERSION", "LIB_COMMANDE", "ETAT_COMMANDE", "REF_INT", "REF_EXT",
    "AUTEUR", "DATE_DEB", "DATE_FIN", "CLIENT_CAT", "CLIENT_SIRET", "CLIENT_NOM", "SUBRO", "TIERS_CAT",
    "TIERS_SIRET", "TIERS_NOM", "MONTANT_MARCHE", "DOMAINE_ACT", "MONTANT_TOTAL", "MONTANT_ECH_EX",
    "MONTANT_FACTURE_EX", "MONTANT_REGLE_EX",
)


def sort_keys() -> tuple[F.Column, F.Column]:
    """Report order: product code, then order reference, ascending by code point, NULLs first."""
    return F.col("CODE_PRODUIT").asc_nulls_first(), F.col("REF_COMMANDE").asc_nulls_first()


ONE_UNIT, USER_UNITS, EVERY_UNIT = "unit", "user", "every"


def _scope_mode(structure_id: int | None, user_id: int | None) -> str:
    if structure_id is not None:
        return ONE_UNIT
    if user_id is None:
        raise ValueError("give a structure, or a user whose units the report covers")
    return USER_UNITS


def candidate_orders(t: Tables, mode: str, structure_id: int | None = None, user_id: int | None = None,
                     codes: Codes = CODES) -> DataFrame:
    """Enabled, live orders of the scope whose main product exists; filters reach the scan."""
    docs = t.trade_doc.where(
        (F.col("doc_type") == codes.order_type) & (F.col("disabled") == 0) & is_live(F.col("status_id"), codes)
    )
    if mode == ONE_UNIT:
        docs = docs.where(F.col("structure_id") == structure_id)
    elif mode == USER_UNITS:
        docs = docs.join(user_structures(t, user_id), "structure_id", "left_semi")
    else:
        docs = docs.join(t.dim("org_unit").select("structure_id"), "structure_id", "left_semi")
    products = t.dim("product").select("product_id")
    return docs.join(products, "product_id", "left_semi").withColumnRenamed("doc_id", "order_id")


def orders_in_scope(t: Tables, year: int, structure_id: int | None = None, user_id: int | None = None,
                    codes: Codes = CODES) -> DataFrame:
    """Enabled, live orders of the unit (or the user's units) whose period touches ``year``.

    The product and both parties must exist, and some pair of start and end
    attribute rows must satisfy ``year(start) <= year <= year(end)``.
    """
    mode = _scope_mode(structure_id, user_id)
    orders = candidate_orders(t, mode, structure_id, user_id, codes)
    spans = period_year_span(t, codes, orders.select(F.col("order_id").alias("entity_id"))).where(
        (F.col("first_start_year") <= year) & (F.col("last_end_year") >= year)
    ).withColumnRenamed("entity_id", "order_id")
    parties = t.party.select("party_id")
    return (
        orders.join(spans, "order_id", "left_semi")
        .join(parties.withColumnRenamed("party_id", "billed_id"), "billed_id", "left_semi")
        .join(parties.withColumnRenamed("party_id", "served_id"), "served_id", "left_semi")
        .select("order_id", "structure_id")
    )


def _attribute_texts(t: Tables, order_ids: DataFrame, codes: Codes) -> DataFrame:
    """Per order, the distinct texts of 34, 35 and 43 and the distinct domains of 33, each with its row count.

    One pass over the orders' attribute rows gives a row per order with a short list of
    ``text`` and ``copies`` for each attribute.
    """
    attribute, value = F.col("attribute_id"), F.col("value")
    is_domain = attribute == codes.domain_attribute
    rows = attribute_rows(t, codes.report_attributes).join(
        order_ids.select(F.col("order_id").alias("entity_id")), "entity_id", "left_semi"
    )
    counted = (
        rows.withColumn("domain_id", F.when(is_domain, code_id_text(value)))
        .join(domain_texts(t), "domain_id", "left")
        .groupBy("entity_id", "attribute_id", F.when(is_domain, F.col("DOMAINE_ACT")).otherwise(value).alias("text"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )

    def texts(attribute_id: int, name: str) -> F.Column:
        return F.collect_list(F.when(attribute == attribute_id, F.struct("text", "copies"))).alias(name)

    return counted.groupBy(F.col("entity_id").alias("order_id")).agg(
        texts(codes.start_attribute, "start_text"),
        texts(codes.end_attribute, "end_text"),
        texts(codes.amount_attribute, "amount_text"),
        texts(codes.domain_attribute, "DOMAINE_ACT"),
    )


def _each_text(combos: DataFrame, name: str) -> DataFrame:
    """One row for each text in the list ``name``, with its count in ``<name>_n``; NULL and 1 when there is none."""
    each = combos.withColumn("_each", F.explode_outer(name))
    return each.withColumns({name: F.col("_each.text"), f"{name}_n": F.coalesce("_each.copies", F.lit(1))}).drop("_each")


def _ledger_per_order(t: Tables, years: list[int], mode: str, structure_id: int | None, codes: Codes) -> DataFrame:
    detail = ledger_detail(t, years, codes, structure_id=structure_id if mode == ONE_UNIT else None)
    if mode == EVERY_UNIT:
        own = F.col("invoice_line_id").isNull() | (F.col("invoice_structure_id") == F.col("order_structure_id"))
        detail = detail.where(own)
    return detail.groupBy(F.col("fiscal_year").alias("year"), "order_id").agg(
        F.sum("scheduled").alias("sum_scheduled"),
        F.sum("invoiced").alias("sum_invoiced"),
        F.sum("paid").alias("sum_paid"),
    )


def report_rows(t: Tables, years: Iterable[int], mode: str, structure_id: int | None = None,
                user_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Report rows of ``years`` for one scope, unsorted, with ``year`` and ``scope_structure_id``."""
    years = sorted(set(int(y) for y in years))
    candidates = candidate_orders(t, mode, structure_id, user_id, codes)
    orders = candidates.select(
        "order_id", "structure_id", "product_id", "author_id", "billed_id", "served_id", "status_id",
        "reference", "version", "subject", "internal_ref", "external_ref", "total",
    )
    orders = attach_parties(left_join_on_nullable(orders, author_names(t, codes), "author_id"), t, codes)
    combos = orders.join(_attribute_texts(t, candidates.select("order_id"), codes), "order_id", "left")
    for name in ("start_text", "end_text", "amount_text", "DOMAINE_ACT"):
        combos = _each_text(combos, name)

    combos = combos.withColumn("DATE_DEB", period_date(F.col("start_text"))).withColumn(
        "DATE_FIN", period_date(F.col("end_text"))
    )
    lo = F.greatest(F.year("DATE_DEB"), F.lit(years[0]))
    hi = F.least(F.year("DATE_FIN"), F.lit(years[-1]))
    known = F.col("DATE_DEB").isNotNull() & F.col("DATE_FIN").isNotNull()
    span = F.when(known & (lo <= hi), F.sequence(lo, hi))
    combos = combos.withColumn("year", F.explode(span)).where(F.col("year").isin(*years))

    classes = t.bounded_by(classify_products(t), "product")
    combos = combos.join(classes, "product_id")
    multiplier = (
        F.col("link_count") * F.col("start_text_n") * F.col("end_text_n") * F.col("amount_text_n") * F.col("DOMAINE_ACT_n")
    )

    links = linked_courses(link_summary(t, codes, candidates.select(F.col("order_id").alias("doc_id"))), t)
    ledger = _ledger_per_order(t, years, mode, structure_id, codes)

    rows = (
        combos.join(ledger, ["year", "order_id"], "left")
        .join(links.withColumnRenamed("doc_id", "order_id"), "order_id", "left")
        .join(status_labels(t), "status_id", "left")
        .join(structure_codes(t), "structure_id", "left")
    )
    return rows.select(
        F.col("structure_id").alias("scope_structure_id"),
        "year",
        "order_id",
        "CODE_STRUCTURE",
        F.col("year").cast("string").alias("ANNEE"),
        *CLASS_COLUMNS,
        "CODE_PRODUIT",
        "CODE_TYPOLOGIE_PRODUIT",
        "TYPOLOGIE_PRODUIT",
        "ACTION",
        "LIB_ACTION",
        "MODALITE_APP",
        "CODE_LIEU_ACTION",
        "LIEU_ACTION",
        F.coalesce(F.col("enrolments"), F.lit(0)).cast("long").alias("NB_INS"),
        F.col("reference").alias("REF_COMMANDE"),
        F.col("version").alias("VERSION"),
        F.col("subject").alias("LIB_COMMANDE"),
        "ETAT_COMMANDE",
        F.col("internal_ref").alias("REF_INT"),
        F.col("external_ref").alias("REF_EXT"),
        "AUTEUR",
        "DATE_DEB",
        "DATE_FIN",
        "CLIENT_CAT",
        "CLIENT_SIRET",
        "CLIENT_NOM",
        "SUBRO",
        "TIERS_CAT",
        "TIERS_SIRET",
        "TIERS_NOM",
        contract_amount(F.col("amount_text")).alias("MONTANT_MARCHE"),
        "DOMAINE_ACT",
        F.col("total").alias("MONTANT_TOTAL"),
        (F.col("sum_scheduled") * multiplier).cast("decimal(38,6)").alias("MONTANT_ECH_EX"),
        (F.col("sum_invoiced") * multiplier).cast("decimal(38,6)").alias("MONTANT_FACTURE_EX"),
        (F.col("sum_paid") * multiplier).cast("decimal(38,6)").alias("MONTANT_REGLE_EX"),
    )


def order_report(t: Tables, year: int, structure_id: int | None = None, user_id: int | None = None,
                 codes: Codes = CODES) -> DataFrame:
    """The report of one year for one unit, or for a user's units when no unit is given.

    With a unit, the ledger keeps only instalments that unit invoiced (or, when
    uninvoiced, that belong to its orders); with a
    user, the ledger covers every unit and only the order list is restricted.
    Rows are ordered by product code then order reference, NULLs first.
    """
    mode = _scope_mode(structure_id, user_id)
    return report_rows(t, [year], mode, structure_id, user_id, codes).select(*REPORT_COLUMNS).orderBy(*sort_keys())


def order_report_for_user(t: Tables, year: int, user_id: int, codes: Codes = CODES) -> DataFrame:
    """The report of one year over every unit the user may see."""
    return order_report(t, year, None, user_id, codes)
