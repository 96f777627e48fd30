"""Filters and projections over trade documents, and who may see which unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.attributes import order_docs
from ordercash.sources.tables import Tables

SCAN_COLUMNS = ("doc_id", "doc_type", "status_id", "structure_id", "disabled", "total", "paid", "created_at")


def scan_table(t: Tables, columns: tuple[str, ...] = SCAN_COLUMNS) -> DataFrame:
    """Chosen columns of the document table exactly as stored."""
    return t.trade_doc.select(*columns)


def is_live(status: F.Column, codes: Codes = CODES) -> F.Column:
    """Status set and neither replaced by an amendment nor abandoned (NULL fails)."""
    return status.isNotNull() & ~status.isin(*codes.excluded_statuses)


def live_documents(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Documents of any type whose status is live."""
    return t.trade_doc.where(is_live(F.col("status_id"), codes)).select("doc_id", "doc_type", "status_id")


def enabled_orders(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Order documents whose disabled flag is 0 (NULL fails); any status."""
    return t.trade_doc.where((F.col("doc_type") == codes.order_type) & (F.col("disabled") == 0)).select(
        "doc_id", "status_id", "structure_id"
    )


def documents_of_structure(t: Tables, structure_id: int | None) -> DataFrame:
    """Documents of one unit, or every document when no unit is given."""
    docs = t.trade_doc
    if structure_id is not None:
        docs = docs.where(F.col("structure_id") == structure_id)
    return docs.select("doc_id", "doc_type", "structure_id")


def project_alias(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Order header fields under their report names, values unchanged."""
    return order_docs(t, codes).select(
        "order_id",
        F.col("reference").alias("REF_COMMANDE"),
        F.col("version").alias("VERSION"),
        F.col("subject").alias("LIB_COMMANDE"),
        F.col("internal_ref").alias("REF_INT"),
        F.col("external_ref").alias("REF_EXT"),
        F.col("total").alias("MONTANT_TOTAL"),
    )


def status_labels(t: Tables) -> DataFrame:
    """(status_id, ETAT_COMMANDE) from the code list."""
    return t.dim("code_list").select(F.col("code_id").alias("status_id"), F.col("label").alias("ETAT_COMMANDE"))


def order_status_label(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each order's status id and label; NULL label for a NULL or unknown status."""
    return (
        order_docs(t, codes)
        .select("order_id", "status_id")
        .join(status_labels(t), "status_id", "left")
        .select("order_id", "status_id", "ETAT_COMMANDE")
    )


def structure_codes(t: Tables) -> DataFrame:
    """(structure_id, CODE_STRUCTURE) of every unit."""
    return t.dim("org_unit").select("structure_id", F.col("code").alias("CODE_STRUCTURE"))


def order_structure_code(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Code of each order's unit; NULL for a NULL or unknown unit."""
    return (
        order_docs(t, codes)
        .select("order_id", "structure_id")
        .join(structure_codes(t), "structure_id", "left")
        .select("order_id", "CODE_STRUCTURE")
    )


def user_structures(t: Tables, user_id: int) -> DataFrame:
    """Units whose viewer list names the user at least once; NULL or empty lists name nobody."""
    return t.dim("org_unit").where(F.array_contains("viewer_ids", F.lit(user_id))).select("structure_id")


def orders_visible_to_user(t: Tables, user_id: int, codes: Codes = CODES) -> DataFrame:
    """Orders (any status) of the units the user may see."""
    units = user_structures(t, user_id)
    return (
        order_docs(t, codes)
        .select("order_id", "structure_id")
        .join(units, "structure_id", "left_semi")
        .select("order_id", "structure_id")
    )
