"""Custom attributes of documents, stored as text and typed here.

Attribute 34 and 35 hold the start and end of an order's contract period, 43
its contract amount and 33 its activity domain as a code-list id. The texts are
messy (several date layouts, decimal commas, padding, junk); the typing rules
live in ``ordercash.functions.expressions`` and are applied as column
expressions over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import (
    clean_text,
    code_id_readable,
    code_id_text,
    contract_amount,
    contract_amount_readable,
    period_date,
    period_date_readable,
)
from ordercash.sources.tables import Tables


def attribute_rows(t: Tables, attribute_ids: Iterable[int]) -> DataFrame:
    """Rows of the given attributes; the id filter reaches the Parquet scan."""
    return t.attribute_value.where(F.col("attribute_id").isin(*list(attribute_ids)))


def attribute_dates_typed(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Every period-attribute row with its text read as a timestamp (repeats kept)."""
    rows = attribute_rows(t, [codes.start_attribute, codes.end_attribute])
    return rows.select("entity_id", "attribute_id", "value", period_date(F.col("value")).alias("typed"))


def contract_amount_typed(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Every contract-amount row with its text read as ``decimal(12,2)`` (repeats kept)."""
    rows = attribute_rows(t, [codes.amount_attribute])
    return rows.select("entity_id", "value", contract_amount(F.col("value")).alias("amount"))


def domain_texts(t: Tables) -> DataFrame:
    """Activity-domain lookup: (domain_id, DOMAINE_ACT) from the code list's text1."""
    return t.dim("code_list").select(F.col("code_id").alias("domain_id"), F.col("text1").alias("DOMAINE_ACT"))


def typed_attributes(t: Tables, codes: Codes = CODES, entities: DataFrame | None = None) -> DataFrame:
    """One row per entity with its four report attributes typed.

    Texts are trimmed; exact repeats count once; an attribute with two
    different texts for one entity is NULL and sets ``conflict``. All four
    attributes come out of a single aggregation, so the table is shuffled once.
    With ``entities`` (a frame of ``entity_id``), only their rows are typed.
    """
    ids = {
        "start": codes.start_attribute,
        "end": codes.end_attribute,
        "amount": codes.amount_attribute,
        "domain": codes.domain_attribute,
    }
    rows = attribute_rows(t, ids.values())
    if entities is not None:
        rows = rows.join(entities.select("entity_id"), "entity_id", "left_semi")
    rows = rows.select("entity_id", "attribute_id", clean_text(F.col("value")).alias("text"))
    aggs = []
    for key, attribute in ids.items():
        text = F.when(F.col("attribute_id") == attribute, F.col("text"))
        aggs += [F.min(text).alias(f"{key}_lo"), F.max(text).alias(f"{key}_hi")]
    per_entity = rows.groupBy("entity_id").agg(*aggs)

    def single(key: str):
        return F.when(F.col(f"{key}_lo") == F.col(f"{key}_hi"), F.col(f"{key}_lo"))

    conflict = F.lit(False)
    for key in ids:
        conflict = conflict | F.coalesce(F.col(f"{key}_lo") != F.col(f"{key}_hi"), F.lit(False))
    typed = per_entity.select(
        "entity_id",
        period_date(single("start")).alias("starts_at"),
        period_date(single("end")).alias("ends_at"),
        contract_amount(single("amount")).alias("contract_amount"),
        code_id_text(single("domain")).alias("domain_id"),
        conflict.alias("conflict"),
    )
    return typed.join(domain_texts(t), "domain_id", "left").select(
        "entity_id", "starts_at", "ends_at", "contract_amount", F.col("DOMAINE_ACT").alias("domain"), "conflict"
    )


def attribute_parse_failures(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Distinct attribute texts of 33, 34, 35 and 43 that are neither blank nor readable.

    Neither a NULL value nor a readable domain id unknown to the code list is a
    failure. ``copies`` counts identical rows.
    """
    rows = attribute_rows(t, codes.report_attributes)
    attribute = F.col("attribute_id")
    value = F.col("value")
    readable = (
        F.when(attribute.isin(codes.start_attribute, codes.end_attribute), period_date_readable(value))
        .when(attribute == codes.amount_attribute, contract_amount_readable(value))
        .otherwise(code_id_readable(value))
    )
    return (
        rows.where(value.isNotNull() & ~F.coalesce(readable, F.lit(False)))
        .groupBy("entity_id", "attribute_id", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def order_docs(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Order documents (any status or flag) as (order_id, ...all header columns)."""
    return t.trade_doc.where(F.col("doc_type") == codes.order_type).withColumnRenamed("doc_id", "order_id")


def order_attribute_rows(t: Tables, attribute_id: int, codes: Codes = CODES) -> DataFrame:
    """Each order with every row of one attribute (repeats multiply); NULL value when it has none."""
    values = attribute_rows(t, [attribute_id]).select(F.col("entity_id").alias("order_id"), "value")
    return order_docs(t, codes).select("order_id").join(values, "order_id", "left")


def order_activity_domain(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Activity-domain rows of orders with the code-list text they name (repeats kept)."""
    rows = attribute_rows(t, [codes.domain_attribute]).select(F.col("entity_id").alias("order_id"), "value")
    orders = order_docs(t, codes).select("order_id")
    return (
        rows.join(orders, "order_id", "left_semi")
        .withColumn("domain_id", code_id_text(F.col("value")))
        .join(domain_texts(t), "domain_id", "left")
        .select("order_id", "value", "domain_id", "DOMAINE_ACT")
    )


def orders_period_touching_year(t: Tables, year: int, codes: Codes = CODES) -> DataFrame:
    """Orders whose typed period (conflicts and unreadable texts are NULL) encloses ``year``."""
    orders = order_docs(t, codes).select(F.col("order_id").alias("entity_id"))
    typed = typed_attributes(t, codes, orders).where(
        F.col("starts_at").isNotNull()
        & F.col("ends_at").isNotNull()
        & (F.year("starts_at") <= year)
        & (F.year("ends_at") >= year)
    )
    return typed.select(F.col("entity_id").alias("order_id"), "starts_at", "ends_at")


def period_year_span(t: Tables, codes: Codes = CODES, entities: DataFrame | None = None) -> DataFrame:
    """Per entity, the earliest start year and the latest end year over its period rows.

    An order's period touches year Y through some (start row, end row) pair
    exactly when ``first_start_year <= Y <= last_end_year``, because the two
    halves of the test are independent; this avoids pairing rows. With
    ``entities`` (a frame of ``entity_id``), only their rows are aggregated.
    """
    rows = attribute_rows(t, [codes.start_attribute, codes.end_attribute])
    if entities is not None:
        rows = rows.join(entities.select("entity_id"), "entity_id", "left_semi")
    typed_year = F.year(period_date(F.col("value")))
    attribute = F.col("attribute_id")
    return rows.groupBy("entity_id").agg(
        F.min(F.when(attribute == codes.start_attribute, typed_year)).alias("first_start_year"),
        F.max(F.when(attribute == codes.end_attribute, typed_year)).alias("last_end_year"),
    )
