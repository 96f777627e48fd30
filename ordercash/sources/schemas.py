"""Declared schemas of the twelve source tables.

Money is ``decimal(18,2)``, timestamps carry no time zone, ids are 64-bit.
``NOT_NULL`` lists the columns each table promises never to leave empty; the
snapshot loader quarantines rows that break that promise.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADE_DOC = _struct(
    ("doc_id", LongType()),
    ("doc_type", LongType()),
    ("status_id", LongType()),
    ("structure_id", LongType()),
    ("disabled", IntegerType()),
    ("product_id", LongType()),
    ("author_id", LongType()),
    ("billed_id", LongType()),
    ("served_id", LongType()),
    ("reference", StringType()),
    ("version", IntegerType()),
    ("subject", StringType()),
    ("internal_ref", StringType()),
    ("external_ref", StringType()),
    ("total", MONEY),
    ("paid", MONEY),
    ("created_at", TimestampNTZType()),
)

TRADE_LINE = _struct(
    ("line_id", LongType()),
    ("doc_id", LongType()),
    ("source_line_id", LongType()),
    ("product_id", LongType()),
    ("total", MONEY),
)

INSTALMENT = _struct(
    ("instalment_id", LongType()),
    ("order_line_id", LongType()),
    ("invoice_line_id", LongType()),
    ("amount", MONEY),
    ("starts_at", TimestampNTZType()),
    ("due_at", TimestampNTZType()),
)

ATTRIBUTE_VALUE = _struct(
    ("entity_id", LongType()),
    ("attribute_id", LongType()),
    ("value", StringType()),
)

DOC_LINK = _struct(
    ("doc_id", LongType()),
    ("link_type", StringType()),
    ("course_id", LongType()),
    ("enrolment_id", LongType()),
    ("linked_at", TimestampNTZType()),
)

PARTY = _struct(
    ("party_id", LongType()),
    ("company", _struct(("name", StringType()), ("siret", StringType()), ("category_id", LongType()))),
    ("person", _struct(("name", StringType()), ("first_name", StringType()))),
)

ORG_UNIT = _struct(
    ("structure_id", LongType()),
    ("code", StringType()),
    ("label", StringType()),
    ("viewer_ids", ArrayType(LongType(), True)),
)

PRODUCT = _struct(
    ("product_id", LongType()),
    ("code", StringType()),
    ("label", StringType()),
    ("theme_id", LongType()),
    ("family_ids", ArrayType(LongType(), True)),
)

FAMILY = _struct(
    ("family_id", LongType()),
    ("parent_id", LongType()),
    ("code", StringType()),
    ("label", StringType()),
)

COURSE = _struct(
    ("course_id", LongType()),
    ("reference", StringType()),
    ("title", StringType()),
    ("mode_id", LongType()),
    ("place_id", LongType()),
)

PLACE = _struct(
    ("place_id", LongType()),
    ("code", StringType()),
    ("label", StringType()),
)

CODE_LIST = _struct(
    ("code_id", LongType()),
    ("list_name", StringType()),
    ("code", StringType()),
    ("label", StringType()),
    ("text1", StringType()),
)

PARTY_IMPORT = PARTY

DRAFT_LINE = _struct(
    ("draft_line_id", LongType()),
    ("doc_id", LongType()),
    ("product_id", LongType()),
    ("total", MONEY),
)

# Arrives as a stream of appended rows.
INSTALMENT_EVENT = _struct(
    ("event_id", LongType()),
    ("instalment_id", LongType()),
    ("kind", StringType()),
    ("due_at", TimestampNTZType()),
    ("happened_at", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "trade_doc": TRADE_DOC,
    "trade_line": TRADE_LINE,
    "instalment": INSTALMENT,
    "attribute_value": ATTRIBUTE_VALUE,
    "doc_link": DOC_LINK,
    "party": PARTY,
    "org_unit": ORG_UNIT,
    "product": PRODUCT,
    "family": FAMILY,
    "course": COURSE,
    "place": PLACE,
    "code_list": CODE_LIST,
}

# Tables that wait to be taken into the books; snapshots don't hold them.
PENDING_SCHEMAS: dict[str, StructType] = {
    "party_import": PARTY_IMPORT,
    "draft_line": DRAFT_LINE,
}

# Columns each table promises never to hold NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "trade_doc": ("created_at", "doc_id", "doc_type", "reference"),
    "trade_line": ("doc_id", "line_id"),
    "instalment": ("instalment_id", "order_line_id"),
    "attribute_value": ("attribute_id", "entity_id"),
    "doc_link": ("doc_id", "link_type", "linked_at"),
    "party": ("party_id",),
    "org_unit": ("code", "structure_id"),
    "product": ("code", "product_id"),
    "family": ("code", "family_id"),
    "course": ("course_id", "reference"),
    "place": ("code", "place_id"),
    "code_list": ("code", "code_id", "label", "list_name"),
}

# Reference tables keep a fixed size however large the business grows; the
# bound is the largest row count they may hold before a broadcast is refused.
REFERENCE_TABLES: dict[str, int] = {
    "org_unit": 10_000,
    "product": 1_000_000,
    "family": 100_000,
    "course": 1_000_000,
    "place": 100_000,
    "code_list": 100_000,
}
