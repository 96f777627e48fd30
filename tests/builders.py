"""Small source tables built row by row for hand-worked cases.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
from decimal import Decimal

from ordercash.codes import CODES
from ordercash.sources.schemas import PENDING_SCHEMAS, SCHEMAS
from ordercash.sources.tables import Tables

D = Decimal
ORDER, INVOICE, CREDIT = CODES.order_type, CODES.invoice_type, CODES.credit_note_type
OPEN = 901


def tables(spark, rows: dict[str, list[dict]]) -> Tables:
    """``Tables`` from lists of dict rows; missing columns are NULL, missing tables empty."""
    frames = {}
    for name, schema in (SCHEMAS | PENDING_SCHEMAS).items():
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames=frames)


def order(doc_id, structure=1, status=OPEN, disabled=0, product=500, billed=100, served=100, total="1000.00",
          reference=None):
    return dict(doc_id=doc_id, doc_type=ORDER, status_id=status, structure_id=structure, disabled=disabled,
                product_id=product, author_id=101, billed_id=billed, served_id=served,
                reference=reference or f"C{doc_id}", version=1, subject="Course", internal_ref=f"I{doc_id}",
                external_ref=None, total=D(total), paid=None, created_at=dt.datetime(2023, 6, 1))


def invoice(doc_id, paid, structure=1, doc_type=INVOICE, total=None):
    return dict(doc_id=doc_id, doc_type=doc_type, status_id=OPEN, structure_id=structure, disabled=0,
                billed_id=100, served_id=100, reference=f"F{doc_id}", total=None if total is None else D(total),
                paid=None if paid is None else D(paid), created_at=dt.datetime(2024, 6, 1))


def line(line_id, doc_id, total, source=None):
    return dict(line_id=line_id, doc_id=doc_id, source_line_id=source, product_id=500,
                total=None if total is None else D(total))


def inst(inst_id, order_line, amount, invoice_line=None, due=dt.datetime(2024, 3, 1), start=None):
    return dict(instalment_id=inst_id, order_line_id=order_line, invoice_line_id=invoice_line,
                amount=None if amount is None else D(amount), starts_at=start, due_at=due)


def period(doc_id, start="01/01/2024", end="31/12/2025"):
    rows = []
    if start is not None:
        rows.append(dict(entity_id=doc_id, attribute_id=34, value=start))
    if end is not None:
        rows.append(dict(entity_id=doc_id, attribute_id=35, value=end))
    return rows


def base_rows() -> dict[str, list[dict]]:
    """One live order (doc 1, unit 1) with one family and one single-line invoice (doc 2)."""
    return {
        "org_unit": [
            dict(structure_id=1, code="U1", label="Unit one", viewer_ids=[7]),
            dict(structure_id=2, code="U2", label="Unit two", viewer_ids=[8]),
        ],
        "product": [dict(product_id=500, code="P500", label="Product", theme_id=2000, family_ids=[20])],
        "family": [
            dict(family_id=20, parent_id=21, code="SF20", label="Sub family"),
            dict(family_id=21, parent_id=None, code="F21", label="Family"),
            dict(family_id=22, parent_id=21, code="SF22", label="Other sub family"),
        ],
        "party": [
            dict(party_id=100, company=dict(name="Acme", siret="12345678900011", category_id=4000), person=None),
            dict(party_id=101, company=None, person=dict(name="Martin", first_name="Alex")),
            dict(party_id=102, company=dict(name="Beta", siret=None, category_id=4000), person=None),
        ],
        "code_list": [
            dict(code_id=OPEN, list_name="doc_status", code="O", label="Open"),
            dict(code_id=2000, list_name="theme", code="TH", label="Theme"),
            dict(code_id=4000, list_name="company_category", code="E", label="Employer"),
        ],
        "trade_doc": [order(1), invoice(2, paid="100.00")],
        "trade_line": [line(11, 1, "100.00"), line(21, 2, "100.00")],
        "instalment": [inst(1001, 11, "100.00", invoice_line=21)],
        "attribute_value": period(1),
    }


def variant(**changes) -> dict[str, list[dict]]:
    rows = copy.deepcopy(base_rows())
    rows.update(changes)
    return rows
