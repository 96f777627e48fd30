"""Dimension rules: parties, products, courses, units and attributes, on rows built here."""

from __future__ import annotations

import datetime as dt

from builders import base_rows, tables, variant
from ordercash.operators import attributes, courses, documents, parties, products


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_party_profile_categories(spark):
    rows = base_rows()
    rows["party"] += [
        dict(party_id=103, company=dict(name="Gamma", siret="999", category_id=None), person=None),
        dict(party_id=104, company=None, person=None),
    ]
    got = {r["party_id"]: (r["kind"], r["name"], r["siret"], r["category"])
           for r in parties.party_profile(tables(spark, rows)).collect()}
    assert got[100] == ("company", "Acme", "12345678900011", "E - Employer")
    assert got[101] == ("person", "Martin", "", "5")
    assert got[102] == ("company", "Beta", "", "5")
    assert got[103] == ("company", "Gamma", "999", None)
    assert got[104] == (None, None, "", "5")


def test_subrogation_flag(spark):
    from builders import invoice, order

    rows = variant(trade_doc=[order(1), order(2, billed=102), order(3, billed=999), invoice(9, paid=None)])
    got = _rows(parties.resolve_parties(tables(spark, rows)), "order_id", "SUBRO")
    assert got == [(1, "Non"), (2, "Oui")]


def test_primary_course_null_ranks_first(spark):
    links = [
        dict(doc_id=1, link_type="course", course_id=7, linked_at=dt.datetime(2024, 1, 1)),
        dict(doc_id=1, link_type="course", course_id=3, linked_at=dt.datetime(2024, 1, 1)),
        dict(doc_id=2, link_type="course", course_id=7, linked_at=dt.datetime(2024, 1, 1)),
        dict(doc_id=2, link_type="course", course_id=None, linked_at=dt.datetime(2024, 1, 1)),
        dict(doc_id=3, link_type="enrolment", enrolment_id=5, linked_at=dt.datetime(2024, 1, 1)),
    ]
    rows = variant(doc_link=links, course=[dict(course_id=3, reference="A3", title="Three", mode_id=901, place_id=None)])
    got = _rows(courses.primary_course(tables(spark, rows)), "doc_id", "course_id", "ACTION", "MODALITE_APP")
    assert got == [(1, 3, "A3", "Open"), (2, None, None, None)]


def test_enrolments_count_repeats(spark):
    link = dict(doc_id=1, link_type="enrolment", enrolment_id=5, linked_at=dt.datetime(2024, 1, 1))
    rows = variant(doc_link=[link, dict(link)])
    assert _rows(courses.order_enrolment_count(tables(spark, rows)), "order_id", "NB_INS") == [(1, 2)]


def test_classify_products_merges_identical_links(spark):
    rows = base_rows()
    rows["product"] = [
        dict(product_id=500, code="P500", theme_id=2000, family_ids=[20, 20, 22]),
        dict(product_id=501, code="P501", theme_id=None, family_ids=[]),
        dict(product_id=502, code="P502", theme_id=None, family_ids=None),
        dict(product_id=503, code="P503", theme_id=None, family_ids=[777]),
    ]
    got = _rows(products.classify_products(tables(spark, rows)), "product_id", "CODE_SS_FAM", "CODE_FAMILLE",
                "CODE_TYPOLOGIE_PRODUIT", "link_count")
    assert got == [
        (500, "SF20", "F21", "TH", 2), (500, "SF22", "F21", "TH", 1),
        (501, None, None, None, 1), (502, None, None, None, 1), (503, None, None, None, 1),
    ]


def test_user_structures_ignore_repeats_and_nulls(spark):
    rows = base_rows()
    rows["org_unit"] = [
        dict(structure_id=1, code="U1", viewer_ids=[7, 7]),
        dict(structure_id=2, code="U2", viewer_ids=None),
        dict(structure_id=3, code="U3", viewer_ids=[]),
        dict(structure_id=4, code="U4", viewer_ids=[8, 7]),
    ]
    assert _rows(documents.user_structures(tables(spark, rows), 7), "structure_id") == [(1,), (4,)]


def test_typed_attributes_conflicts(spark):
    rows = variant(attribute_value=[
        dict(entity_id=1, attribute_id=34, value="01/01/2024"),
        dict(entity_id=1, attribute_id=34, value=" 01/01/2024 "),
        dict(entity_id=1, attribute_id=35, value="31/12/2024"),
        dict(entity_id=1, attribute_id=35, value="30/12/2024"),
        dict(entity_id=1, attribute_id=43, value="12,5"),
        dict(entity_id=2, attribute_id=33, value="901"),
    ])
    got = {r["entity_id"]: r for r in attributes.typed_attributes(tables(spark, rows)).collect()}
    assert got[1]["starts_at"] == dt.datetime(2024, 1, 1) and got[1]["ends_at"] is None
    assert got[1]["conflict"] is True and str(got[1]["contract_amount"]) == "12.50"
    assert got[2]["conflict"] is False and got[2]["domain"] is None


def test_parse_failures_keep_text_and_count_copies(spark):
    rows = variant(attribute_value=[
        dict(entity_id=1, attribute_id=34, value="31/02/2024"),
        dict(entity_id=1, attribute_id=34, value="31/02/2024"),
        dict(entity_id=1, attribute_id=35, value=" "),
        dict(entity_id=1, attribute_id=43, value="1 234,5"),
        dict(entity_id=1, attribute_id=33, value="999999"),
        dict(entity_id=1, attribute_id=33, value="5OO1"),
        dict(entity_id=1, attribute_id=12, value="free text"),
        *(dict(entity_id=2, attribute_id=a, value=None) for a in (33, 34, 35, 43)),
    ])
    got = _rows(attributes.attribute_parse_failures(tables(spark, rows)), "attribute_id", "value", "copies")
    assert got == [(33, "5OO1", 1), (34, "31/02/2024", 2), (43, "1 234,5", 1)]
