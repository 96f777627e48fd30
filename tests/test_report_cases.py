"""Hand-worked report amounts: one order, one invoice, and the variations that stress the allocation."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import CREDIT, D, base_rows, inst, invoice, line, order, period, tables, variant
from ordercash.plans.report import order_report

AMOUNTS = ("MONTANT_ECH_EX", "MONTANT_FACTURE_EX", "MONTANT_REGLE_EX")


def amounts(spark, rows, year=2024, structure=1, user=None):
    df = order_report(tables(spark, rows), year, structure, user)
    return [(r["REF_COMMANDE"], *[None if r[c] is None else Decimal(r[c]) for c in AMOUNTS]) for r in df.collect()]


def q(value):
    return None if value is None else Decimal(value).quantize(Decimal("0.000001"))


def expect(ref, scheduled, invoiced, paid):
    return (ref, q(scheduled), q(invoiced), q(paid))


def test_single_instalment_fully_paid(spark):
    assert amounts(spark, base_rows()) == [expect("C1", 100, 100, 100)]


def test_three_instalments_on_one_line(spark):
    rows = variant(
        trade_doc=[order(1), invoice(2, paid="150.00")],
        trade_line=[line(11, 1, "300.00"), line(21, 2, "300.00")],
        instalment=[inst(1001, 11, "100.00", 21), inst(1002, 11, "100.00", 21), inst(1003, 11, "100.00", 21)],
    )
    assert amounts(spark, rows) == [expect("C1", 300, 300, 150)]


def test_payment_split_equally_over_invoice_lines(spark):
    rows = variant(
        trade_doc=[order(1), invoice(2, paid="200.00")],
        trade_line=[line(11, 1, "400.00"), line(21, 2, "100.00"), line(22, 2, "300.00")],
        instalment=[inst(1001, 11, "100.00", 21), inst(1002, 11, "300.00", 22)],
    )
    assert amounts(spark, rows) == [expect("C1", 400, 400, 200)]


def test_credit_line_reduces_invoiced_and_paid(spark):
    rows = base_rows()
    rows["trade_doc"].append(invoice(3, paid=None, doc_type=CREDIT))
    rows["trade_line"].append(line(31, 3, "-20.00", source=21))
    assert amounts(spark, rows) == [expect("C1", 100, 80, 80)]


def test_two_credit_lines_multiply_the_base(spark):
    rows = base_rows()
    rows["trade_doc"].append(invoice(3, paid=None, doc_type=CREDIT))
    rows["trade_line"] += [line(31, 3, "-20.00", source=21), line(32, 3, "-10.00", source=21)]
    assert amounts(spark, rows) == [expect("C1", 200, 170, 170)]


def test_uninvoiced_instalments(spark):
    rows = variant(instalment=[inst(1001, 11, "50.00"), inst(1002, 11, "70.00")])
    assert amounts(spark, rows) == [expect("C1", 120, 0, 0)]


def test_null_payment_gives_null_paid(spark):
    rows = base_rows()
    rows["trade_doc"] = [order(1), invoice(2, paid=None), invoice(3, paid=None, doc_type=CREDIT)]
    rows["trade_line"].append(line(31, 3, "-20.00", source=21))
    assert amounts(spark, rows) == [expect("C1", 100, 80, None)]


def _shared_line_rows(disable_b=False):
    rows = variant(
        trade_doc=[order(1), order(4, disabled=1 if disable_b else 0), invoice(2, paid="100.00")],
        trade_line=[line(11, 1, "200.00"), line(41, 4, "100.00"), line(21, 2, "300.00")],
        instalment=[inst(1001, 11, "100.00", 21), inst(1002, 11, "100.00", 21), inst(1003, 41, "100.00", 21)],
        attribute_value=period(1) + period(4),
    )
    return rows


def test_line_shared_by_two_orders(spark):
    got = sorted(amounts(spark, _shared_line_rows()))
    assert got == [expect("C1", 200, 200, "66.666667"), expect("C4", 100, 100, "33.333333")]


def test_disabled_order_still_counts_in_the_share(spark):
    assert amounts(spark, _shared_line_rows(disable_b=True)) == [expect("C1", 200, 200, "66.666667")]


def test_replaced_version_gets_no_row(spark):
    rows = base_rows()
    rows["trade_doc"].append(order(5, status=1400029, reference="C1"))
    rows["trade_line"].append(line(51, 5, "100.00"))
    rows["instalment"].append(inst(1005, 51, "100.00", 21))
    rows["attribute_value"] += period(5)
    assert amounts(spark, rows) == [expect("C1", 100, 100, 100)]


def test_line_spanning_two_years_counts_in_full_in_each(spark):
    import datetime as dt

    rows = variant(
        trade_doc=[order(1), invoice(2, paid="200.00")],
        trade_line=[line(11, 1, "200.00"), line(21, 2, "200.00")],
        instalment=[inst(1001, 11, "100.00", 21), inst(1002, 11, "100.00", 21, due=dt.datetime(2025, 3, 1))],
    )
    assert amounts(spark, rows, 2024) == [expect("C1", 100, 200, 200)]
    assert amounts(spark, rows, 2025) == [expect("C1", 100, 200, 200)]


def test_invoice_of_another_unit_vanishes_for_a_unit(spark):
    rows = variant(trade_doc=[order(1), invoice(2, paid="100.00", structure=2)])
    assert amounts(spark, rows, structure=1) == [expect("C1", None, None, None)]


def test_user_scope_keeps_invoices_of_any_unit(spark):
    rows = variant(trade_doc=[order(1), invoice(2, paid="100.00", structure=2)])
    assert amounts(spark, rows, structure=None, user=7) == [expect("C1", 100, 100, 100)]


def test_instalment_of_another_year(spark):
    import datetime as dt

    rows = variant(instalment=[inst(1001, 11, "100.00", 21, due=dt.datetime(2025, 2, 1))])
    assert amounts(spark, rows) == [expect("C1", None, None, None)]


def test_link_to_a_missing_line(spark):
    rows = variant(instalment=[inst(1001, 11, "100.00", 99)])
    assert amounts(spark, rows) == [expect("C1", None, None, None)]


def test_credit_note_on_a_two_line_invoice(spark):
    rows = variant(
        trade_doc=[order(1), invoice(2, paid="300.00"), invoice(3, paid=None, doc_type=CREDIT)],
        trade_line=[line(11, 1, "200.00"), line(21, 2, "200.00"), line(22, 2, "50.00"), line(31, 3, "-40.00", 21)],
        instalment=[inst(1001, 11, "100.00", 21), inst(1002, 11, "100.00", 21)],
    )
    assert amounts(spark, rows) == [expect("C1", 200, 160, 130)]


def test_product_in_two_families_gives_two_rows(spark):
    rows = base_rows()
    rows["product"][0]["family_ids"] = [20, 22]
    assert amounts(spark, rows) == [expect("C1", 100, 100, 100)] * 2


def test_repeated_family_link_merges_and_multiplies(spark):
    rows = base_rows()
    rows["product"][0]["family_ids"] = [20, 20]
    assert amounts(spark, rows) == [expect("C1", 200, 200, 200)]


@pytest.mark.parametrize(
    "start,end,kept",
    [("31/12/2024", "01/01/2025", True), ("01/01/2023", "31/12/2023", False), ("01/01/2024", None, False),
     ("  ", "31/12/2024", True), ("01/01/2024", " ", False)],
)
def test_period_rules(spark, start, end, kept):
    rows = variant(attribute_value=period(1, start, end))
    assert (len(amounts(spark, rows)) == 1) is kept


def test_blank_start_reads_as_1900(spark):
    rows = variant(attribute_value=period(1, "", "31/12/2024"))
    row = order_report(tables(spark, rows), 2024, 1).collect()[0]
    assert str(row["DATE_DEB"]) == "1900-01-01 00:00:00"


def test_null_status_is_dropped(spark):
    rows = variant(trade_doc=[order(1, status=None), invoice(2, paid="100.00")])
    assert amounts(spark, rows) == []


def test_missing_billed_party_drops_the_order(spark):
    rows = variant(trade_doc=[order(1, billed=999), invoice(2, paid="100.00")])
    assert amounts(spark, rows) == []


def test_report_party_and_label_columns(spark):
    rows = variant(trade_doc=[order(1, billed=102, served=100), invoice(2, paid="100.00")])
    row = order_report(tables(spark, rows), 2024, 1).collect()[0]
    assert (row["CLIENT_CAT"], row["CLIENT_SIRET"], row["CLIENT_NOM"]) == ("E - Employer", "12345678900011", "Acme")
    assert (row["TIERS_CAT"], row["TIERS_SIRET"], row["TIERS_NOM"]) == ("5", "", "Beta")
    assert row["SUBRO"] == "Oui"
    assert (row["CODE_FAMILLE"], row["CODE_SS_FAM"], row["CODE_STRUCTURE"]) == ("F21", "SF20", "U1")
    assert (row["ETAT_COMMANDE"], row["AUTEUR"], row["ANNEE"]) == ("Open", "Martin", "2024")
    assert row["NB_INS"] == 0 and row["ACTION"] is None


def test_contract_amount_and_domain_columns(spark):
    rows = base_rows()
    rows["attribute_value"] += [dict(entity_id=1, attribute_id=43, value="1234,565"),
                                dict(entity_id=1, attribute_id=33, value=" 5000 ")]
    rows["code_list"].append(dict(code_id=5000, list_name="activity_domain", code="D", label="Dom", text1="domain"))
    row = order_report(tables(spark, rows), 2024, 1).collect()[0]
    assert row["MONTANT_MARCHE"] == D("1234.57") and row["DOMAINE_ACT"] == "domain"
