"""Fiscal years at their edges, shares of single instalments, and changes between years."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from builders import inst, invoice, line, order, tables, variant
from pyspark.sql import functions as F

from ordercash.functions.expressions import period_date
from ordercash.operators import billing, ledger, totals


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def far_zone(spark, request):
    """A session whose time zone isn't that of the data's author."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_no_time_zone_moves_an_instalment_to_another_year(spark, far_zone):
    edges = [inst(1, 11, "1.00", due=dt.datetime(2024, 1, 1)), inst(2, 11, "2.00", due=dt.datetime(2024, 12, 31, 23, 30))]
    t = tables(spark, variant(instalment=edges))
    assert {r["instalment_id"] for r in billing.instalments_of_year(t, 2024).collect()} == {1, 2}
    assert ledger.order_year_ledger(t, 2024).first()["scheduled"] == Decimal("3.000000")
    due = billing.billing_backlog(t, dt.datetime(2024, 12, 31, 23, 30)).first()
    assert due["instalments"] == 1
    assert spark.range(1).select(period_date(F.lit(" "))).first()[0] == dt.datetime(1900, 1, 1)


def test_a_minute_has_no_sixtieth_second(spark):
    assert spark.range(1).select(period_date(F.lit("31/12/2024 23:59:60"))).first()[0] is None


def _shared_line():
    # Invoice line 21 bills three instalments of two orders; one credit of -30 corrects it.
    return variant(
        trade_doc=[order(1), order(4), invoice(2, paid="200.00")],
        trade_line=[line(11, 1, "100.00"), line(41, 4, "50.00"), line(21, 2, "300.00"), line(22, 2, "9.00"), line(31, 3, "-30.00", source=21)],
        instalment=[inst(1, 11, "60.00", 21), inst(2, 11, "40.00", 21), inst(3, 41, "50.00", 21), inst(4, 41, "7.00"),
                    inst(5, 41, None, due=dt.datetime(2023, 5, 1))],
    )


def test_instalments_share_their_line_equally_and_add_up_to_the_ledger(spark):
    t = tables(spark, _shared_line())
    rows = {r["instalment_id"]: r for r in ledger.ledger_by_instalment(t, 2024).collect()}
    assert [rows[i]["invoiced"] for i in (1, 2, 3, 4)] == [Decimal(90), Decimal(90), Decimal(90), Decimal(0)]
    assert rows[1]["paid"] == Decimal("28.333333") and rows[4]["scheduled"] == Decimal(7)
    sums = {}
    for r in rows.values():
        key = (r["order_id"], r["invoice_line_id"])
        sums[key] = sums.get(key, 0) + r["paid"]
    for r in ledger.order_year_ledger(t, 2024).collect():
        assert abs(sums[r["order_id"], r["invoice_line_id"]] - r["paid"]) <= Decimal("0.000003")


def test_movements_between_years(spark):
    t = tables(spark, _shared_line())
    rows = {r["order_id"]: r for r in totals.order_year_movements(t, 2023, 2024).collect()}
    assert rows[1]["scheduled_from"] == 0 and rows[1]["scheduled_change"] == Decimal(100)
    # Order 4 has a row in 2023, but its only amount is unknown.
    assert rows[4]["scheduled_from"] is None and rows[4]["scheduled_change"] is None
    assert rows[4]["scheduled_to"] == Decimal(57) and rows[4]["invoiced_change"] == Decimal(90)
    back = {r["order_id"]: r for r in totals.order_year_movements(t, 2024, 2023).collect()}
    assert back[1]["scheduled_change"] == Decimal(-100)
