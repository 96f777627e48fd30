"""Year-end closing, restated ledgers and settlement groups on small made-up books."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import inst, invoice, line, order, tables, variant

from ordercash.operators import closing, settlement


def test_an_instalment_is_accrued_until_invoiced_and_deferred_until_its_year(spark):
    # Invoice 2 dates from June 2024.
    t = tables(spark, variant(instalment=[
        inst(1, 11, "10.00", due=dt.datetime(2025, 5, 1)),
        inst(2, 11, "20.00", 21, due=dt.datetime(2022, 5, 1)),
        inst(3, 11, "40.00", 21, due=dt.datetime(2026, 5, 1)),
        inst(4, 11, None, 21, due=dt.datetime(2024, 12, 31)),
    ]))
    rows = {r["close_year"]: r for r in closing.year_end_cutoff(t, 2021, 2026).collect()}
    assert {y: (int(r["accrued"]), int(r["deferred"])) for y, r in rows.items()} == {
        2022: (20, 0), 2023: (20, 0), 2024: (0, 40), 2025: (10, 40), 2026: (10, 0)
    }
    assert rows[2024]["deferred_instalments"] == 1 and rows[2024]["accrued_instalments"] == 0


def test_only_changed_orders_are_restated(spark):
    later = [inst(1, 11, "100.00", 21), inst(2, 41, "50.00")]
    docs = dict(trade_doc=[order(1), order(4), invoice(2, paid="100.00")], trade_line=[line(11, 1, "100.00"), line(41, 4, "50.00"), line(21, 2, "100.00")])
    before, now = (tables(spark, variant(**docs, instalment=rows)) for rows in ([inst(1, 11, "100.00"), later[1]], later))
    (row,) = closing.ledger_restatement(before, now, 2024).collect()
    assert (row["order_id"], row["structure_id"]) == (1, 1)
    assert row["scheduled_change"] == 0 and row["invoiced_before"] == 0 and row["invoiced_change"] == Decimal(100)


def test_documents_linked_through_others_settle_together(spark):
    # Orders 1 and 4 share invoice 2, orders 4 and 6 invoice 3; order 8 has an invoice of its own.
    t = tables(spark, variant(
        trade_doc=[order(d, total="100.00") for d in (1, 4, 6, 8, 10)] + [invoice(d, paid="30.00", total="50.00") for d in (2, 3, 9)],
        trade_line=[line(d * 10, d, "100.00") for d in (1, 4, 6, 8, 10, 2, 3, 9)] + [line(70, 7, "-5.00", source=30), line(71, 7, None, source=30)],
        instalment=[inst(i, o * 10, "1.00", v * 10 if v else None) for i, (o, v) in enumerate([(1, 2), (4, 2), (4, 3), (4, 3), (6, 3), (8, 9), (10, None)])],
    ))
    members = settlement.settlement_members(t)
    assert {r["doc_id"]: r["group_id"] for r in members.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 6: 1, 8: 8, 9: 8}
    rows = {r["group_id"]: [int(x) for x in r[1:]] for r in settlement.settlement_groups(t, members).collect()}
    assert rows == {1: [3, 2, 300, 100, -5, 60], 8: [1, 1, 100, 50, 0, 30]}
