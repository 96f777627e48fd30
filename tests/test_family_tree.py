"""Family totals include everything below a family once, also where parents form a loop."""

from __future__ import annotations

from builders import base_rows, inst, line, order, tables
from ordercash.operators.family_tree import families_above, family_tree_totals


def _family(family_id, parent_id):
    return dict(family_id=family_id, parent_id=parent_id, code=f"F{family_id}", label=None)


def test_families_above_over_many_steps_and_loops(spark):
    chain = [_family(i, i + 1) for i in range(1, 7)] + [_family(7, None)]
    loop = [_family(20, 21), _family(21, 20), _family(30, 99)]
    pairs = {tuple(r) for r in families_above(tables(spark, {"family": chain + loop})).collect()}
    expected = {(i, j) for i in range(1, 8) for j in range(i, 8)}
    assert pairs == expected | {(20, 20), (20, 21), (21, 20), (21, 21), (30, 30)}


def test_each_order_counts_once_for_a_family(spark):
    rows = base_rows()
    # Both families of product 501 lie below 21, and one link is repeated.
    rows["product"].append(dict(product_id=501, code="P501", label=None, theme_id=None, family_ids=[20, 22, 22, 77]))
    rows["trade_doc"].append(order(3, product=501))
    rows["trade_line"].append(line(31, 3, "50.00"))
    rows["instalment"].append(inst(1002, 31, "50.00"))
    found = {r["family_id"]: (r["code"], r["orders"], float(r["scheduled"])) for r in family_tree_totals(tables(spark, rows)).collect()}
    assert found == {20: ("SF20", 2, 150.0), 21: ("F21", 2, 150.0), 22: ("SF22", 1, 50.0)}
