"""Reference SQL of the report jobs, assembled from the report and ledger statements.

``order_report.sql`` is written for a list of years, a condition choosing the
orders and a condition choosing which ledger rows an order's unit sees; these
functions fill those in for each way the report is run.
"""

from __future__ import annotations

from collections.abc import Iterable

from ordercash.operators import reference as operators
from ordercash.sqlref import Raw, reference_sql


def _report(years: Iterable[int], order_scope: str, ledger_match: str, extra_columns: str = "") -> str:
    ledger = reference_sql("ordercash.plans", "ledger_by_scope")
    return reference_sql(
        "ordercash.plans",
        "order_report",
        ledger=Raw(ledger),
        years=Raw("[" + ", ".join(str(int(y)) for y in years) + "]"),
        order_scope=Raw(order_scope),
        ledger_match=Raw(ledger_match),
        extra_columns=Raw(extra_columns),
    )


def _user_units(user_id: int) -> str:
    return f"cde.structure_id IN (SELECT structure_id FROM org_unit WHERE list_contains(viewer_ids, {int(user_id)}))"


def order_report_sql(year: int, structure_id: int) -> str:
    """Report of one unit: its orders, and ledger rows that unit invoiced or, uninvoiced, owns."""
    return _report([year], f"cde.structure_id = {int(structure_id)}", f"l.scope_unit = {int(structure_id)}")


def order_report_for_user_sql(year: int, user_id: int) -> str:
    """Report over a user's units: their orders, with ledger rows of every unit."""
    return _report([year], _user_units(user_id), "TRUE")


def report_by_structure_batch_sql(year: int) -> str:
    """Every unit's own report, tagged with the unit."""
    return _report(
        [year],
        "cde.structure_id IN (SELECT structure_id FROM org_unit)",
        "l.scope_unit = cde.structure_id",
        "any_value(order_structure_id) AS scope_structure_id,",
    )


def report_by_year_batch_sql(years: Iterable[int], user_id: int) -> str:
    """A user's report for each of ``years``."""
    return _report(years, _user_units(user_id), "TRUE")


def orders_in_scope_sql(year: int, structure_id: int | None, user_id: int | None = None) -> str:
    return reference_sql("ordercash.plans", "orders_in_scope", year=year, structure_id=structure_id, user_id=user_id)


def report_totals_sql(year: int, user_id: int) -> str:
    parts = {name: Raw(operators.sql(name)) for name in ("product_theme", "order_enrolment_count")}
    return reference_sql(
        "ordercash.plans", "report_totals", **parts,
        orders_in_scope=Raw(orders_in_scope_sql(year, None, user_id)),
        resolve_parties=Raw(operators.resolve_parties_sql()),
        ledger=Raw(operators.order_year_ledger_sql(year)),
    )
