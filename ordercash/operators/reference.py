"""Reference SQL of the operator jobs, with parameters filled in.

Most statements stand alone; the ledger branches and roll-ups embed the
ledger or scope statements as subqueries.
"""

from __future__ import annotations

import datetime as dt

from ordercash.sqlref import Raw, reference_sql

PKG = "ordercash.operators"


def sql(name: str, **params: object) -> str:
    """A stand-alone operator statement."""
    return reference_sql(PKG, name, **params)


def instalments_in_scope_sql(year: int, structure_id: int | None = None) -> str:
    return sql("instalments_in_scope", year=year, structure_id=structure_id)


def coverage_sql(year: int, structure_id: int | None = None) -> str:
    return sql("coverage", instalments_in_scope=Raw(instalments_in_scope_sql(year, structure_id)))


def coverage_multi_sql(year: int, structure_id: int | None = None) -> str:
    return sql("coverage_multi", coverage=Raw(coverage_sql(year, structure_id)))


def coverage_single_sql(year: int, structure_id: int | None = None) -> str:
    return sql("coverage_single", coverage=Raw(coverage_sql(year, structure_id)))


def order_year_ledger_sql(year: int, structure_id: int | None = None) -> str:
    return sql("order_year_ledger", year=year, structure_id=structure_id)


def _ledger_branch(name: str, year: int, structure_id: int | None) -> str:
    return sql(
        name,
        ledger=Raw(order_year_ledger_sql(year, structure_id)),
        coverage=Raw(coverage_sql(year, structure_id)),
    )


def allocate_single_sql(year: int, structure_id: int | None = None) -> str:
    return _ledger_branch("allocate_single", year, structure_id)


def allocate_multi_sql(year: int, structure_id: int | None = None) -> str:
    return _ledger_branch("allocate_multi", year, structure_id)


def uninvoiced_schedule_sql(year: int, structure_id: int | None = None) -> str:
    return sql("uninvoiced_schedule", ledger=Raw(order_year_ledger_sql(year, structure_id)))


def ledger_all_years_sql() -> str:
    return sql("ledger_all_years")


def _rollup(name: str) -> str:
    return sql(name, ledger_all_years=Raw(ledger_all_years_sql()))


def structure_year_totals_sql() -> str:
    return _rollup("structure_year_totals")


def billed_party_year_totals_sql() -> str:
    return _rollup("billed_party_year_totals")


def order_lifetime_amounts_sql() -> str:
    return _rollup("order_lifetime_amounts")


def typed_attributes_sql() -> str:
    return sql("typed_attributes")


def orders_period_touching_year_sql(year: int) -> str:
    return sql("orders_period_touching_year", year=year, typed_attributes=Raw(typed_attributes_sql()))


def resolve_parties_sql() -> str:
    return sql("resolve_parties", party_profile=Raw(sql("party_profile")))


def family_tree_totals_sql() -> str:
    return _rollup("family_tree_totals")


def overdue_alerts_sql(before: dt.datetime) -> str:
    return reference_sql("ordercash.streaming", "overdue_alerts", before=_moment(before))


def _moment(when: dt.datetime) -> Raw:
    return Raw(f"TIMESTAMP '{when:%Y-%m-%d %H:%M:%S}'")


def billing_backlog_sql(as_of: dt.datetime) -> str:
    return sql("billing_backlog", as_of=_moment(as_of))


def overlapping_contracts_sql() -> str:
    return sql("overlapping_contracts", typed_attributes=Raw(typed_attributes_sql()))


def open_schedule_peaks_sql(first_year: int, last_year: int) -> str:
    return sql("open_schedule_peaks", dated_instalments=Raw(sql("dated_instalments")), first_year=first_year, last_year=last_year)


def billing_delay_curve_sql(as_of: dt.datetime) -> str:
    return sql("billing_delay_curve", dated_instalments=Raw(sql("dated_instalments")), as_of=_moment(as_of))


def cross_unit_invoicing_sql() -> str:
    ledger = reference_sql("ordercash.plans", "ledger_by_scope")
    return sql("cross_unit_invoicing", ledger_by_scope=Raw(ledger))
