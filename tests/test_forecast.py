"""Forecasts learn from earlier years only and beat the repetition of the last year."""

from __future__ import annotations

import datetime as dt

from builders import base_rows, inst, tables
from compare import spark_rows
from ordercash.operators.forecast import OWN_WEIGHTS, held_out_errors, monthly_schedule, schedule_forecast
from ordercash.sources.tables import Tables, load_tables


def test_last_years_amount_is_spread_by_season(spark):
    rows = base_rows()
    # Two thirds of each year are due in March and one third in May.
    months = [(year, month, amount) for year in (2021, 2022, 2023) for month, amount in ((3, "200.00"), (5, "100.00"))]
    rows["instalment"] = [inst(i, 11, a, due=dt.datetime(y, m, 9)) for i, (y, m, a) in enumerate(months)]
    rows["instalment"].append(inst(99, 11, "30.00", due=dt.datetime(2024, 5, 1), start=dt.datetime(2024, 4, 1)))
    found = schedule_forecast(tables(spark, rows), 2024).collect()
    assert {r["month"] for r in found} == {dt.date(2024, m, 1) for m in range(1, 13)} and len(found) == 12
    assert {r["month"].month: float(r["forecast"]) for r in found if r["forecast"]} == {3: 200.0, 5: 100.0}
    assert {r["month"].month: float(r["actual"]) for r in found if r["actual"]} == {4: 30.0}


def test_later_years_leave_the_forecast_alone(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    known = {name: getattr(t, name) for name in ("trade_doc", "trade_line", "instalment")}
    known["instalment"] = known["instalment"].filter("least(starts_at, due_at) < TIMESTAMP_NTZ '2025-01-01'")
    full, earlier = (schedule_forecast(x, 2025).drop("actual") for x in (t, Tables(spark, frames=known)))
    assert spark_rows(full) == spark_rows(earlier)


def test_forecast_beats_the_last_year(spark, data_dir):
    monthly = monthly_schedule(load_tables(spark, f"{data_dir}/sf0.01")).cache()
    amounts = {(r["structure_id"], r["year"], r["month"]): float(r["amount"]) for r in monthly.collect()}
    units = {unit for unit, year, _ in amounts if year == 2024}
    last, came = ([amounts.get((u, y, m), 0.0) for u in units for m in range(1, 13)] for y in (2024, 2025))
    repeated = sum(abs(a - b) for a, b in zip(last, came)) / sum(came)
    errors = held_out_errors(monthly, 2025)
    assert set(errors) == set(OWN_WEIGHTS) and max(errors.values()) < repeated
