"""Forecast of the amounts that units will schedule, month by month.

A unit's forecast is its last year's amount, spread over the months as the three years before were. Small
units have few instalments a month, so their own season is mostly chance: it is mixed with the season of all
units, in the proportion that would have forecast the last known year best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import fiscal_year
from ordercash.operators.ledger import billing_lines, order_lines
from ordercash.sources.tables import Tables
from ordercash.sources.working import materialise

#: Years that show the season, and the weights of a unit's own season that are tried.
SEASONS = 3
OWN_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
MONTHS = range(1, 13)


def monthly_schedule(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Amount of the in-scope instalments per unit, year and month: (structure_id, year, month, amount).

    An instalment belongs to the day it starts if that is before it is due, else to its due day.
    """
    linked = F.col("invoice_line_id").isNotNull()
    rows = t.instalment.filter(fiscal_year("starts_at", "due_at").isNotNull()).join(order_lines(t, codes), "order_line_id")
    billed = rows.filter(linked).join(billing_lines(t, codes).select("invoice_line_id"), "invoice_line_id", "left_semi")
    day = F.least("starts_at", "due_at")
    return (
        rows.filter(~linked).unionByName(billed)
        .filter("order_structure_id IS NOT NULL")
        .groupBy(F.col("order_structure_id").alias("structure_id"), F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )


def _by_month() -> Column:
    return F.array(*(F.coalesce(F.sum(F.when(F.col("month") == m, F.col("amount"))), F.lit(0)).cast("double") for m in MONTHS))


def _share(amounts: Column, month: Column, otherwise: Column) -> Column:
    """The month's share of the year; without a positive total there is no season."""
    total = F.aggregate(amounts, F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.get(amounts, month - 1) / total).otherwise(otherwise)


def forecasts(monthly: DataFrame, year: int) -> DataFrame:
    """Forecasts of ``year`` from the years before: (structure_id, month, by_weight, actual).

    ``by_weight`` has a forecast for each of ``OWN_WEIGHTS``. Units without an instalment in the last year have none.
    """
    known = monthly.filter(F.col("year").between(year - SEASONS, year - 1))
    everyone = known.agg(_by_month().alias("amounts")).first()["amounts"]
    last = F.when(F.col("year") == year - 1, F.col("amount"))
    units = known.groupBy("structure_id").agg(F.sum(last).cast("double").alias("level"), _by_month().alias("own")).filter("level IS NOT NULL")
    grid = units.withColumn("month", F.explode(F.array(*map(F.lit, MONTHS))))
    month = F.col("month")
    season = _share(F.array(*map(F.lit, everyone)), month, F.lit(1 / 12))
    own = _share(F.col("own"), month, season)
    by_weight = F.array(*(F.col("level") * (own * w + season * (1 - w)) for w in OWN_WEIGHTS))
    came = monthly.filter(F.col("year") == year).select("structure_id", "month", F.col("amount").alias("actual"))
    rows = grid.select("structure_id", "month", by_weight.alias("by_weight")).join(came, ["structure_id", "month"], "left")
    return rows.fillna(0, "actual")


def held_out_errors(monthly: DataFrame, year: int) -> dict[float, float]:
    """For each weight of a unit's own season, how far forecasts of ``year`` from the years before were off.

    Errors are the absolute differences of all units and months, as a share of the amount that came.
    """
    rows = forecasts(monthly, year)
    actual = F.col("actual").cast("double")
    off = [F.sum(F.abs(F.get("by_weight", F.lit(i)) - actual)).alias(f"w{i}") for i in range(len(OWN_WEIGHTS))]
    *errors, came = rows.agg(*off, F.sum(F.abs(actual)).alias("came")).first()
    return {w: (e or 0.0) / (came or 1.0) for w, e in zip(OWN_WEIGHTS, errors)}


def schedule_forecast(t: Tables, year: int, codes: Codes = CODES) -> DataFrame:
    """Forecast and actual scheduled amount per unit and month of ``year``, for units with instalments the year before.

    Only earlier years are learned from. The year before ``year`` is first held out to choose how much a
    unit's own season counts.
    """
    monthly = materialise(monthly_schedule(t, codes), "monthly-schedule")
    errors = held_out_errors(monthly, year - 1)
    best = OWN_WEIGHTS.index(min(OWN_WEIGHTS, key=errors.get))
    money = "decimal(18,2)"
    return forecasts(monthly, year).select(
        "structure_id",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("month"),
        F.get("by_weight", F.lit(best)).cast(money).alias("forecast"),
        F.col("actual").cast(money).alias("actual"),
    )
