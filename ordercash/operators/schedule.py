"""How scheduled amounts move through time: what is ordered and not yet invoiced, and how late invoices come.

Both start from counts and sums per unit and day. There are few days, so running totals over a unit's
days are small even when the unit holds a third of all documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import fiscal_year, moment
from ordercash.operators.joins import left_join_on_nullable
from ordercash.operators.ledger import billing_lines, order_lines
from ordercash.sources.tables import Tables


def dated_instalments(t: Tables, codes: Codes = CODES) -> DataFrame:
    """In-scope instalments of all fiscal years with their order's unit and the dates of their order and invoice.

    Columns: ``structure_id``, ``amount``, ``starts_at``, ``due_at``, ``ordered_at`` and ``invoiced_at`` (NULL
    without an invoice). Instalments whose billing link leads to no invoice are out of scope.
    """
    created = t.trade_doc.select(F.col("doc_id").alias("id"), "created_at")
    orders = created.withColumnsRenamed({"id": "order_id", "created_at": "ordered_at"})
    invoices = created.withColumnsRenamed({"id": "invoice_id", "created_at": "invoiced_at"})
    lines = order_lines(t, codes).join(orders, "order_id").withColumnRenamed("order_structure_id", "structure_id")
    billed = billing_lines(t, codes).select("invoice_line_id", "invoice_id").join(invoices, "invoice_id").drop("invoice_id")
    rows = t.instalment.filter(fiscal_year("starts_at", "due_at").isNotNull()).join(lines, "order_line_id")
    found = left_join_on_nullable(rows, billed, "invoice_line_id")
    found = found.filter(F.col("invoice_line_id").isNull() | F.col("invoiced_at").isNotNull())
    return found.select("structure_id", "amount", "starts_at", "due_at", "ordered_at", "invoiced_at")


def open_schedule_peaks(t: Tables, first_year: int, last_year: int, codes: Codes = CODES) -> DataFrame:
    """Per unit and calendar year, the highest amount that was ordered and not yet invoiced, and the first day with it.

    An instalment is open from the day of its order to the day before its invoice. Years without an open
    instalment have no row. Amounts only change on days with an order or invoice; the first day of each
    year is added, so that what was opened before counts there.
    """
    opened, closed = F.col("ordered_at").cast("date"), F.col("invoiced_at").cast("date")
    rows = dated_instalments(t, codes).filter(F.col("invoiced_at").isNull() | (opened < closed))
    amount = F.coalesce("amount", F.lit(0))

    def step(day, n, change):
        return F.struct(day.alias("day"), F.lit(n).alias("n"), change.alias("amount"))

    steps = F.array(step(opened, 1, amount), step(closed, -1, -amount))
    daily = rows.select("structure_id", F.explode(steps).alias("step")).select("structure_id", "step.*").filter("day IS NOT NULL")
    daily = daily.groupBy("structure_id", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    new_years = F.array(*(F.lit(dt.date(year, 1, 1)) for year in range(first_year, last_year + 1)))
    starts = daily.select("structure_id").distinct().select("structure_id", F.explode(new_years).alias("day"))
    starts = starts.select("*", F.lit(0).cast("long").alias("n"), F.lit(0).cast(daily.schema["amount"].dataType).alias("amount"))
    until = Window.partitionBy("structure_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.unionByName(starts).select(
        "structure_id", "day", F.year("day").alias("year"), F.sum("n").over(until).alias("n"), F.sum("amount").over(until).alias("amount")
    )
    yearly = running.filter(F.col("year").between(first_year, last_year)).groupBy("structure_id", "year")
    peaks = yearly.agg(F.max("n").alias("n"), F.max("amount").alias("peak"), F.min_by("day", F.struct(-F.col("amount"), "day")).alias("peak_day"))
    return peaks.filter("n > 0").select("structure_id", "year", F.col("peak").cast("decimal(18,2)").alias("peak"), "peak_day")


def billing_delay_curve(t: Tables, as_of: dt.datetime, codes: Codes = CODES) -> DataFrame:
    """Per unit, the share of instalments still uninvoiced so many days after their due date.

    Open instalments count for as long as they have been watched (the Kaplan-Meier estimate): on each
    delay, those invoiced are compared with all that had that delay or a longer one.
    """
    now = moment(as_of)
    rows = dated_instalments(t, codes).filter(F.col("due_at") < now)
    is_billed = F.coalesce(F.col("invoiced_at") < now, F.lit(False))
    waited = F.greatest(F.when(is_billed, F.col("invoiced_at")).otherwise(now), F.col("due_at")) - F.col("due_at")
    delays = rows.select("structure_id", is_billed.alias("is_billed"), F.extract(F.lit("DAY"), waited).cast("long").alias("delay_days"))
    delays = delays.groupBy("structure_id", "delay_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_billed").alias("billed"))
    unit = Window.partitionBy("structure_id").orderBy("delay_days")
    at_risk = F.sum("n").over(unit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = delays.withColumn("at_risk", at_risk).filter("billed > 0")
    left = F.product(1 - F.col("billed") / F.col("at_risk")).over(unit.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("structure_id", "delay_days", "at_risk", "billed", left.alias("still_open"))
