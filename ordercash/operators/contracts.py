"""Orders of the same client for the same product whose contract periods overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import BLANK_DATE
from ordercash.operators.attributes import typed_attributes
from ordercash.sources.tables import Tables


def contract_periods(t: Tables, codes: Codes = CODES) -> DataFrame:
    """``order_id``, ``served_id``, ``product_id`` and the first and last day of each live order with a known period."""
    orders = t.trade_doc.filter(
        (F.col("doc_type") == codes.order_type)
        & (F.col("disabled") == 0)
        & ~F.col("status_id").isin(*codes.excluded_statuses)
        & F.col("served_id").isNotNull()
        & F.col("product_id").isNotNull()
    ).select(F.col("doc_id").alias("entity_id"), "served_id", "product_id")
    days = [F.col(c).cast("date") for c in ("starts_at", "ends_at")]
    typed = typed_attributes(t, codes, orders).select("entity_id", days[0].alias("first_day"), days[1].alias("last_day"))
    blank = F.lit(dt.date(BLANK_DATE.year, BLANK_DATE.month, BLANK_DATE.day))
    known = (F.col("first_day") <= F.col("last_day")) & (F.col("first_day") != blank) & (F.col("last_day") != blank)
    return typed.filter(known).join(orders, "entity_id").withColumnRenamed("entity_id", "order_id")


def overlapping_contracts(t: Tables, codes: Codes = CODES) -> DataFrame:
    """One row per two such orders that share at least one day, with the days that they share.

    Of two overlapping periods, one begins within the other. So each period is listed under all of its years
    and meets those that begin in that year; a client with very many orders is split by year.
    """
    periods = contract_periods(t, codes)
    key = ["served_id", "product_id", "year"]
    running = periods.withColumn("year", F.explode(F.sequence(F.year("first_day"), F.year("last_day"))))
    begun = periods.withColumn("year", F.year("first_day")).withColumnsRenamed(
        {"order_id": "later_id", "first_day": "overlap_start", "last_day": "later_end"}
    )
    first = F.struct("first_day", "order_id") < F.struct(F.col("overlap_start").alias("first_day"), F.col("later_id").alias("order_id"))
    end = F.least("last_day", "later_end")
    return running.join(begun, key).filter(first & (F.col("overlap_start") <= F.col("last_day"))).select(
        F.least("order_id", "later_id").alias("order_id"),
        F.greatest("order_id", "later_id").alias("other_order_id"),
        "served_id",
        "product_id",
        "overlap_start",
        end.alias("overlap_end"),
        (F.datediff(end, "overlap_start") + 1).alias("overlap_days"),
    )
