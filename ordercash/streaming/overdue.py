"""Alerts for instalments that pass their due date without an invoice, from the stream of their events.

The stream keeps the few events of each instalment as state. They say when it becomes overdue for the first
time: often that moment is still to come, and further events may move it. So every batch writes the current
moment of each instalment it touches, and ``overdue_alerts`` shows those that have passed. An alert thus
appears on time even if nothing arrives any more, and it doesn't depend on the order or batches of arrival.

An event that arrives over a week after it happened doesn't count; a second stream keeps it in ``late``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercash.functions.expressions import moment
from ordercash.sources.schemas import INSTALMENT_EVENT

ON_TIME = "arrived_at <= happened_at + INTERVAL 7 DAYS"
MOMENTS = "instalment_id long, due_at timestamp_ntz, overdue_at timestamp_ntz"


def first_overdue(events: Column) -> Column:
    """``due_at`` and ``overdue_at`` of the first time that an instalment with these events is overdue, else NULL.

    ``events`` are structs of happened_at, event_id, kind and due_at. Each holds until the next one happens.
    """
    ordered = F.array_sort(events)

    def span(event: Column, i: Column) -> Column:
        due = F.when(event["kind"].isin("scheduled", "moved"), event["due_at"])
        overdue = F.when(due.isNotNull(), F.greatest(due, event["happened_at"]))
        return F.struct(due.alias("due_at"), overdue.alias("overdue_at"), F.get(ordered, i + 1)["happened_at"].alias("until"))

    passed = lambda s: s["overdue_at"].isNotNull() & (s["until"].isNull() | (s["overdue_at"] < s["until"]))
    return F.get(F.filter(F.transform(ordered, span), passed), F.lit(0))


def overdue_moments(events: DataFrame) -> DataFrame:
    """When each instalment first becomes overdue (NULL if never): (instalment_id, due_at, overdue_at)."""
    event = F.struct("happened_at", "event_id", "kind", "due_at")
    known = events.filter(ON_TIME).groupBy("instalment_id").agg(F.collect_set(event).alias("events"))
    first = known.select("instalment_id", first_overdue(F.col("events")).alias("first"))
    return first.select("instalment_id", "first.due_at", "first.overdue_at")


def start_overdue_alerts(spark: SparkSession, landing: str, store: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two streams over the event files that land under ``landing``; both resume where they stopped.

    With ``available_now`` they end once every landed file is applied. A batch that is repeated after a failure
    replaces its own rows, so no alert is lost or doubled.
    """
    reader = spark.readStream.schema(INSTALMENT_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(landing)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/moments/batch={batch_id}")

    moments = overdue_moments(events).writeStream.outputMode("update").foreachBatch(write)
    late = events.filter(f"NOT ({ON_TIME})").writeStream.format("parquet").option("path", f"{store}/late")
    return [
        stream.option("checkpointLocation", f"{store}/progress/{name}").trigger(**trigger).start()
        for name, stream in (("moments", moments), ("late", late))
    ]


def overdue_alerts(spark: SparkSession, store: str, before: dt.datetime) -> DataFrame:
    """One row per instalment that was overdue at any moment before ``before``: (instalment_id, due_at, overdue_at)."""
    moments = spark.read.schema(f"{MOMENTS}, batch long").parquet(f"{store}/moments")
    latest = F.max_by(F.struct("due_at", "overdue_at"), "batch").alias("latest")
    alerts = moments.groupBy("instalment_id").agg(latest).select("instalment_id", "latest.*")
    return alerts.filter(F.col("overdue_at") < moment(before))
