"""Overdue alerts don't depend on the order of arrival, and a stopped stream resumes."""

from __future__ import annotations

import datetime as dt

from ordercash.sources.schemas import INSTALMENT_EVENT
from ordercash.streaming.overdue import overdue_alerts, start_overdue_alerts


def _day(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def _event(event_id, instalment, kind, happened, due=None, delay=0):
    return (event_id, instalment, kind, None if due is None else _day(due), _day(happened), _day(happened + delay))


EVENTS = [
    _event(1, 1, "scheduled", 0, 10), _event(2, 1, "invoiced", 20),  # overdue on day 10
    _event(3, 2, "scheduled", 0, 10), _event(4, 2, "moved", 5, 30), _event(5, 2, "invoiced", 25),  # never
    _event(6, 3, "scheduled", 12, 4), _event(7, 3, "moved", 15, 40),  # at once, and one alert only
    _event(8, 4, "scheduled", 0), _event(9, 4, "moved", 3, 70),  # after the last day asked for
    _event(10, 5, "scheduled", 0, 10), _event(11, 5, "invoiced", 9, delay=8),  # the invoice came too late to count
    _event(12, 6, "scheduled", 0, 10), _event(13, 6, "cancelled", 10, delay=7),  # cancelled at that very moment
    _event(14, 7, "scheduled", 2, 1), _event(15, 7, "moved", 2, 9),  # of two events at once the later one holds
]
ALERTS = {(1, _day(10), _day(10)), (3, _day(4), _day(12)), (5, _day(10), _day(10)), (7, _day(9), _day(9))}


def _run(spark, scratch, name, waves):
    for wave in waves:
        spark.createDataFrame(wave, INSTALMENT_EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/landing")
        for stream in start_overdue_alerts(spark, f"{scratch}/{name}/landing", f"{scratch}/{name}/store"):
            stream.awaitTermination()
    found = overdue_alerts(spark, f"{scratch}/{name}/store", _day(60)).collect()
    assert len(found) == len(ALERTS) and set(map(tuple, found)) == ALERTS
    late = spark.read.schema(INSTALMENT_EVENT).parquet(f"{scratch}/{name}/store/late")
    assert [r["event_id"] for r in late.collect()] == [11]


def test_alerts_of_any_order_of_arrival(spark, scratch):
    _run(spark, scratch, "whole", [EVENTS])
    _run(spark, scratch, "reversed", [EVENTS[:6:-1], EVENTS[6::-1]])
