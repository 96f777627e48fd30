"""The incremental ledger refresh equals the all-years ledger once every appended row is applied."""

from __future__ import annotations

import datetime as dt

from builders import CREDIT, base_rows, inst, invoice, line, order, period, tables
from compare import spark_rows
from ordercash.operators import ledger
from ordercash.sources.fs import children, move_files
from ordercash.sources.schemas import SCHEMAS
from ordercash.streaming.ledger_refresh import STREAMED, start_ledger_refresh, stored_ledger, touched_years


def _land(spark, landing, rows):
    for name in STREAMED:
        data = [tuple(r.get(f) for f in SCHEMAS[name].fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("append").parquet(f"{landing}/{name}")


def test_refresh_applies_appended_rows_and_resumes(spark, scratch):
    full = base_rows()
    first = {k: full[k] for k in STREAMED}
    second = {
        "trade_doc": [order(4), invoice(3, paid=None, doc_type=CREDIT)],
        "trade_line": [line(41, 4, "80.00"), line(31, 3, "-20.00", source=21), line(22, 2, "5.00")],
        "instalment": [inst(1004, 41, "80.00", 21), inst(1005, 41, "30.00", due=dt.datetime(2025, 2, 1))],
    }
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    _land(spark, landing, first)
    start_ledger_refresh(spark, landing, store, checkpoint).awaitTermination()
    _land(spark, landing, second)
    start_ledger_refresh(spark, landing, store, checkpoint).awaitTermination()

    merged = {k: full[k] + second.get(k, []) for k in full}
    merged["attribute_value"] = full["attribute_value"] + period(4)
    expected = ledger.ledger_all_years(tables(spark, merged))
    assert spark_rows(stored_ledger(spark, store)) == spark_rows(expected)

    start_ledger_refresh(spark, landing, store, checkpoint).awaitTermination()
    assert spark_rows(stored_ledger(spark, store)) == spark_rows(expected)


def test_refresh_keeps_only_what_the_ledger_reads(spark, scratch):
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    _land(spark, landing, base_rows())
    start_ledger_refresh(spark, landing, store, checkpoint).awaitTermination()
    for name, columns in STREAMED.items():
        assert spark.read.parquet(f"{store}/base/{name}/epoch=0").columns == list(columns)


def test_touched_years_follow_every_link(spark):
    def due(year):
        return dt.datetime(year, 5, 1)

    old = {
        "trade_doc": [order(1), invoice(2, "10.00"), invoice(3, "10.00"), invoice(4, "10.00")],
        "trade_line": [line(11, 1, "9.00"), line(21, 2, "9.00"), line(31, 3, "9.00"), line(41, 4, "9.00")],
        "instalment": [inst(1, 11, "1.00", 21, due(2018)), inst(2, 11, "1.00", 31, due(2019)), inst(3, 11, "1.00", 41, due(2020)),
                       inst(4, 12, "1.00", None, due(2021)), inst(5, 11, "1.00", 51, due(2022)), inst(6, 11, "1.00", None, None)],
    }

    def touched(**rows):
        new = tables(spark, rows)
        full = tables(spark, {name: old[name] + rows.get(name, []) for name in STREAMED})
        return touched_years({n: full.table(n) for n in STREAMED}, {n: new.table(n) for n in STREAMED})

    assert touched() == []
    assert touched(instalment=[inst(7, 11, "1.00", None, due(2025)), inst(8, 11, "1.00", None, None)]) == [2025]
    assert touched(trade_line=[line(22, 2, "5.00")]) == [2018]
    assert touched(trade_line=[line(61, 6, "-5.00", source=31)]) == [2019]
    assert touched(trade_line=[line(12, 1, "5.00"), line(51, 5, "5.00")]) == [2018, 2019, 2020, 2021, 2022]
    assert touched(trade_doc=[invoice(7, "1.00")]) == []
    late_header = old["trade_doc"].pop()
    assert touched(trade_doc=[late_header]) == [2020]


def test_moved_files_join_those_already_there(spark, scratch):
    for number in range(2):
        spark.range(number * 10, number * 10 + 3).coalesce(1).write.parquet(f"{scratch}/made-{number}")
        move_files(spark, f"{scratch}/made-{number}", f"{scratch}/landing", f"{number}-")
        assert not [name for name in children(spark, f"{scratch}/made-{number}") if name.endswith(".parquet")]
    move_files(spark, f"{scratch}/never-made", f"{scratch}/landing", "2-")
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/landing").collect()) == [0, 1, 2, 10, 11, 12]
