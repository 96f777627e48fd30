"""Jobs that write: ordered export, stored ledger, restartable batches, snapshot and validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import base_rows, inst, line, order, period, tables, variant
from compare import spark_rows

from ordercash.plans import batch, report
from ordercash.sources import published
from ordercash.sources.snapshot import load_snapshot, snapshot_tables
from ordercash.sources.tables import SchemaMismatch, load_tables, read_table
from ordercash.sources.schemas import TRADE_LINE


def test_export_writes_ordered_files_and_reruns_in_place(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    folder = f"{scratch}/export"
    first_rows = spark_rows(batch.export_order_report(t, folder, 2024, 1000))
    again = batch.export_order_report(t, folder, 2024, 1000)
    expected = report.order_report(t, 2024, 1000)
    assert first_rows == spark_rows(again) == spark_rows(expected)
    keys = [(r["CODE_PRODUIT"], r["REF_COMMANDE"]) for r in again.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or "", k[1] is not None, k[1] or ""))
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    in_file_order = [
        (r["CODE_PRODUIT"], r["REF_COMMANDE"])
        for f in files
        for r in spark.read.parquet(f"{folder}/{f}").select("CODE_PRODUIT", "REF_COMMANDE").collect()
    ]
    assert in_file_order == keys


def test_stored_ledger_replaces_only_recomputed_years(spark, scratch):
    rows = variant(instalment=[
        inst(1001, 11, "100.00", 21),
        inst(1002, 11, "50.00", due=dt.datetime(2025, 5, 1)),
    ])
    folder = f"{scratch}/ledger"
    stored = batch.store_ledger(tables(spark, rows), folder)
    assert sorted(r["fiscal_year"] for r in stored.collect()) == [2024, 2025]
    rows["instalment"].append(inst(1003, 11, "25.00", due=dt.datetime(2025, 6, 1)))
    rows["instalment"].append(inst(1004, 11, "10.00", due=dt.datetime(2024, 6, 1)))
    stored = batch.store_ledger(tables(spark, rows), folder, years=[2025])
    got = {(r["fiscal_year"], r["invoice_line_id"]): str(r["scheduled"]) for r in stored.collect()}
    assert got == {(2024, 21): "100.000000", (2025, None): "75.000000"}


def test_a_year_that_becomes_empty_loses_its_rows(spark, scratch):
    rows = variant(instalment=[inst(1001, 11, "100.00", 21)])
    assert batch.store_ledger(tables(spark, rows), scratch).count() == 1
    rows["instalment"] = [inst(1001, 11, "100.00", 21, due=dt.datetime(2025, 3, 1))]
    assert batch.store_ledger(tables(spark, rows), scratch, years=[2024]).count() == 0
    assert [r["fiscal_year"] for r in batch.store_ledger(tables(spark, rows), scratch).collect()] == [2025]


def test_an_empty_ledger_can_be_stored_and_read(spark, scratch):
    stored = batch.store_ledger(tables(spark, variant(instalment=[])), scratch)
    assert stored.count() == 0 and stored.columns == list(batch.LEDGER_TABLE_COLUMNS)


def test_a_write_that_stops_before_it_is_published_changes_nothing(spark, scratch, monkeypatch):
    rows = variant(instalment=[inst(1001, 11, "100.00", 21)])
    before = spark_rows(batch.store_ledger(tables(spark, rows), scratch))

    def stop(*_):
        raise RuntimeError("stopped")

    rows["instalment"].append(inst(1002, 11, "50.00"))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(published, "write_manifest", stop)
        batch.store_ledger(tables(spark, rows), scratch)
    assert spark_rows(batch.read_ledger(spark, scratch)) == before
    assert batch.store_ledger(tables(spark, rows), scratch).count() == 2


def _write_source(spark, folder, rows):
    for name, frame in tables(spark, rows)._frames.items():
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_batch_skips_current_units_and_renews_changed_ones(spark, scratch):
    source, folder = f"{scratch}/source", f"{scratch}/units"
    _write_source(spark, source, base_rows())
    first = spark_rows(batch.report_by_structure_batch(load_tables(spark, source), folder, 2024))
    made = published.read_manifest(spark, folder)
    assert set(made) == {"1", "2"} and made["1"]["rows"] == len(first)
    batch.report_by_structure_batch(load_tables(spark, source), folder, 2024)
    assert published.read_manifest(spark, folder) == made

    rows = base_rows()
    rows["trade_doc"].append(order(5))
    rows["attribute_value"] = rows["attribute_value"] + period(5)
    _write_source(spark, source, rows)
    t = load_tables(spark, source)
    again = batch.report_by_structure_batch(t, folder, 2024)
    assert again.count() == len(first) + 1
    assert spark_rows(again.drop("scope_structure_id")) == spark_rows(report.order_report(t, 2024, 1))


def test_batch_of_a_user_without_units_is_empty(spark):
    import tempfile

    out = batch.report_by_year_batch(tables(spark, base_rows()), tempfile.mkdtemp(prefix="run-"), 999, [2024])
    assert out.count() == 0


def test_year_batch_writes_one_folder_per_year(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    folder = f"{scratch}/years"
    out = batch.report_by_year_batch(t, folder, 1, [2023, 2024])
    assert set(published.read_manifest(spark, folder)) == {"2023", "2024"}
    single = report.order_report(t, 2024, None, 1)
    assert spark_rows(out.where("ANNEE = 2024")) == spark_rows(single)


def test_snapshot_quarantines_broken_rows_and_skips_loaded_tables(spark, data_dir, scratch):
    counts = {r["table_name"]: r for r in load_snapshot(spark, f"{data_dir}/odd", f"{scratch}/snap").collect()}
    assert set(counts) == {"trade_doc", "trade_line", "instalment", "attribute_value", "doc_link", "party",
                           "org_unit", "product", "family", "course", "place", "code_list"}
    for name, r in counts.items():
        source = spark.read.parquet(f"{data_dir}/odd/{name}.parquet").count()
        assert r["rows_read"] == source and r["rows_written"] + r["rows_rejected"] == source
    loaded = snapshot_tables(spark, f"{scratch}/snap")
    assert loaded.trade_doc.count() == counts["trade_doc"]["rows_written"]
    before = published.read_manifest(spark, f"{scratch}/snap")
    load_snapshot(spark, f"{data_dir}/odd", f"{scratch}/snap")
    assert published.read_manifest(spark, f"{scratch}/snap") == before
    load_snapshot(spark, f"{data_dir}/sf0.001", f"{scratch}/snap")
    assert snapshot_tables(spark, f"{scratch}/snap").trade_doc.count() == spark.read.parquet(f"{data_dir}/sf0.001/trade_doc.parquet").count()


def test_schema_mismatch_fails_the_read(spark, scratch):
    path = f"{scratch}/bad_line"
    spark.createDataFrame([(1, "x")], "line_id long, doc_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, TRADE_LINE)


def test_one_file_without_a_column_fails_the_read(spark, scratch):
    rows = spark.createDataFrame([], TRADE_LINE)
    one = spark.createDataFrame([(1, 2, None, 3, None)], TRADE_LINE)
    one.unionByName(rows).coalesce(1).write.parquet(f"{scratch}/lines")
    one.drop("total").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/lines", TRADE_LINE)


def test_many_files_are_checked_in_one_job(spark, scratch):
    rows = spark.createDataFrame([(i, 2, None, 3, None) for i in range(40)], TRADE_LINE)
    rows.repartition(40).write.parquet(f"{scratch}/lines")
    context = spark.sparkContext
    context.setJobGroup("check", "")
    read_table(spark, f"{scratch}/lines", TRADE_LINE)
    context.setJobGroup("append", "")
    rows.repartition(5).write.mode("append").parquet(f"{scratch}/lines")
    context.setJobGroup("again", "")
    read_table(spark, f"{scratch}/lines", TRADE_LINE)
    context.setJobGroup("other", "")
    assert [len(context.statusTracker().getJobIdsForGroup(group)) for group in ("check", "again")] == [1, 1]


def test_validation_rules(spark):
    from ordercash.operators.validation import source_validation

    rows = base_rows()
    rows["trade_doc"].append(order(3, billed=999, product=777))
    rows["trade_line"] += [line(12, 99, "1.00"), line(32, 2, "-1.00", source=8888)]
    rows["instalment"] += [inst(1002, 4444, "1.00"), inst(1003, 11, "1.00", invoice_line=5555),
                           inst(1004, 11, "1.00", invoice_line=11), inst(1005, 11, "1.00", due=None)]
    got = sorted((r["rule"], r["row_id"]) for r in source_validation(tables(spark, rows)).collect())
    assert got == sorted([
        ("order_line_missing", 1002), ("invoice_line_missing", 1003), ("invoice_line_not_billing", 1004),
        ("line_header_missing", 12), ("credit_source_missing", 32), ("party_missing", 3),
        ("product_missing", 3), ("due_date_missing", 1005),
    ])
