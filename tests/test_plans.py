"""Plan shape: no Python evaluation, no cartesian product, filters reach the scans."""

from __future__ import annotations

import re

from builders import base_rows, tables
from ordercash.operators import ledger
from ordercash.plans import report
from ordercash.sources.tables import load_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 2000)  # else long filter lists are cut
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_runs_in_the_jvm_without_cartesian_products(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    for df in (report.order_report(t, 2024, 1000), report.order_report(t, 2024, None, 1),
               report.report_rows(t, range(2019, 2027), report.EVERY_UNIT)):
        plan = _plan(df)
        assert not [word for word in FORBIDDEN if word in plan]


def test_ledger_filters_reach_the_scans(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(ledger.order_year_ledger(t, 2024, 1000))
    assert "GreaterThanOrEqual(due_at,2024-01-01T00:00)" in plan
    assert "EqualTo(doc_type,1400002)" in plan
    assert "EqualTo(structure_id,1000)" in plan


def test_reference_tables_are_broadcast(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    plan = report.order_report(t, 2024, 1000)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_report_reads_attributes_and_links_once(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    plan = report.order_report(t, 2024, 1000)._jdf.queryExecution().optimizedPlan().toString()
    relations = [row for row in plan.splitlines() if "Relation [" in row]
    assert sum("attribute_id#" in row for row in relations) == 1
    assert sum("link_type#" in row for row in relations) == 1


def test_ledger_exchanges_billed_rows_by_line_only(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables too large to broadcast
    try:
        plan = _plan(ledger.ledger_all_years(tables(spark, base_rows())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # By line and year go the bare counts alone.
    assert len(re.findall(r"Exchange hashpartitioning\(invoice_line_id#\d+L, fiscal_year#\d+, ", plan)) == 1
