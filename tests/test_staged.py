"""The staged summary equals the same figures computed branch by branch without staging."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordercash.operators import ledger
from ordercash.plans.staged import stage_summary
from ordercash.sources.tables import load_tables


def _ledger_figures(df):
    r = df.agg(
        F.count_distinct("invoice_line_id").alias("lines"), F.count(F.lit(1)).alias("rows"),
        F.sum("scheduled").alias("s"), F.sum("invoiced").alias("i"), F.sum("paid").alias("p"),
    ).collect()[0]
    return (r["lines"], r["rows"], r["s"], r["i"], r["p"])


def test_stage_summary_matches_unstaged_branches(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    got = {r["branch"]: r for r in stage_summary(t, 2024, 1000).collect()}

    for name, fn in (("coverage_single", ledger.coverage_single), ("coverage_multi", ledger.coverage_multi)):
        cover = fn(t, 2024, 1000)
        assert (got[name]["invoice_lines"], got[name]["rows"]) == (cover.count(), cover.agg(F.sum("n")).collect()[0][0])

    for name, fn in (("allocate_single", ledger.allocate_single), ("allocate_multi", ledger.allocate_multi),
                     ("uninvoiced_schedule", ledger.uninvoiced_schedule)):
        r = got[name]
        assert (r["invoice_lines"], r["rows"], r["scheduled"], r["invoiced"], r["paid"]) == _ledger_figures(
            fn(t, 2024, 1000))
