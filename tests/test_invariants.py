"""Properties the ledger must have whatever the data: disjoint coverage, unique keys, full shares."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from compare import spark_rows
from ordercash.operators import ledger
from ordercash.sources.tables import load_tables


def test_coverage_sets_are_disjoint(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    single = ledger.coverage_single(t, 2024).select("invoice_line_id")
    multi = ledger.coverage_multi(t, 2024).select("invoice_line_id")
    assert single.join(multi, "invoice_line_id").count() == 0
    assert single.count() > 0 and multi.count() > 0


def test_ledger_is_unique_on_order_and_line(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    df = ledger.order_year_ledger(t, 2024)
    assert df.count() == df.select("order_id", "invoice_line_id").distinct().count()


def test_invoiced_shares_add_up_to_the_line(spark, data_dir):
    """Over the orders of one line, invoiced shares sum to k*T + C, within the rounding of each share."""
    t = load_tables(spark, f"{data_dir}/sf0.01")
    detail = ledger.ledger_detail(t, [2024]).where(F.col("invoice_line_id").isNotNull())
    facts = ledger.billing_line_facts(t).select("invoice_line_id", "T", "k", "C")
    sums = detail.groupBy("invoice_line_id").agg(F.sum("invoiced").alias("s"), F.count(F.lit(1)).alias("rows"))
    checked = sums.join(facts, "invoice_line_id").where(F.col("T").isNotNull()).collect()
    assert checked
    for r in checked:
        expected = r["k"] * r["T"] + r["C"]
        assert abs(r["s"] - expected) <= Decimal("0.000001") * r["rows"]


def test_early_unit_filter_equals_late_filter(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    early = ledger.ledger_detail(t, [2024], structure_id=1000)
    late = ledger.scope_to_structure(ledger.ledger_detail(t, [2024]), 1000)
    assert spark_rows(early) == spark_rows(late.select(*early.columns))


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(ledger.ledger_all_years(load_tables(spark, source)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(ledger.ledger_all_years(load_tables(spark, source)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
