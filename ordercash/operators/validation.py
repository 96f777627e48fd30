"""Checks for broken links and unusable rows that silently drop amounts.

Every rule is an anti join or a filter over a whole table, so the checks run
as one distributed job whatever the data size; each rule names its table and
the id of the offending row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.attributes import order_docs
from ordercash.sources.tables import Tables


def _violations(rows: DataFrame, rule: str, table: str, id_col: str) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"))


def source_validation(t: Tables, codes: Codes = CODES) -> DataFrame:
    """One row per (rule, row) violation: (rule, table_name, row_id)."""
    line_ids = t.trade_line.select(F.col("line_id"))
    inst = t.instalment
    orders = order_docs(t, codes)
    parties = t.party.select("party_id")

    order_line_missing = inst.join(
        line_ids.withColumnRenamed("line_id", "order_line_id"), "order_line_id", "left_anti"
    )
    linked = inst.where(F.col("invoice_line_id").isNotNull())
    invoice_line_missing = linked.join(
        line_ids.withColumnRenamed("line_id", "invoice_line_id"), "invoice_line_id", "left_anti"
    )
    headers = t.trade_doc.select(F.col("doc_id"), F.col("doc_type"))
    not_billing = (
        linked.join(
            t.trade_line.select(F.col("line_id").alias("invoice_line_id"), "doc_id"), "invoice_line_id"
        )
        .join(headers, "doc_id")
        .where(~F.col("doc_type").isin(*codes.billing_types))
    )
    line_header_missing = t.trade_line.join(headers.select("doc_id"), "doc_id", "left_anti")
    credit_source_missing = t.trade_line.where(F.col("source_line_id").isNotNull()).join(
        line_ids.withColumnRenamed("line_id", "source_line_id"), "source_line_id", "left_anti"
    )
    known_billed = orders.join(parties.withColumnRenamed("party_id", "billed_id"), "billed_id", "left_semi")
    known_both = known_billed.join(parties.withColumnRenamed("party_id", "served_id"), "served_id", "left_semi")
    party_missing = orders.select("order_id").join(known_both.select("order_id"), "order_id", "left_anti")
    product_missing = orders.where(F.col("product_id").isNotNull()).join(
        t.dim("product").select("product_id"), "product_id", "left_anti"
    )
    due_missing = inst.where(F.col("due_at").isNull())

    parts = [
        _violations(order_line_missing, "order_line_missing", "instalment", "instalment_id"),
        _violations(invoice_line_missing, "invoice_line_missing", "instalment", "instalment_id"),
        _violations(not_billing, "invoice_line_not_billing", "instalment", "instalment_id"),
        _violations(line_header_missing, "line_header_missing", "trade_line", "line_id"),
        _violations(credit_source_missing, "credit_source_missing", "trade_line", "line_id"),
        _violations(party_missing, "party_missing", "trade_doc", "order_id"),
        _violations(product_missing, "product_missing", "trade_doc", "order_id"),
        _violations(due_missing, "due_date_missing", "instalment", "instalment_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per rule."""
    return violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
