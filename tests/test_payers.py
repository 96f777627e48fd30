"""Shared payers estimated from summaries stay close to exact numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import invoice, tables
from ordercash.operators.payers import overlap_errors, payer_overlap, payer_summaries
from ordercash.sources.schemas import SCHEMAS
from ordercash.sources.tables import Tables

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _bill(doc_id, unit, payer, month=6, **other):
    return invoice(doc_id, None, structure=unit) | dict(billed_id=payer, created_at=dt.datetime(2024, month, 30, 23)) | other


def test_few_payers_are_counted_exactly(spark):
    docs = [_bill(1, 1, 100), _bill(2, 1, 100, 12), _bill(3, 1, 101), _bill(4, 2, 100, 1), _bill(5, 3, 102), _bill(6, None, 100),
            _bill(7, 2, None), _bill(8, 4, 100, created_at=dt.datetime(2025, 1, 1))]
    found = payer_overlap(payer_summaries(tables(spark, {"trade_doc": docs})), FIRST, LAST)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1, 1), (1, 3, 2, 1, 0), (2, 3, 1, 1, 0)]


def test_many_payers_are_estimated_within_five_percent(spark):
    unit = F.col("id") % 3 + 1
    # Unit 1 has 100,000 payers; units 2 and 3 share half and a tenth of theirs with it.
    payer = F.when(unit == 1, F.col("id")).when(unit == 2, F.col("id") * 2 - 2).otherwise(F.col("id") * 10 - 20)
    values = {"structure_id": unit, "billed_id": payer, "doc_id": F.col("id"), "doc_type": F.lit(1400004),
              "created_at": F.lit("2024-03-05").cast("timestamp_ntz")}
    schema = SCHEMAS["trade_doc"]
    docs = spark.range(300_000).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))
    t = Tables(spark, frames={"trade_doc": docs})
    errors = overlap_errors(t, payer_overlap(payer_summaries(t), FIRST, LAST), FIRST, LAST).collect()
    assert len(errors) == 3 and all(r["error"] < 0.05 for r in errors)
