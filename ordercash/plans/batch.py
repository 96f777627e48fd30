"""Stored results: the yearly ledger, the report export and the batch reports.

Batches compute their keys (units or years) in groups, each one Spark job that is
published in one step. A batch that is started again skips the keys that were made
from the same source files, and makes the others anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordercash.codes import CODES, Codes
from ordercash.operators.ledger import LEDGER_COLUMNS, ledger_detail
from ordercash.plans.report import EVERY_UNIT, REPORT_COLUMNS, USER_UNITS, order_report, report_rows, sort_keys
from ordercash.sources.published import publish, read_manifest, read_published
from ordercash.sources.sinks import read_ordered, write_ordered
from ordercash.sources.tables import Tables

LEDGER_TABLE_COLUMNS = ("fiscal_year", *LEDGER_COLUMNS)
LEDGER_SCHEMA = StructType(
    [
        StructField("fiscal_year", IntegerType(), True),
        StructField("order_id", LongType(), True),
        StructField("invoice_line_id", LongType(), True),
        *(StructField(c, DecimalType(38, 6), True) for c in ("scheduled", "invoiced", "paid")),
    ]
)
#: Units or years that a batch computes and publishes together; a stop loses at most so many.
KEYS_AT_ONCE = 20


def store_ledger(t: Tables, folder: str, years: Iterable[int] | None = None, codes: Codes = CODES) -> DataFrame:
    """Compute the ledger of ``years`` (every year when None) into a table with a part for each fiscal year.

    All requested years are replaced in one step, also those that have no rows any more; others stay.
    Returns the stored table.
    """
    years = None if years is None else list(years)
    publish(ledger_detail(t, years, codes).select(*LEDGER_TABLE_COLUMNS), folder, "fiscal_year", years)
    return read_ledger(t.spark, folder)


def read_ledger(spark, folder: str) -> DataFrame:
    """The stored ledger table with its declared column types."""
    return read_published(spark, folder, LEDGER_SCHEMA)


def order_report_columns_schema() -> StructType:
    """Schema of the report columns as the report produces them."""
    types = {
        "NB_INS": LongType(),
        "VERSION": IntegerType(),
        "DATE_DEB": TimestampNTZType(),
        "DATE_FIN": TimestampNTZType(),
        "MONTANT_MARCHE": DecimalType(12, 2),
        "MONTANT_TOTAL": DecimalType(18, 2),
        "MONTANT_ECH_EX": DecimalType(38, 6),
        "MONTANT_FACTURE_EX": DecimalType(38, 6),
        "MONTANT_REGLE_EX": DecimalType(38, 6),
    }
    return StructType([StructField(c, types.get(c, StringType()), True) for c in REPORT_COLUMNS])


def export_order_report(t: Tables, folder: str, year: int, structure_id: int | None = None,
                        user_id: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Write the yearly report as ordered Parquet files and return it read back from them."""
    report = order_report(t, year, structure_id, user_id, codes)
    write_ordered(report, folder, sort_keys())
    return read_ordered(t.spark, folder, order_report_columns_schema(), sort_keys())


def _batch(t: Tables, folder: str, key: str, keys: Iterable[int], rows_for: Callable[[list[int]], DataFrame]) -> DataFrame:
    """Publish ``rows_for(keys)`` in groups, skipping keys already made from the same source files."""
    spark, source = t.spark, t.version()
    schema = StructType([StructField(key, LongType(), True), *order_report_columns_schema().fields])
    made = read_manifest(spark, folder) or {}
    current = {k for k, part in made.items() if source is not None and part["source"] == source}
    pending = sorted(int(k) for k in keys if str(int(k)) not in current)
    for i in range(0, len(pending), KEYS_AT_ONCE):
        group = pending[i : i + KEYS_AT_ONCE]
        rows = rows_for(group).select(F.col(key).cast("long").alias(key), *REPORT_COLUMNS)
        publish(rows, folder, key, group, source)
    return read_published(spark, folder, schema)


def report_by_structure_batch(t: Tables, folder: str, year: int, codes: Codes = CODES) -> DataFrame:
    """The yearly report of every unit, one output folder per unit, restartable.

    Each unit's rows are those of its own single-unit report: its ledger keeps
    only instalments that unit invoiced, or uninvoiced ones of its orders.
    """
    units = [r["structure_id"] for r in t.org_unit.select("structure_id").distinct().collect()]

    def rows_for(keys: list[int]) -> DataFrame:
        return report_rows(t, [year], EVERY_UNIT, codes=codes).where(F.col("scope_structure_id").isin(*keys))

    return _batch(t, folder, "scope_structure_id", units, rows_for)


def report_by_year_batch(t: Tables, folder: str, user_id: int, years: Iterable[int],
                         codes: Codes = CODES) -> DataFrame:
    """The user's all-units report for each year, one output folder per year, restartable."""
    def rows_for(keys: list[int]) -> DataFrame:
        return report_rows(t, keys, USER_UNITS, user_id=user_id, codes=codes).withColumnRenamed("year", "fiscal_year")

    return _batch(t, folder, "fiscal_year", set(years), rows_for).select(*REPORT_COLUMNS)
