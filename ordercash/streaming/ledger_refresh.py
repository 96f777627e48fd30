"""Keep the stored all-years ledger current as documents, lines and instalments are appended.

The three tables arrive as Structured Streaming file sources of appended rows.
They are merged into one tagged stream so that every micro-batch sees the new
rows of all three at once, and ``foreachBatch`` then:

1. writes the columns of the batch's rows that the ledger reads under
   ``base/<table>/epoch=<batch id>``; a batch that is replayed after a failure
   rewrites its own folder, so no row is counted twice;
2. finds the fiscal years the new rows touch: years of new instalments, and of
   existing instalments on any line the batch adds, corrects with a credit, or
   whose document gains a header or a line (its line count changes). Only
   instalments of years not yet found are searched, and most often few are left;
3. recomputes the ledger of those years from the accumulated tables and
   replaces those years of the stored ledger in one step.

The stream's checkpoint records which files were processed, so a restarted
refresh resumes where it stopped. The first batch over an empty store computes
every year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import fiscal_year
from ordercash.plans.batch import read_ledger, store_ledger
from ordercash.sources.published import is_published
from ordercash.sources.schemas import SCHEMAS
from ordercash.sources.tables import Tables

#: The streamed tables and the columns of each that the ledger is computed from.
STREAMED = {
    "trade_doc": ("doc_id", "doc_type", "status_id", "structure_id", "paid"),
    "trade_line": ("line_id", "doc_id", "source_line_id", "total"),
    "instalment": ("instalment_id", "order_line_id", "invoice_line_id", "amount", "starts_at", "due_at"),
}


def appended_rows(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the rows appended to the three landing folders, tagged by table."""
    parts = []
    for name in STREAMED:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(f"{landing_root}/{name}")
        cols = [F.lit(name).alias("table_name")]
        for other in STREAMED:
            if other == name:
                cols.append(F.struct(*stream.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
        parts.append(stream.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def _stored_rows(spark: SparkSession, store_root: str, epoch: int | None = None) -> dict[str, DataFrame]:
    """The accumulated rows of each streamed table, or only those of one batch."""
    part = "" if epoch is None else f"/epoch={epoch}"
    return {
        name: spark.read.schema(SCHEMAS[name]).parquet(f"{store_root}/base/{name}{part}").select(*columns)
        for name, columns in STREAMED.items()
    }


def touched_years(base: dict[str, DataFrame], new: dict[str, DataFrame]) -> list[int]:
    """The fiscal years whose ledger the ``new`` rows can change, given all rows in ``base``."""
    year = fiscal_year("starts_at", "due_at").alias("fiscal_year")
    new_lines = new["trade_line"]
    docs = new["trade_doc"].select("doc_id").unionByName(new_lines.select("doc_id"))
    corrected = new_lines.where(F.col("source_line_id").isNotNull()).select(F.col("source_line_id").alias("line_id"))
    changed_lines = (
        new_lines.select("line_id").unionByName(corrected),
        base["trade_line"].join(docs, "doc_id", "left_semi").select("line_id"),
    )

    def years_of(rows: DataFrame) -> set[int]:
        return {r["fiscal_year"] for r in rows.select("fiscal_year").where(F.col("fiscal_year").isNotNull()).distinct().collect()}

    years = years_of(new["instalment"].select(year))
    dated = base["instalment"].select("order_line_id", "invoice_line_id", year)
    for lines in changed_lines:
        others = dated.where(F.col("fiscal_year").isNotNull() & ~F.col("fiscal_year").isin(*years))
        if others.isEmpty():
            break
        links = others.select("fiscal_year", F.col("order_line_id").alias("line_id")).unionByName(
            others.where(F.col("invoice_line_id").isNotNull()).select("fiscal_year", F.col("invoice_line_id").alias("line_id"))
        )
        years |= years_of(links.join(lines, "line_id", "left_semi"))
    return sorted(years)


class LedgerRefresh:
    """The ``foreachBatch`` handler that applies one micro-batch to the stored ledger."""

    def __init__(self, store_root: str, codes: Codes = CODES):
        self.store_root = store_root.rstrip("/")
        self.codes = codes

    @property
    def ledger_folder(self) -> str:
        return f"{self.store_root}/ledger"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for name, columns in STREAMED.items():
            rows = batch.where(F.col("table_name") == name).select(*(f"{name}.{c}" for c in columns))
            rows.write.mode("overwrite").parquet(f"{self.store_root}/base/{name}/epoch={batch_id}")
        base = _stored_rows(spark, self.store_root)
        tables = Tables(spark, frames=base)
        if not is_published(spark, self.ledger_folder):
            store_ledger(tables, self.ledger_folder, None, self.codes)
            return
        years = touched_years(base, _stored_rows(spark, self.store_root, batch_id))
        if years:
            store_ledger(tables, self.ledger_folder, years, self.codes)


def start_ledger_refresh(spark: SparkSession, landing_root: str, store_root: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         codes: Codes = CODES) -> StreamingQuery:
    """Start the refresh stream; with ``available_now`` it stops once every landed file is applied.

    ``landing_root`` holds one folder per streamed table that producers append
    Parquet files to; ``store_root`` keeps what the ledger needs of all rows so far, and the ledger;
    ``checkpoint`` records the stream's progress.
    """
    handler = LedgerRefresh(store_root, codes)
    writer = (
        appended_rows(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_ledger(spark: SparkSession, store_root: str) -> DataFrame:
    """The ledger table kept by the refresh."""
    return read_ledger(spark, f"{store_root.rstrip('/')}/ledger")
