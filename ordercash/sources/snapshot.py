"""Loading the source tables into a snapshot, with a quarantine for broken rows.

Each table is read with its declared schema (a file of another shape fails the
load), rows that break the table's never-NULL promise go to a quarantine table
as JSON with the table name, and every other row is written to the snapshot as
read: repeated rows, dangling ids and messy text are kept.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercash.sources.fs import fingerprint
from ordercash.sources.published import read_manifest, write_manifest
from ordercash.sources.schemas import NOT_NULL, SCHEMAS
from ordercash.sources.tables import Tables, read_table, table_path


def broken_rows(df: DataFrame, table: str) -> F.Column:
    """True for rows with a NULL in a column the table promises never to leave empty."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[table]])


def load_snapshot(spark: SparkSession, source_root: str, snapshot_root: str) -> DataFrame:
    """Load every source table into ``snapshot_root``; return per-table row counts.

    The accepted and the rejected rows of a table go to new folders, which a manifest names once both are
    complete. A table that has not changed since it was loaded is skipped.
    """
    manifest = read_manifest(spark, snapshot_root) or {}
    for name, schema in SCHEMAS.items():
        path = table_path(source_root, name)
        version = repr(fingerprint(spark, path))
        if manifest.get(name, {}).get("source") == version:
            continue
        source = read_table(spark, path, schema)
        broken = broken_rows(source, name)
        rejected = source.where(broken).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*source.columns)).alias("row")
        )
        load = uuid.uuid4().hex
        paths = {part: f"{snapshot_root}/{part}/{name}/{load}" for part in ("tables", "quarantine")}
        rejected.write.parquet(paths["quarantine"])
        source.where(~broken).write.parquet(paths["tables"])
        manifest[name] = {"source": version, "rows": source.count(), **paths}
        write_manifest(spark, snapshot_root, manifest)
    return snapshot_counts(spark, snapshot_root)


def snapshot_counts(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """(table_name, rows_read, rows_rejected, rows_written) of a loaded snapshot; the first is counted at the source."""

    def rows(path: str) -> int:
        return spark.read.parquet(path).count()

    counts = [
        (name, part["rows"], rows(part["quarantine"]), rows(part["tables"]))
        for name, part in (read_manifest(spark, snapshot_root) or {}).items()
    ]
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_rejected long, rows_written long")


def snapshot_tables(spark: SparkSession, snapshot_root: str) -> Tables:
    """``Tables`` over a loaded snapshot."""
    manifest = read_manifest(spark, snapshot_root) or {}
    return Tables(spark, frames={name: spark.read.schema(SCHEMAS[name]).parquet(part["tables"]) for name, part in manifest.items()})
