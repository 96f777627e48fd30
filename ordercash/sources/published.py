"""Stored tables whose parts are replaced all at once.

A stored table is a folder of parts, one for each key (a fiscal year, a unit, a
run). Every write goes to new folders; then one small manifest, which names the
folder of each key, is published. Readers follow the newest complete manifest, so
they see all parts of a write or none, and a write that stops half-way changes
nothing. A key that a write was asked for but that has no rows loses its old part.

The manifest also keeps what each part was made from, so that a job can tell
whether a part is still current. Folders that no manifest names any more are left
for the operator of the store to clear.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercash.sources.fs import children, exists, is_committed

Manifest = dict[str, dict]


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    names = (name for name in children(spark, f"{folder}/_manifest") if name.isdigit())
    return sorted((int(n) for n in names if is_committed(spark, f"{folder}/_manifest/{n}")), reverse=True)


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """The newest complete manifest: by key, the ``path`` of its part, its ``rows`` and its ``source``."""
    numbers = _numbers(spark, folder)
    if not numbers:
        return None
    return json.loads(spark.read.text(f"{folder}/_manifest/{numbers[0]}", wholetext=True).first()[0])


def write_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    """Publish ``manifest``; it counts once its write has been committed."""
    used = [int(name) for name in children(spark, f"{folder}/_manifest") if name.isdigit()]
    row = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string").coalesce(1)
    row.write.text(f"{folder}/_manifest/{max(used, default=0) + 1}")


def publish(
    df: DataFrame, folder: str, key: str, keys: Iterable[object] | None = None, source: str | None = None
) -> DataFrame:
    """Replace the parts of ``keys`` (every part when None) by the rows of ``df``, in one step; returns the table.

    Rows are not gathered by key, which may hold a third of them: each task writes a file for each of its keys.
    """
    spark = df.sparkSession
    version = f"{folder}/data/{uuid.uuid4().hex}"
    df.withColumn("_part", F.col(key).cast("string")).sortWithinPartitions("_part").write.partitionBy("_part").parquet(version)
    counts = {}
    if any(name.startswith("_part=") for name in children(spark, version)):
        stored = spark.read.schema("_part string").parquet(version)
        counts = {r["_part"]: r["count"] for r in stored.groupBy("_part").count().collect()}
    manifest = {} if keys is None else (read_manifest(spark, folder) or {})
    wanted = set(counts) if keys is None else {str(k) for k in keys}
    for part in wanted:
        path = f"{version}/_part={part}" if part in counts else None
        manifest[part] = {"path": path, "rows": counts.get(part, 0), "source": source}
    write_manifest(spark, folder, manifest)
    return read_published(spark, folder, df.schema)


def read_published(spark: SparkSession, folder: str, schema: StructType, keys: Iterable[object] | None = None) -> DataFrame:
    """The stored table, or only the parts of ``keys``; without any rows, an empty table."""
    manifest = read_manifest(spark, folder) or {}
    wanted = None if keys is None else {str(k) for k in keys}
    paths = sorted(m["path"] for k, m in manifest.items() if m["path"] and (wanted is None or k in wanted))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def is_published(spark: SparkSession, folder: str) -> bool:
    """True once anything was published to ``folder``, even an empty table."""
    return exists(spark, f"{folder}/_manifest") and bool(_numbers(spark, folder))
