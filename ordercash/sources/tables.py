"""Reading the source tables with their declared schemas.

``Tables`` hands out one DataFrame per source table, read on first use. Each
read is checked against the declared schema from the Parquet footer (a metadata
read only) and then performed with the declared schema, so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercash.sources.fs import data_files, fingerprint, parquet_layout
from ordercash.sources.schemas import PENDING_SCHEMAS, REFERENCE_TABLES, SCHEMAS

# Tables and files already checked against their declared schema, and reference-table row
# counts, keyed by file fingerprint: a file that changes is checked again.
_CHECKED: set[tuple] = set()
_ROW_COUNTS: dict[tuple, int] = {}
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    """Location of one table under a source folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if the files declare another shape."""
    if check:
        key = (fingerprint(spark, path), tuple(_shape(schema)))
        if key not in _CHECKED:
            check_files(spark, path, schema)
            _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def check_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail unless every data file of the table declares ``schema``.

    Spark would fill a column that one file lacks with NULLs, and amounts would vanish. Files mostly have the
    same footer, so Spark infers the columns of one file for each footer that differs. A table that gains files
    has only these checked.
    """
    expected = _shape(schema)
    new = [file for file in data_files(spark, path) if (file, tuple(expected)) not in _CHECKED]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        footers = pool.map(lambda file: parquet_layout(spark, file[0]), new)
        examples = {layout: file for file, layout in zip(new, footers)}
    for file, *_ in examples.values():
        found = _shape(spark.read.parquet(file).schema)
        if found != expected:
            raise SchemaMismatch(f"{file}: expected {expected}, found {found}")
    _CHECKED.update((file, tuple(expected)) for file in new)


class Tables:
    """The source tables of one snapshot, and those pending beside them, read lazily from ``root``.

    Tables may also be given directly as DataFrames (``frames``), which take
    precedence over the folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None,
                 check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._read_from_root: dict[str, bool] = {}
        self._ref_counts: dict[str, int] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        schema = None if name.startswith("_") else SCHEMAS.get(name) or PENDING_SCHEMAS.get(name)
        if schema is None:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, table_path(self.root, name), schema, self.check)
            self._read_from_root[name] = True
        return self._frames[name]

    def version(self) -> str | None:
        """Changes with any source file; None for tables that were given as DataFrames."""
        if self.root is None:
            return None
        files = [fingerprint(self.spark, table_path(self.root, name)) for name in sorted(SCHEMAS)]
        return hashlib.sha256(repr(files).encode()).hexdigest()

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def reference_counts(self) -> dict[str, int]:
        """Row counts of the reference tables, taken in one small job and kept per file version."""
        if self._ref_counts is None:
            keys = {}
            if self.root is not None:
                keys = {
                    name: fingerprint(self.spark, table_path(self.root, name))
                    for name in REFERENCE_TABLES
                    if name not in self._frames or self._read_from_root.get(name)
                }
            known = {name: _ROW_COUNTS[k] for name, k in keys.items() if k is not None and k in _ROW_COUNTS}
            missing = [name for name in REFERENCE_TABLES if name not in known]
            if missing:
                counts = [
                    self.table(name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
                    for name in missing
                ]
                for r in reduce(DataFrame.unionByName, counts).collect():
                    known[r["t"]] = int(r["n"])
                    if keys.get(r["t"]) is not None:
                        _ROW_COUNTS[keys[r["t"]]] = int(r["n"])
            self._ref_counts = known
        return self._ref_counts

    def dim(self, name: str) -> DataFrame:
        """A reference table, hinted for broadcast when its row count is within its bound.

        Past the bound the table is returned unhinted and joins fall back to a
        shuffle, so a reference table that grows never overloads executors.
        """
        df = self.table(name)
        if self.reference_counts()[name] <= REFERENCE_TABLES[name]:
            return F.broadcast(df)
        return df

    def bounded_by(self, df: DataFrame, name: str) -> DataFrame:
        """Hint ``df`` for broadcast when it is derived from reference table ``name`` within its bound.

        For results whose size follows a reference table (one row per product
        classification, per course), so the hint survives aggregates and
        explodes that Spark's own size estimate cannot see through.
        """
        if self.reference_counts()[name] <= REFERENCE_TABLES[name]:
            return F.broadcast(df)
        return df


def load_tables(spark: SparkSession, root: str, check: bool = True) -> Tables:
    """The source tables stored under ``root``, one ``<name>.parquet`` each."""
    return Tables(spark, root=root, check=check)
