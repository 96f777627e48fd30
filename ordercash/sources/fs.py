"""Folder checks on whatever file system a path names (local, HDFS, object stores).

Uses the Hadoop file system the session is configured with, so the same code
works on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, length, modification time) of a file or folder; None when it does not exist.

    A folder's length and time are those of its content summary, so adding or
    replacing a file changes the fingerprint.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        stamp = max((int(f.getModificationTime()) for f in fs.listStatus(p)), default=0)
        return (path, int(summary.getLength()), stamp)
    return (path, int(status.getLen()), int(status.getModificationTime()))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly below ``folder``; none when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the data files of the finished write ``source`` into ``target``, made if missing, with ``prefix`` before their names.

    A stream that reads ``target`` sees each file whole or not at all.
    """
    fs, to = _fs_and_path(spark, target)
    fs.mkdirs(to)
    for name in children(spark, source):
        if not name.startswith(("_", ".")):
            _, file = _fs_and_path(spark, f"{source}/{name}")
            _, moved = _fs_and_path(spark, f"{target}/{prefix}{name}")
            if not fs.rename(file, moved):
                raise OSError(f"{file} could not be moved to {moved}")


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of a table's data files: ``path`` itself, or all below it that are not hidden."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return [(path, 0, 0)]
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")) and file.getLen():
            found.append((file.getPath().toString(), int(file.getLen()), int(file.getModificationTime())))
    return sorted(found)


def parquet_layout(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """The columns that a Parquet file's footer declares, as text, and Spark's own note of them if it has one."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        footer = reader.getFileMetaData()
        return footer.getSchema().toString(), footer.getKeyValueMetaData().get("org.apache.spark.sql.parquet.row.metadata")
    finally:
        reader.close()
