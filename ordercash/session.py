"""Session settings and the shared folder that jobs write to.

Jobs that persist results (exports, batches, snapshots, the stored ledger) put
them under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by every executor and survives the loss of any of them.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from runtime sizes and
# splits skewed join partitions; the session time zone is pinned so that
# timestamp texts never shift.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ordercash", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="ordercash-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of one job under the shared folder."""
    return f"{shared_dir(spark)}/ordercash/{job}"
