"""Versions of an order: which one was in force at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.sources.tables import Tables


def version_at_enrolment(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each enrolment link of an order with the version of the order that was in force when it was linked.

    The version in force is the one created last; of several, that with the highest version number, NULL being
    lowest, then the highest id. It is looked up within each reference and month, and carried over from the
    months before, so that a reference with very many enrolments is spread over tasks.
    """
    orders = t.trade_doc.filter(F.col("doc_type") == codes.order_type)
    links = t.doc_link.filter((F.col("link_type") == codes.enrolment_link) & F.col("enrolment_id").isNotNull())
    links = links.select("doc_id", "enrolment_id", "linked_at").distinct().join(orders.select("doc_id", "reference"), "doc_id")
    version = F.struct("created_at", "version", "doc_id")
    link = F.struct("doc_id", "enrolment_id", "linked_at")
    events = orders.select("reference", F.col("created_at").alias("at"), version.alias("made")).unionByName(
        links.select("reference", F.col("linked_at").alias("at"), link.alias("link")), allowMissingColumns=True
    )
    events = events.withColumn("month", F.year("at") * 12 + F.month("at"))
    # Versions of the same moment count as well: the frame ends behind all rows of that moment.
    until_now = Window.partitionBy("reference", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("reference").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("reference", "month").agg(F.max("made").alias("last"))
    months = months.select("reference", "month", F.max("last").over(before).alias("carried"))
    found = events.withColumn("latest", F.max("made").over(until_now)).filter("link IS NOT NULL").join(months, ["reference", "month"])
    in_force = F.coalesce("latest", "carried")
    return found.select("link.*", in_force["doc_id"].alias("order_id"), in_force["version"].alias("version"))
