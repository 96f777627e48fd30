"""Links from documents to courses and enrolments.

``doc_link`` grows with the business and repeats rows; one aggregation per
document gives both the primary course and the enrolment count, so the table is
shuffled once for the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.operators.attributes import order_docs
from ordercash.sources.tables import Tables


def scan_link_view(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Course links as (doc_id, course_id) pairs, repeats and NULL courses kept."""
    return t.doc_link.where(F.col("link_type") == codes.course_link).select("doc_id", "course_id")


def distinct_course_links(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Distinct (doc_id, course_id) course links; a NULL course is one value of its own."""
    return scan_link_view(t, codes).distinct()


def link_summary(t: Tables, codes: Codes = CODES, documents: DataFrame | None = None) -> DataFrame:
    """Per document: course-link count, non-NULL course count, smallest course id, enrolment count.

    With ``documents`` (a frame of ``doc_id``), only their links are aggregated.
    """
    kind = F.col("link_type")
    is_course = kind == codes.course_link
    links = t.doc_link.where(kind.isin(codes.course_link, codes.enrolment_link))
    if documents is not None:
        links = links.join(documents, "doc_id", "left_semi")
    return (
        links.groupBy("doc_id")
        .agg(
            F.count(F.when(is_course, F.lit(1))).alias("course_links"),
            F.count(F.when(is_course, F.col("course_id"))).alias("known_courses"),
            F.min(F.when(is_course, F.col("course_id"))).alias("min_course_id"),
            F.count(F.when(kind == codes.enrolment_link, F.lit(1))).alias("enrolments"),
        )
    )


def course_details(t: Tables) -> DataFrame:
    """(course_id, ACTION, LIB_ACTION, MODALITE_APP, CODE_LIEU_ACTION, LIEU_ACTION)."""
    modes = t.dim("code_list").select(F.col("code_id").alias("mode_id"), F.col("label").alias("MODALITE_APP"))
    places = t.dim("place").select(
        "place_id", F.col("code").alias("CODE_LIEU_ACTION"), F.col("label").alias("LIEU_ACTION")
    )
    return (
        t.dim("course")
        .join(modes, "mode_id", "left")
        .join(places, "place_id", "left")
        .select(
            "course_id",
            F.col("reference").alias("ACTION"),
            F.col("title").alias("LIB_ACTION"),
            "MODALITE_APP",
            "CODE_LIEU_ACTION",
            "LIEU_ACTION",
        )
    )


def linked_courses(summary: DataFrame, t: Tables) -> DataFrame:
    """Primary course with its details, and ``enrolments``, of each row of ``link_summary``.

    The primary course is the smallest course id, but NULL as soon as one link has a NULL id:
    a NULL ranks first, which plain ``min`` would skip. Without course links it is NULL too.
    """
    course = F.when(F.col("known_courses") == F.col("course_links"), F.col("min_course_id"))
    chosen = summary.select("doc_id", course.alias("course_id"), "enrolments")
    return chosen.join(t.bounded_by(course_details(t), "course"), "course_id", "left")


def primary_course(t: Tables, codes: Codes = CODES) -> DataFrame:
    """One course per document with a course link, with its title, delivery mode and venue."""
    with_course = link_summary(t, codes).where(F.col("course_links") > 0)
    return linked_courses(with_course, t).select(
        "doc_id", "course_id", "ACTION", "LIB_ACTION", "MODALITE_APP", "CODE_LIEU_ACTION", "LIEU_ACTION"
    )


def order_enrolment_count(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Enrolment links of each order, repeats counted, 0 when none."""
    counts = (
        t.doc_link.where(F.col("link_type") == codes.enrolment_link)
        .groupBy(F.col("doc_id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        order_docs(t, codes)
        .select("order_id")
        .join(counts, "order_id", "left")
        .select("order_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("NB_INS"))
    )
