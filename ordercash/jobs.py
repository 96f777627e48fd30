"""Runnable jobs: each reads the source tables under a folder and returns its result.

Every job takes ``(spark, source)`` where ``source`` is the folder holding one
``<table>.parquet`` per source table, plus keyword parameters; the defaults
are the example run of each job (fiscal year 2024, unit 1000, user 1). Jobs
that persist results write under ``output`` (by default a folder named after
the job below the session's shared ``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercash import __version__
from ordercash.operators import (
    amendments,
    attributes,
    billing,
    closing,
    contracts,
    courses,
    credit_sources,
    documents,
    duplicates,
    family_tree,
    forecast,
    ledger,
    parties,
    payers,
    products,
    schedule,
    settlement,
    totals,
    validation,
    versions,
)
from ordercash.plans import batch, report, staged
from ordercash.plans.report_totals import report_totals as totals_of_report
from ordercash.session import output_dir
from ordercash.sources.published import publish, read_published
from ordercash.sources.snapshot import load_snapshot
from ordercash.sources.tables import Tables, load_tables, table_path
from ordercash.sources.working import materialise
from ordercash.streaming import overdue

YEAR = 2024
STRUCTURE = 1000
USER = 1
BACKLOG_DATE = dt.datetime(2026, 9, 30)
BATCH_YEARS = tuple(range(2019, 2027))
FORECAST_YEAR = 2025
OVERLAP_MONTHS = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def _tables(spark: SparkSession, source: str) -> Tables:
    return load_tables(spark, source)


def _out(spark: SparkSession, job: str, output: str | None, source: str) -> str:
    """The job's output folder: ``output``, or one per job and source folder under the shared folder.

    Keying the default by source and library version keeps a restarted batch
    on the same source resuming its own progress, and never lets runs on other
    sources, or of another version, mix.
    """
    if output:
        return output.rstrip("/")
    key = hashlib.sha1(f"{__version__}:{source.rstrip('/')}".encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark, job)}/{key}"


# Scans, filters and projections.

def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Document table columns exactly as stored, read with the declared schema."""
    return documents.scan_table(_tables(spark, source))


def scan_link_view(spark: SparkSession, source: str) -> DataFrame:
    """Course links of documents as (doc_id, course_id) pairs."""
    return courses.scan_link_view(_tables(spark, source))


def project_alias(spark: SparkSession, source: str) -> DataFrame:
    """Order header fields under their report names."""
    return documents.project_alias(_tables(spark, source))


def enabled_orders(spark: SparkSession, source: str) -> DataFrame:
    """Order documents that are not disabled."""
    return documents.enabled_orders(_tables(spark, source))


def live_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents whose status is live."""
    return documents.live_documents(_tables(spark, source))


def documents_of_structure(spark: SparkSession, source: str, structure_id: int | None = STRUCTURE) -> DataFrame:
    """Documents of one unit, or all documents when no unit is given."""
    return documents.documents_of_structure(_tables(spark, source), structure_id)


def uninvoiced_instalments(spark: SparkSession, source: str) -> DataFrame:
    """Instalments with no invoice link."""
    return billing.uninvoiced_instalments(_tables(spark, source))


def instalments_of_year(spark: SparkSession, source: str, year: int = YEAR) -> DataFrame:
    """Instalments of one fiscal year."""
    return billing.instalments_of_year(_tables(spark, source), year)


def instalment_fiscal_year(spark: SparkSession, source: str) -> DataFrame:
    """Fiscal year of every instalment."""
    return billing.instalment_fiscal_year(_tables(spark, source))


def billing_or_untyped_links(spark: SparkSession, source: str) -> DataFrame:
    """Instalments linked to an invoice, a credit note or no typed header."""
    return billing.billing_or_untyped_links(_tables(spark, source))


def orders_period_touching_year(spark: SparkSession, source: str, year: int = YEAR) -> DataFrame:
    """Orders whose typed contract period includes the year."""
    return attributes.orders_period_touching_year(_tables(spark, source), year)


# Joins and lookups.

def instalment_invoice_chain(spark: SparkSession, source: str) -> DataFrame:
    """Each instalment with its invoice line and invoice header."""
    return billing.instalment_invoice_chain(_tables(spark, source))


def instalment_order_header(spark: SparkSession, source: str) -> DataFrame:
    """Each instalment with its order header when its line belongs to an order."""
    return billing.instalment_order_header(_tables(spark, source))


def invoice_line_credits(spark: SparkSession, source: str) -> DataFrame:
    """Credit lines per corrected line."""
    return billing.invoice_line_credits(_tables(spark, source))


def invoice_line_counts(spark: SparkSession, source: str) -> DataFrame:
    """Each line with its document's line count."""
    return billing.invoice_line_counts(_tables(spark, source))


def product_family_links(spark: SparkSession, source: str) -> DataFrame:
    """Products through their family links."""
    return products.product_family_links(_tables(spark, source))


def family_with_parent(spark: SparkSession, source: str) -> DataFrame:
    """Each family with its parent."""
    return products.family_with_parent(_tables(spark, source))


def party_profile(spark: SparkSession, source: str) -> DataFrame:
    """Each party with company or person details merged."""
    return parties.party_profile(_tables(spark, source)).drop("person_name")


def order_attribute_rows(spark: SparkSession, source: str, attribute_id: int = 43) -> DataFrame:
    """One custom attribute attached to each order."""
    return attributes.order_attribute_rows(_tables(spark, source), attribute_id)


def order_activity_domain(spark: SparkSession, source: str) -> DataFrame:
    """Activity domain of each order from attribute 33."""
    return attributes.order_activity_domain(_tables(spark, source))


def orders_visible_to_user(spark: SparkSession, source: str, user_id: int = USER) -> DataFrame:
    """Orders of the units a user may see."""
    return documents.orders_visible_to_user(_tables(spark, source), user_id)


def order_structure_code(spark: SparkSession, source: str) -> DataFrame:
    """Code of each order's unit."""
    return documents.order_structure_code(_tables(spark, source))


def order_enrolment_count(spark: SparkSession, source: str) -> DataFrame:
    """Enrolment links of each order."""
    return courses.order_enrolment_count(_tables(spark, source))


def order_status_label(spark: SparkSession, source: str) -> DataFrame:
    """Status label of each order."""
    return documents.order_status_label(_tables(spark, source))


def product_theme(spark: SparkSession, source: str) -> DataFrame:
    """Main theme of each product."""
    return products.product_theme(_tables(spark, source))


def user_structures(spark: SparkSession, source: str, user_id: int = USER) -> DataFrame:
    """Units a user may see."""
    return documents.user_structures(_tables(spark, source), user_id)


def orders_with_known_parties(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose product and both parties exist."""
    return parties.orders_with_known_parties(_tables(spark, source))


# Aggregations and reconciliations.

def instalments_per_invoice_line(spark: SparkSession, source: str) -> DataFrame:
    """Instalments per invoice link over the whole table."""
    return billing.instalments_per_invoice_line(_tables(spark, source))


def order_schedule_totals(spark: SparkSession, source: str) -> DataFrame:
    """Each order's total against all its instalments."""
    return billing.order_schedule_totals(_tables(spark, source))


def distinct_course_links(spark: SparkSession, source: str) -> DataFrame:
    """Distinct document-course links."""
    return courses.distinct_course_links(_tables(spark, source))


def invoice_summary(spark: SparkSession, source: str) -> DataFrame:
    """Each invoice with lines, credits and instalments billed."""
    return billing.invoice_summary(_tables(spark, source))


def invoice_lines_without_instalments(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines that bill no instalment."""
    return billing.invoice_lines_without_instalments(_tables(spark, source))


def invoice_line_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Each invoice line's total against the live instalments it bills."""
    return billing.invoice_line_reconciliation(_tables(spark, source))


def invoice_outstanding(spark: SparkSession, source: str) -> DataFrame:
    """Invoices not exactly paid, net of credits."""
    return billing.invoice_outstanding(_tables(spark, source))


def order_invoice_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Which invoices bill which orders."""
    return billing.order_invoice_pairs(_tables(spark, source))


def amendment_shared_links(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines billed through a replaced order version and another order."""
    return billing.amendment_shared_links(_tables(spark, source))


def lines_spanning_years(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines whose in-scope instalments span several fiscal years."""
    return billing.lines_spanning_years(_tables(spark, source))


def billing_backlog(spark: SparkSession, source: str, as_of: dt.datetime = BACKLOG_DATE) -> DataFrame:
    """Due but uninvoiced instalments of live orders, per order."""
    return billing.billing_backlog(_tables(spark, source), as_of)


# The ledger.

def instalments_in_scope(spark: SparkSession, source: str, year: int = YEAR,
                         structure_id: int | None = None) -> DataFrame:
    """In-scope instalments of a fiscal year with their valid invoice link."""
    return ledger.instalments_in_scope(_tables(spark, source), year, structure_id)


def coverage_multi(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Invoice lines billing several in-scope instalments."""
    return ledger.coverage_multi(_tables(spark, source), year, structure_id)


def coverage_single(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Invoice lines billing exactly one in-scope instalment."""
    return ledger.coverage_single(_tables(spark, source), year, structure_id)


def allocate_single(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Ledger rows of single-instalment invoice lines."""
    return ledger.allocate_single(_tables(spark, source), year, structure_id)


def allocate_multi(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Ledger rows of multi-instalment invoice lines."""
    return ledger.allocate_multi(_tables(spark, source), year, structure_id)


def uninvoiced_schedule(spark: SparkSession, source: str, year: int = YEAR,
                        structure_id: int | None = STRUCTURE) -> DataFrame:
    """Uninvoiced scheduled amount of the year per order."""
    return ledger.uninvoiced_schedule(_tables(spark, source), year, structure_id)


def order_year_ledger(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None,
                      output: str | None = None) -> DataFrame:
    """The ledger of one fiscal year, stored as the (year, structure) run of a ledger table.

    A rerun with the same parameters replaces that run's rows only.
    """
    run = f"{year}-{'all' if structure_id is None else structure_id}"
    folder = _out(spark, "order_year_ledger", output, source)
    rows = ledger.order_year_ledger(_tables(spark, source), year, structure_id).withColumn("run", F.lit(run))
    publish(rows, folder, "run", [run])
    return read_published(spark, folder, rows.schema, [run]).select(*ledger.LEDGER_COLUMNS)


def ledger_by_instalment(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Each in-scope instalment with its share of the ledger's amounts."""
    return ledger.ledger_by_instalment(_tables(spark, source), year, structure_id)


def order_year_movements(spark: SparkSession, source: str, from_year: int = YEAR - 1, to_year: int = YEAR) -> DataFrame:
    """Change of each order's amounts between two fiscal years."""
    return totals.order_year_movements(_tables(spark, source), from_year, to_year)


def year_end_cutoff(spark: SparkSession, source: str, first_year: int = BATCH_YEARS[0], last_year: int = BATCH_YEARS[-1]) -> DataFrame:
    """Instalments to accrue and to defer at each year's close, per order."""
    return closing.year_end_cutoff(_tables(spark, source), first_year, last_year)


def settlement_groups(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Totals of the orders and invoices that shared billing ties together; their members are stored."""
    t = _tables(spark, source)
    folder = f"{_out(spark, 'settlement_groups', output, source)}/members"
    members = settlement.settlement_members(t)
    members.write.mode("overwrite").parquet(folder)
    return settlement.settlement_groups(t, spark.read.schema(members.schema).parquet(folder))


def ledger_all_years(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The ledger of every fiscal year, stored as a table partitioned by year."""
    return batch.store_ledger(_tables(spark, source), _out(spark, "ledger_all_years", output, source))


def stage_reuse(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = None) -> DataFrame:
    """Branch sizes and amounts computed from one checkpointed in-scope stage."""
    return staged.stage_summary(_tables(spark, source), year, structure_id)


def structure_year_totals(spark: SparkSession, source: str) -> DataFrame:
    """Ledger amounts per fiscal year and order unit."""
    return totals.structure_year_totals(_tables(spark, source))


def billed_party_year_totals(spark: SparkSession, source: str) -> DataFrame:
    """Ledger amounts per fiscal year and billed party."""
    return totals.billed_party_year_totals(_tables(spark, source))


def cross_unit_invoicing(spark: SparkSession, source: str) -> DataFrame:
    """Ledger amounts invoiced by another unit than the order's, per year and pair of units."""
    return totals.cross_unit_invoicing(_tables(spark, source))


def order_lifetime_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Each order's ledger amounts over all years."""
    return totals.order_lifetime_amounts(_tables(spark, source))


# Dimensions and typing.

def typed_attributes(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The four report attributes of each entity, typed; unreadable texts are quarantined."""
    t = _tables(spark, source)
    attributes.attribute_parse_failures(t).write.mode("overwrite").parquet(
        f"{_out(spark, 'typed_attributes', output, source)}/parse_failures"
    )
    return attributes.typed_attributes(t)


def attribute_parse_failures(spark: SparkSession, source: str) -> DataFrame:
    """Attribute texts that cannot be typed."""
    return attributes.attribute_parse_failures(_tables(spark, source))


def attribute_dates_typed(spark: SparkSession, source: str) -> DataFrame:
    """Period attribute rows read as timestamps."""
    return attributes.attribute_dates_typed(_tables(spark, source))


def contract_amount_typed(spark: SparkSession, source: str) -> DataFrame:
    """Contract amount rows read as amounts."""
    return attributes.contract_amount_typed(_tables(spark, source))


def resolve_parties(spark: SparkSession, source: str) -> DataFrame:
    """Served and billed party columns of each order."""
    return parties.resolve_parties(_tables(spark, source))


def classify_products(spark: SparkSession, source: str) -> DataFrame:
    """Family, sub-family and theme of each product."""
    return products.classify_products(_tables(spark, source))


def primary_course(spark: SparkSession, source: str) -> DataFrame:
    """One course per document with its details."""
    return courses.primary_course(_tables(spark, source))


# Finding what was entered twice, changed or cut off, and following it through time.

def party_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of parties that may be the same, among the known ones and those to be imported."""
    return duplicates.party_duplicates(_tables(spark, source))


def amendment_changes(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """What drafted amendments change, per order and product; the pairs of lines are written as ``pairs``."""
    folder = f"{_out(spark, 'amendment_changes', output, source)}/pairs"
    pairs = amendments.amendment_pairs(_tables(spark, source))
    pairs.write.mode("overwrite").parquet(folder)
    return amendments.changes_of_pairs(spark.read.schema(pairs.schema).parquet(folder))


def credit_source_candidates(spark: SparkSession, source: str) -> DataFrame:
    """The likeliest invoice line of each credit line whose source line doesn't exist."""
    return credit_sources.credit_source_candidates(_tables(spark, source))


def overlapping_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Orders of one client for one product whose periods overlap."""
    return contracts.overlapping_contracts(_tables(spark, source))


def version_at_enrolment(spark: SparkSession, source: str) -> DataFrame:
    """The version of the order in force when each enrolment was linked."""
    return versions.version_at_enrolment(_tables(spark, source))


def open_schedule_peaks(spark: SparkSession, source: str, first_year: int = BATCH_YEARS[0], last_year: int = BATCH_YEARS[-1]) -> DataFrame:
    """Highest amount ordered and not yet invoiced per unit and calendar year."""
    return schedule.open_schedule_peaks(_tables(spark, source), first_year, last_year)


def billing_delay_curve(spark: SparkSession, source: str, as_of: dt.datetime = BACKLOG_DATE) -> DataFrame:
    """Share of instalments still uninvoiced so many days after their due date, per unit."""
    return schedule.billing_delay_curve(_tables(spark, source), as_of)


def schedule_forecast(spark: SparkSession, source: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Forecast and actual scheduled amount of each unit for every month of a year."""
    return forecast.schedule_forecast(_tables(spark, source), year)


def family_tree_totals(spark: SparkSession, source: str) -> DataFrame:
    """The all-years ledger per product family, with everything below each family."""
    return family_tree.family_tree_totals(_tables(spark, source))


def payer_overlap(spark: SparkSession, source: str, first: dt.date = OVERLAP_MONTHS[0], last: dt.date = OVERLAP_MONTHS[1]) -> DataFrame:
    """Estimated number of payers that each two units share, from stored summaries of their months."""
    summaries = materialise(payers.payer_summaries(_tables(spark, source)), "payer-summaries")
    return payers.payer_overlap(summaries, first, last)


def overdue_alerts(spark: SparkSession, source: str, before: dt.datetime = BACKLOG_DATE, output: str | None = None) -> DataFrame:
    """Instalments that passed their due date without an invoice, from the stream of their events.

    With ``output``, a later run goes on from there and only reads the files that are new.
    """
    store = output.rstrip("/") if output else f"{output_dir(spark, 'overdue_alerts')}/{uuid.uuid4().hex}"
    landing = table_path(source, "{instalment_event}")  # streams read a single file only through a pattern
    for stream in overdue.start_overdue_alerts(spark, landing, store):
        stream.awaitTermination()
    return overdue.overdue_alerts(spark, store, before)


# Reports.

def orders_in_scope(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = STRUCTURE,
                    user_id: int | None = None) -> DataFrame:
    """Orders the yearly report covers."""
    return report.orders_in_scope(_tables(spark, source), year, structure_id, user_id)


def order_report(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = STRUCTURE,
                 user_id: int | None = None) -> DataFrame:
    """The yearly report of one unit (or of a user's units when no unit is given)."""
    return report.order_report(_tables(spark, source), year, structure_id, user_id)


def order_report_for_user(spark: SparkSession, source: str, year: int = YEAR, user_id: int = USER) -> DataFrame:
    """The yearly report over the units a user may see."""
    return report.order_report_for_user(_tables(spark, source), year, user_id)


def report_totals(spark: SparkSession, source: str, year: int = YEAR, user_id: int = USER) -> DataFrame:
    """Totals of a user's yearly report with subtotals, each order counted once."""
    return totals_of_report(_tables(spark, source), year, user_id)


def order_report_export(spark: SparkSession, source: str, year: int = YEAR, structure_id: int | None = STRUCTURE,
                        output: str | None = None) -> DataFrame:
    """Write the yearly unit report as ordered files and read it back."""
    folder = f"{_out(spark, 'order_report_export', output, source)}/year={year}/structure={structure_id}"
    return batch.export_order_report(_tables(spark, source), folder, year, structure_id)


def report_by_structure_batch(spark: SparkSession, source: str, year: int = YEAR,
                              output: str | None = None) -> DataFrame:
    """The yearly report of every unit, one folder per unit."""
    folder = f"{_out(spark, 'report_by_structure_batch', output, source)}/year={year}"
    return batch.report_by_structure_batch(_tables(spark, source), folder, year)


def report_by_year_batch(spark: SparkSession, source: str, user_id: int = USER, years=BATCH_YEARS,
                         output: str | None = None) -> DataFrame:
    """The user's report for every year, one folder per year."""
    folder = f"{_out(spark, 'report_by_year_batch', output, source)}/user={user_id}"
    return batch.report_by_year_batch(_tables(spark, source), folder, user_id, years)


# Loading and checking sources.

def source_snapshot_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load the source tables into a snapshot with a quarantine; per-table counts."""
    return load_snapshot(spark, source, _out(spark, "source_snapshot_load", output, source))


def source_validation(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Broken links and unusable rows; violations are written to a quarantine table."""
    folder = _out(spark, "source_validation", output, source)
    found = validation.source_validation(_tables(spark, source))
    found.write.mode("overwrite").parquet(f"{folder}/violations")
    stored = spark.read.schema(found.schema).parquet(f"{folder}/violations")
    validation.violation_counts(stored).write.mode("overwrite").parquet(f"{folder}/counts")
    return stored
