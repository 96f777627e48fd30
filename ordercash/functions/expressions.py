"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; none of it calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_MONEY = "decimal(38,6)"

# Accepted layouts of a period date stored as text: dd/MM/yyyy, yyyy-MM-dd and
# yyyyMMdd, each optionally followed by a space and HH:mm:ss. Texts are first
# rewritten to the ISO layout, then checked against it. There is no year 0.
DAY_FIRST = (r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1")
COMPACT = (r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
ISO_TEXT = r"^(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:[0-5]\d)?$"
# Date that blank period text stands for in the order system.
BLANK_DATE = dt.datetime(1900, 1, 1)

# A signed decimal number with a point, once the decimal comma is replaced.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
DIGITS_TEXT = r"^\d+$"


def moment(when: dt.datetime) -> Column:
    """A constant for columns without a time zone.

    It is read from text: Spark takes a Python ``datetime`` for an instant, and the time zones of the
    machine and the session would shift it.
    """
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def fiscal_year(starts_at: Column | str, due_at: Column | str) -> Column:
    """Year an instalment belongs to.

    The year of the billed period's start when it precedes the due date, else
    the year of the due date. A NULL due date gives NULL even with a start
    (``least`` would skip the NULL, so it is not used).
    """
    starts_at = F.col(starts_at) if isinstance(starts_at, str) else starts_at
    due_at = F.col(due_at) if isinstance(due_at, str) else due_at
    return (
        F.when(due_at.isNull(), F.lit(None))
        .when(starts_at.isNotNull() & (starts_at < due_at), F.year(starts_at))
        .otherwise(F.year(due_at))
        .cast("int")
    )


def fiscal_year_bounds(starts_at: Column, due_at: Column, first_year: int, last_year: int) -> Column:
    """Ranges implied by ``first_year <= fiscal_year <= last_year``.

    Whichever branch decides the year, the due date is on or after 1 January
    of the first year, and the start or the due date falls before the year
    after the last. Adding these ranges lets Parquet skip row groups by their
    statistics; they never drop a row the fiscal-year test keeps.
    """
    after = moment(dt.datetime(last_year + 1, 1, 1))
    return (due_at >= moment(dt.datetime(first_year, 1, 1))) & ((starts_at < after) | (due_at < after))


def clean_text(value: Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def period_date(value: Column) -> Column:
    """A period attribute text read as a timestamp without time zone.

    Trimmed text in one of the accepted layouts; blank text is 1900-01-01
    00:00:00; anything else, impossible dates included, is NULL. Parsing is by
    pattern and fixed positions, so no session time zone can shift the result.
    """
    text = clean_text(value)
    iso = F.regexp_replace(F.regexp_replace(text, *DAY_FIRST), *COMPACT)

    def part(pos: int, length: int) -> Column:
        return F.substring(iso, pos, length).cast("int")

    has_time = F.length(iso) > 10
    hour, minute, second = (F.when(has_time, part(p, 2)).otherwise(F.lit(0)) for p in (12, 15, 18))
    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    return (
        F.when(text == "", moment(BLANK_DATE))
        .when(iso.rlike(ISO_TEXT), parsed)
    )


def period_date_readable(value: Column) -> Column:
    """True when ``period_date`` gives a real date, blank included; NULL text is not readable."""
    text = clean_text(value)
    return (text == "") | period_date(value).isNotNull()


def contract_amount(value: Column) -> Column:
    """A contract amount text read as ``decimal(12,2)``.

    Trimmed, decimal comma read as a point, then a signed decimal number rounded
    half away from zero to two places. Blank text, thousands separators,
    several points, letters, or values beyond ``decimal(12,2)`` give NULL.
    """
    text = F.regexp_replace(clean_text(value), ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(12,2)"))


def contract_amount_readable(value: Column) -> Column:
    """True when the amount text is blank or reads as a ``decimal(12,2)`` amount."""
    return (clean_text(value) == "") | contract_amount(value).isNotNull()


def code_id_readable(value: Column) -> Column:
    """True when the text is blank or consists of digits, however many."""
    text = clean_text(value)
    return (text == "") | text.rlike(DIGITS_TEXT)


def code_id_text(value: Column) -> Column:
    """Text naming a code-list id: trimmed, digits only, read as a long; else NULL."""
    text = clean_text(value)
    return F.when(text.rlike(DIGITS_TEXT), text.try_cast("long"))


def to_ledger_money(value: Column) -> Column:
    """Cast an exact decimal to the ledger's ``decimal(38,6)``."""
    return value.cast(LEDGER_MONEY)


def share(numerator: Column, divisor: Column) -> Column:
    """``numerator / divisor`` rounded once, half away from zero, to six places.

    ``numerator`` is an exact decimal with two places and ``divisor`` a count;
    with those operand types Spark's decimal division yields scale 6 directly,
    so no second rounding takes place.
    """
    return (numerator.cast("decimal(38,2)") / divisor.cast("decimal(20,0)")).cast(LEDGER_MONEY)


def code_and_label(code: Column, label: Column) -> Column:
    """``code - label``; NULL when either part is NULL."""
    return F.concat(code, F.lit(" - "), label)
