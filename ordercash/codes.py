"""Code-list ids and other constants the order-to-cash rules depend on.

The values are those of the order system's code lists; they are kept in one
frozen object so a deployment with other ids can pass its own ``Codes``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Codes:
    # Document types: quote, order, invoice, credit note.
    quote_type: int = 1400001
    order_type: int = 1400002
    invoice_type: int = 1400004
    credit_note_type: int = 1400049
    # Statuses that take a document out of the books: replaced by an amendment, abandoned.
    replaced_status: int = 1400029
    abandoned_status: int = 1405149
    # Custom attribute ids: activity domain, period start, period end, contract amount.
    domain_attribute: int = 33
    start_attribute: int = 34
    end_attribute: int = 35
    amount_attribute: int = 43
    # Party category shown when a company has no registration number, or the party is a person.
    default_category: str = "5"
    # Link types of doc_link.
    course_link: str = "course"
    enrolment_link: str = "enrolment"

    @property
    def billing_types(self) -> tuple[int, int]:
        return (self.invoice_type, self.credit_note_type)

    @property
    def excluded_statuses(self) -> tuple[int, int]:
        return (self.replaced_status, self.abandoned_status)

    @property
    def report_attributes(self) -> tuple[int, int, int, int]:
        return (self.domain_attribute, self.start_attribute, self.end_attribute, self.amount_attribute)


CODES = Codes()
