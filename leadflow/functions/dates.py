"""Dates written as text by the back office.

Accepted: an ISO-8601 date, optionally followed by a time and an offset or
``Z`` (the wall-clock date written is kept, the offset ignored); ``yyyyMMdd``;
and ``yyyy-MM`` (the first of the month).  Everything else -- ``none``, empty
text, impossible dates, day-first dates, trailing junk -- gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Full ISO-8601 text: date, optional time with optional fraction, optional offset.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
COMPACT_DATE = r"^\d{8}$"
YEAR_MONTH = r"^\d{4}-\d{2}$"


def _try_date(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt)


def parse_account_date(c: str | Column) -> Column:
    """Date from back-office date text, or null when it does not parse."""
    text = F.col(c) if isinstance(c, str) else c
    return (
        F.when(text.rlike(ISO_DATETIME),
               _try_date(F.regexp_extract(text, ISO_DATETIME, 1), "yyyy-MM-dd"))
        .when(text.rlike(COMPACT_DATE), _try_date(text, "yyyyMMdd"))
        .when(text.rlike(YEAR_MONTH), _try_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
    )


def is_unset_date_text(c: str | Column) -> Column:
    """Null, empty or the literal ``none``: a date that was never written."""
    text = F.col(c) if isinstance(c, str) else c
    return text.isNull() | (text == F.lit("")) | (text == F.lit("none"))


def as_date(value) -> Column:
    """A run date as a literal date column (constant-folded by Catalyst)."""
    return F.to_date(F.lit(str(value)))
