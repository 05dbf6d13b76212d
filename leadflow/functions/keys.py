"""Join keys and address tests on email columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Staff and test mailboxes that never become leads.  CRM A only ever holds the
# first; CRM B and event lists also carry the tester domain.
STAFF_DOMAIN = "team.example"
TESTER_DOMAIN = "qa-tester.example"
STAFF_DOMAINS_A = (STAFF_DOMAIN,)
STAFF_DOMAINS_B = (STAFF_DOMAIN, TESTER_DOMAIN)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(c: str | Column) -> Column:
    """The email as a join key: padding blanks removed, lower case."""
    return F.lower(F.trim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """Null, empty or only blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def email_domain(key: str | Column) -> Column:
    """Text after the last '@' of an email key (the key itself when it has none)."""
    return F.substring_index(_col(key), "@", -1)


def in_domains(key: str | Column, domains: tuple[str, ...] | list[str]) -> Column:
    """Exact domain match, so look-alikes such as ``team-example.net`` pass."""
    return F.coalesce(email_domain(key).isin(list(domains)), F.lit(False))


def matches_domain_pattern(email: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression test on the raw email, case-sensitive."""
    return F.coalesce(_col(email).rlike(pattern), F.lit(False))
