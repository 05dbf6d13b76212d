"""Small hand-built source tables for operator tests."""

from __future__ import annotations

import datetime as dt

from leadflow import schemas

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def frame(spark, name, rows):
    """A DataFrame of source ``name`` from dicts; absent columns are null."""
    schema = schemas.SOURCES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def account(seq, email, flag, sub="2024-01-01", exp=None, ren=None, customer=None,
            company="Acme", channel="Sales"):
    return {"customer_id": customer or f"c{seq}", "username": email, "nickname": None,
            "company": company, "customer_flag": flag, "sales_channel": channel,
            "subscription_date": sub, "expiration_date": exp, "renewal_date": ren, "seq": seq}


def lead(email, agency="agency_a", form="complete", arm="Business_Sales", **kw):
    row = {c: None for c in schemas.LEAD_COLUMNS}
    row.update(email=email, agency=agency, form=form, arm=arm, **kw)
    return row


def leads_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in schemas.LEAD_COLUMNS) for r in rows],
                                 schemas.LEADS)
