"""Landed API replies against plain Python readings of the same bodies."""

import datetime as dt
import json
import os

import duckdb
import pytest

import oracle
from leadflow import schemas
from leadflow.plans import landing
from leadflow.plans.inputs import leads_cte_sql
from leadflow.schemas import LEAD_COLUMNS

SIZES = {("crm_a", 1): 100, ("crm_a", 2): 100, ("crm_a", 3): 100, ("crm_a", 4): 100, ("crm_b", 21): 500, ("crm_b", 22): 500}
NOW = dt.datetime(2025, 1, 1)


def body_of(row):
    """The reply's content, or None unless it is good."""
    try:
        content = json.loads(row["body"]) if row["status_code"] == 200 else None
    except (TypeError, ValueError):
        return None
    return content if isinstance(content, dict) else None


def read(folder, name):
    return duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'").arrow().read_all().to_pylist()


def expected_gaps(pages, details):
    out = set()
    for run in {p["run_id"] for p in pages}:
        for (source, lid), size in SIZES.items():
            mine = [p for p in pages if (p["run_id"], p["source"], p["list_id"]) == (run, source, lid)]
            good = {p["page_offset"] for p in mine if body_of(p) is not None}
            empty = [p["page_offset"] for p in mine if (body_of(p) or {}).get("contacts") == []]
            top = max((p["page_offset"] for p in mine), default=0)
            last = min(empty) if empty else top + size * (top in good)
            for offset in range(0, last + 1, size):
                if offset not in good:
                    tried = any(p["page_offset"] == offset for p in mine)
                    out.add((run, source, lid, offset, None, "failed" if tried else "not_read"))
        listed = {c["id"] for p in pages if p["run_id"] == run and p["source"] == "crm_a" for c in (body_of(p) or {}).get("contacts") or []}
        tried = {d["contact_id"] for d in details if d["run_id"] == run}
        good = {d["contact_id"] for d in details if d["run_id"] == run and body_of(d) is not None}
        out |= {(run, "crm_a_detail", None, None, c, "failed" if c in tried else "not_read") for c in listed - good}
    return out


def expected_changes(pages):
    runs = {}
    for p in sorted((p for p in pages if p["source"] == "back_office"), key=lambda p: p["page_id"]):
        if isinstance((body_of(p) or {}).get("Items"), list):
            runs[p["run_id"]] = {i["Customer_id"]: i for i in body_of(p)["Items"]}
    out = set()
    for run in runs:
        for customer in (runs[run].keys() | runs[run - 1].keys()) if run - 1 in runs else ():
            new, old = runs[run].get(customer), runs[run - 1].get(customer)
            fields = sorted(k for k in {*new, *old} if new.get(k) != old.get(k)) if new and old else []
            if fields or not (new and old):
                user = (new or old).get("Username")
                out.add((run, customer, user and user.strip(" ").lower(), "changed" if fields else "added" if new else "removed", tuple(fields)))
    return out


def expected_leads(pages, details, fields):
    """The SQL of the two lead tables, run by run over tables made from the replies."""
    out = []
    for run in sorted({p["run_id"] for p in pages}):
        con = duckdb.connect()
        con.execute("CREATE TABLE crma_contacts(contact_id TEXT, list_id INT, seq BIGINT, email TEXT, first_name TEXT, last_name TEXT, phone TEXT)")
        con.execute("CREATE TABLE crmb_contacts(email TEXT, list_id INT, seq BIGINT, attributes MAP(TEXT, TEXT))")
        con.execute("CREATE TABLE crma_field_values(contact_id TEXT, field_id TEXT, value TEXT, seq BIGINT)")
        con.execute("CREATE TABLE crma_fields(field_id TEXT, tag TEXT)")
        con.executemany("INSERT INTO crma_fields VALUES (?, ?)", [(f["field_id"], f["tag"]) for f in fields])
        last = {}
        for p in sorted((p for p in pages if p["run_id"] == run and body_of(p) is not None), key=lambda p: p["page_id"]):
            last[p["source"], p["list_id"], p["page_offset"]] = body_of(p).get("contacts") or []
        a = [(c["id"], lid, at * 1000 + k, c["email"], c.get("firstName"), c.get("lastName"), c.get("phone"))
             for (source, lid, at), found in last.items() if source == "crm_a" for k, c in enumerate(found)]
        b = [(c["email"], lid, at * 1000 + k, json.dumps(c.get("attributes")))
             for (source, lid, at), found in last.items() if source == "crm_b" for k, c in enumerate(found)]
        replies = {d["contact_id"]: body_of(d) for d in sorted(details, key=lambda d: d["detail_id"])
                   if d["run_id"] == run and body_of(d) is not None}
        v = [(c, x["field"], x["value"], k) for c, body in replies.items() for k, x in enumerate(body.get("fieldValues") or [])]
        for rows, into in ((a, "crma_contacts VALUES (?, ?, ?, ?, ?, ?, ?)"), (v, "crma_field_values VALUES (?, ?, ?, ?)"),
                           (b, "crmb_contacts VALUES (?, ?, ?, CAST(CAST(? AS JSON) AS MAP(TEXT, TEXT)))")):
            if rows:
                con.executemany(f"INSERT INTO {into}", rows)
        out += [(run, *row) for row in con.execute(f"WITH {leads_cte_sql()} SELECT {', '.join(LEAD_COLUMNS)} FROM lead_union").fetchall()]
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_replies(spark, name, tmp_path):
    folder = os.path.join(oracle.data_root(), name)
    pages, details = read(folder, "api_pages"), read(folder, "detail_replies")
    got = [tuple(r) for r in landing.landing_gaps(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_gaps(pages, details)
    got = [(*r[:4], tuple(r.fields)) for r in landing.account_changes(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_changes(pages)
    got = [tuple(r) for r in landing.landed_leads(spark, folder, str(tmp_path)).collect()]
    want = expected_leads(pages, details, read(folder, "crma_fields"))
    assert want and sorted(map(str, got)) == sorted(map(str, want))


def test_failed_missing_and_broken_replies(spark, tmp_path):
    """Made-up replies: a failed page, one never asked for, an unread list, a cut-off body and a repeated page."""
    def contact(k):
        return {"id": str(k), "email": f"c{k}@shop.example", "firstName": "A", "lastName": None, "phone": "1"}

    full, empty = json.dumps({"contacts": [contact(k) for k in range(100)]}), '{"contacts": []}'
    pages = [(1, "crm_a", 1, 0, 200, full), (2, "crm_a", 1, 100, 500, ""), (3, "crm_a", 1, 300, 200, empty),
             (4, "crm_a", 2, 0, 200, full[:500]), (5, "crm_a", 3, 0, 200, json.dumps({"contacts": [contact(1), contact(200)]})),
             (6, "crm_a", 3, 0, 200, json.dumps({"contacts": [contact(200)]})), (7, "crm_a", 4, 0, 200, empty),
             (8, "crm_b", 21, 0, 200, empty), (9, "crm_a", 2, 0, 200, "[1]")]
    rows = [(i, 1, s, lid, at, code, body, NOW) for i, s, lid, at, code, body in pages]
    values = json.dumps({"fieldValues": [{"contact": "0", "field": "1", "value": "x", "id": "1"}, {"contact": "0", "field": "1", "value": None, "id": "2"}]})
    replies = [(k, 1, str(k), 200, values, NOW) for k in range(100)] + [(500, 1, "200", 429, "", NOW)]
    spark.createDataFrame(rows, schemas.API_PAGES).write.parquet(str(tmp_path / "api_pages.parquet"))
    spark.createDataFrame(replies, schemas.DETAIL_REPLIES).write.parquet(str(tmp_path / "detail_replies.parquet"))
    spark.createDataFrame([("1", "QUALIFICA_AZIENDALE", NOW)], schemas.CRMA_FIELDS).write.parquet(str(tmp_path / "crma_fields.parquet"))
    assert {tuple(r)[1:] for r in landing.landing_gaps(spark, str(tmp_path)).collect()} == {
        ("crm_a", 1, 100, None, "failed"), ("crm_a", 1, 200, None, "not_read"), ("crm_a", 2, 0, None, "failed"),
        ("crm_a", 3, 100, None, "not_read"), ("crm_b", 22, 0, None, "not_read"),
        ("crm_a_detail", None, None, "200", "failed")}
    leads = {r.email: r for r in landing.landed_leads(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert len(leads) == 101 and leads["c1@shop.example"].form == "complete" and leads["c200@shop.example"].form == "calendly"
    assert leads["c5@shop.example"].role is None
    broken = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert {r.reply_id for r in broken.collect()} == {4, 9}
