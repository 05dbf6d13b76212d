"""CRM ingest rules on hand-built contacts (names and addresses are made up)."""

import datetime as dt

from helpers import T0, frame, lead, leads_frame
from leadflow.operators import crma, crmb
from leadflow.operators.leads import consolidate, duplicate_rows, rejects

FIELDS = [{"field_id": str(i), "tag": t, "created_at": T0} for i, t in enumerate(
    ["QUALIFICA_AZIENDALE", "SETTORE_AZIENDA", "DIMENSIONE_IMPRESA", "FORMAZIONE", "DOMANDA_1",
     "DOMANDA_2", "DOMANDA_3", "SALES_CHANNEL", "LEAD_STATUS", "TELEFONO"], start=1)]


def contact(cid, email, list_id, seq, phone="123"):
    return {"contact_id": cid, "list_id": list_id, "seq": seq, "email": email,
            "first_name": "Ada", "last_name": None, "phone": phone,
            "added_at": T0, "fetched_at": T0}


def value(cid, field_id, val, seq, value_id=None):
    return {"contact_id": cid, "field_id": field_id, "value_id": value_id or f"v{seq}",
            "value": val, "seq": seq, "updated_at": T0}


def test_best_list_wins(spark):
    contacts = [contact("1", "x@example.test", 2, 1), contact("2", "x@example.test", 3, 2),
                contact("3", "X@example.test ", 4, 3), contact("4", "y@team.example", 1, 4),
                contact("5", "w@example.test", 5, 5)]
    out = crma.conform_leads(frame(spark, "crma_contacts", contacts),
                             frame(spark, "crma_field_values", []), frame(spark, "crma_fields", FIELDS))
    rows = {r.email: r.form for r in out.collect()}
    assert rows == {"x@example.test": "whatsup"}


def test_latest_field_value_wins_even_when_null(spark):
    contacts = [contact("1", "x@example.test", 1, 1, phone=None)]
    values = [value("1", "1", "Founder", 1), value("1", "1", None, 2),
              value("1", "2", "Retail", 3), value("1", "", "ignored", 4),
              value("1", "99", "stray", 5), value("1", "10", "+39 1", 6)]
    out = crma.conform_leads(frame(spark, "crma_contacts", contacts),
                             frame(spark, "crma_field_values", values),
                             frame(spark, "crma_fields", FIELDS)).first()
    assert out.role is None and out.sector == "Retail" and out.phone == "+39 1"


def test_contact_without_values_survives(spark):
    out = crma.conform_leads(frame(spark, "crma_contacts", [contact("1", "x@example.test", 1, 1)]),
                             frame(spark, "crma_field_values", []),
                             frame(spark, "crma_fields", FIELDS)).collect()
    assert len(out) == 1 and out[0].role is None


def test_field_rejects(spark):
    values = [value("1", "", "a", 1), value("1", "99", "b", 2), value("1", "1", "c", 3)]
    got = sorted((r.seq, r.reason) for r in crma.field_rejects(
        frame(spark, "crma_field_values", values), frame(spark, "crma_fields", FIELDS)).collect())
    assert got == [(1, "empty_field_id"), (2, "unknown_field_id")]


def b_contact(email, list_id, seq, attributes=None):
    return {"email": email, "list_id": list_id, "seq": seq, "crm_id": seq,
            "attributes": attributes, "modified_at": T0, "fetched_at": T0}


def test_crmb_both_lists_dropped_and_removed(spark):
    rows = [b_contact("both@example.test", 21, 1, {"FIRSTNAME": "A"}),
            b_contact("Both@example.test", 22, 2, {"FIRSTNAME": "A"}),
            b_contact("one@example.test", 22, 3, None),
            b_contact(None, 21, 4, {}), b_contact("t@qa-tester.example", 21, 5, {})]
    contacts = frame(spark, "crmb_contacts", rows)
    leads = {r.email: r for r in crmb.conform_leads(contacts).collect()}
    assert set(leads) == {"one@example.test"}
    assert leads["one@example.test"].form == "missing" and leads["one@example.test"].first_name is None
    assert [r.email for r in crmb.emails_in_both_lists(contacts).collect()] == ["both@example.test"]


def test_crmb_vat_kept_verbatim(spark):
    rows = [b_contact("v@example.test", 21, 1, {"PARTITA_IVA": "01234567890", "SMS": "x"})]
    assert crmb.conform_leads(frame(spark, "crmb_contacts", rows)).first().vat == "01234567890"


def test_consolidate_withholds_shared_emails(spark):
    a = leads_frame(spark, [lead("s@example.test"), lead("a@example.test")])
    b = leads_frame(spark, [lead("s@example.test", agency="agency_b")])
    leads, conflicts = consolidate(a, b)
    assert [r.email for r in leads.collect()] == ["a@example.test"]
    assert [(r.email, list(r.agencies)) for r in conflicts.collect()] == [
        ("s@example.test", ["agency_a", "agency_b"])]


def test_rejects_and_duplicates(spark):
    a = frame(spark, "crma_contacts", [contact("1", "  ", 1, 1), contact("2", "q@team.example", 1, 2),
                                       contact("3", "d@team-example.net", 1, 3),
                                       contact("4", "d@team-example.net", 2, 4)])
    b = frame(spark, "crmb_contacts", [b_contact("t@qa-tester.example", 21, 1),
                                       b_contact("D@team-example.net", 22, 2)])
    got = sorted((r.source, r.seq, r.reason) for r in rejects(a, b).collect())
    assert got == [("crm_a", 1, "no_email"), ("crm_a", 2, "staff_domain"), ("crm_b", 1, "staff_domain")]
    dups = sorted((r.source, r.seq, r.surplus) for r in duplicate_rows(a, b).collect())
    assert dups == [("crm_a", 3, False), ("crm_a", 4, True), ("crm_b", 2, True)]


def test_remote_id_map_last_contact_and_value_ids(spark):
    contacts = [contact("1", "x@example.test", 1, 1), contact("2", " X@example.test", 2, 2)]
    values = [value("2", "8", "Sales", 1, "c1"), value("2", "8", "", 2, "c2"), value("2", "9", "L", 3, "s1")]
    got = crma.remote_id_map(frame(spark, "crma_contacts", contacts),
                             frame(spark, "crma_field_values", values)).collect()
    assert [(r.email, r.contact_id, r.channel_value_id, r.status_value_id) for r in got] == [
        ("x@example.test", "2", "c2", "s1")]


def test_field_catalog_first_entry(spark):
    fields = [{"field_id": "10", "tag": "T", "created_at": T0},
              {"field_id": "9", "tag": "T", "created_at": T0},
              {"field_id": "1", "tag": "T", "created_at": T0 + dt.timedelta(days=1)}]
    got = crma.field_catalog(frame(spark, "crma_fields", fields)).collect()
    assert [(r.tag, r.field_id) for r in got] == [("T", "9")]
