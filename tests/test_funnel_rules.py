"""Status rules on hand-built leads and accounts (all addresses are made up)."""

import datetime as dt

import pytest

from helpers import account, frame, lead, leads_frame
from leadflow.operators import accounts as acc
from leadflow.operators import funnel

AS_OF = dt.date(2025, 7, 1)
D = AS_OF.isoformat()
BEFORE = (AS_OF - dt.timedelta(days=1)).isoformat()
AFTER = (AS_OF + dt.timedelta(days=1)).isoformat()

# (accounts as (flag, expiry, renewal), raw labels, resolved status)
TRUTH_TABLE = [
    ([], ["Leads"], "Leads"),
    ([("Free Trial", D, None)], ["Active_Trials"], "Active_Trials"),
    ([("Free Trial", BEFORE, None)], ["Trials_Expired"], "Trials_Expired"),
    ([("Free Trial", None, None)], [], "Unclassified"),
    ([("Business", D, None)], ["Leads", "Subscriptions"], "Subscriptions"),
    ([("Business", None, D)], ["Leads", "Subscriptions"], "Subscriptions"),
    ([("Business", AFTER, AFTER)], ["Leads"], "Leads"),
    ([("Business", BEFORE, None)], ["Leads"], "Leads"),
    ([("Employee", AFTER, None)], ["Leads"], "Leads"),
    ([("Free Trial", BEFORE, None), ("Free Trial", AFTER, None)],
     ["Active_Trials", "Trials_Expired"], "Trials_Expired"),
    ([("Free Trial", BEFORE, None), ("Business", AFTER, None)],
     ["Subscriptions", "Trials_Expired"], "Subscriptions"),
    ([("free trial", AFTER, None)], ["Leads"], "Leads"),
]


def _case_frames(spark):
    leads, accs, seq = [], [], 0
    for i, (accounts_of, _, _) in enumerate(TRUTH_TABLE):
        email = f"lead{i}@example.test"
        leads.append(lead(email))
        for flag, exp, ren in accounts_of:
            seq += 1
            accs.append(account(seq, email, flag, exp=exp, ren=ren))
    history = acc.conform_accounts(frame(spark, "accounts", accs))
    return leads_frame(spark, leads), acc.latest_per_customer(history)


def test_status_truth_table(spark):
    leads, accounts = _case_frames(spark)
    got = {r.email: r.status for r in funnel.classify(leads, accounts, D).collect()}
    for i, (_, _, want) in enumerate(TRUTH_TABLE):
        assert got[f"lead{i}@example.test"] == want, i


def test_raw_labels(spark):
    leads, accounts = _case_frames(spark)
    got = {}
    for r in funnel.raw_labels(leads, accounts, D).collect():
        got.setdefault(r.email, []).append(r.label)
    for i, (_, want, _) in enumerate(TRUTH_TABLE):
        assert sorted(got.get(f"lead{i}@example.test", [])) == sorted(want), i


def test_missing_subscription_date_is_latest(spark):
    rows = [account(1, "a@example.test", "Free Trial", sub="2024-01-05", customer="x"),
            account(2, "a@example.test", "Free Trial", sub="2024-02-05", customer="x"),
            account(3, "a@example.test", "Business", sub=None, customer="x")]
    latest = acc.latest_per_customer(acc.conform_accounts(frame(spark, "accounts", rows))).collect()
    assert [(r.customer_id, r.seq) for r in latest] == [("x", 3)]


def test_copies_collapse_to_smallest_seq(spark):
    rows = [account(5, "a@example.test", "Business"), account(2, "a@example.test", "Business")]
    rows[0]["customer_id"] = rows[1]["customer_id"] = "same"
    history = acc.conform_accounts(frame(spark, "accounts", rows)).collect()
    assert [r.seq for r in history] == [2]


@pytest.mark.parametrize("text,want", [
    ("2024-03-01T23:30:00-05:00", dt.date(2024, 3, 1)),
    ("2024-03-01T23:30:00Z", dt.date(2024, 3, 1)),
    ("2024-03-01T01:02:03.250000", dt.date(2024, 3, 1)),
    ("20240301", dt.date(2024, 3, 1)),
    ("2024-03", dt.date(2024, 3, 1)),
    ("2024-03-01", dt.date(2024, 3, 1)),
    ("none", None), ("", None), ("2024-02-30", None), ("2024-03-01 junk", None),
    ("01/03/2024", None), (None, None),
])
def test_account_dates(spark, text, want):
    row = account(1, "a@example.test", "Business", sub=text)
    got = acc.conform_accounts(frame(spark, "accounts", [row])).first().subscription_date
    assert got == want


def test_date_rejects_only_written_text(spark):
    rows = [account(1, "a@example.test", "Business", sub="2024-02-30", exp="none", ren="")]
    got = [(r.date_column, r.raw) for r in acc.date_rejects(frame(spark, "accounts", rows)).collect()]
    assert got == [("subscription_date", "2024-02-30")]


def test_email_key_joins_across_case_and_padding(spark):
    leads = leads_frame(spark, [lead("user1@example.com")])
    rows = [account(1, " User1@Example.com ", "Free Trial", exp=AFTER)]
    accounts = acc.latest_per_customer(acc.conform_accounts(frame(spark, "accounts", rows)))
    assert funnel.classify(leads, accounts, D).first().status == "Active_Trials"


def test_null_company_is_a_business(spark):
    rows = [account(1, "a@example.test", "Business", company=None),
            account(2, "b@example.test", "Business", company="none"),
            account(3, "c@example.test", None), account(4, "d@example.test", "Employee")]
    kept = acc.business_only(acc.conform_accounts(frame(spark, "accounts", rows)))
    assert sorted(r.seq for r in kept.collect()) == [1, 3]
