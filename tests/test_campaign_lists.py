"""The trial's contact lists over small made-up tables."""

from helpers import T0, account, frame
from leadflow.plans import experiment, inputs


def test_both_sheets_take_their_status_from_one_account_history(spark, tmp_path, monkeypatch):
    """One sheet counts business accounts only, the other every account."""
    trial = account(1, "a@x.example", "Free Trial", "2024-01-01", exp="2024-06-01", customer="c1")
    tables = {
        "accounts": [trial, trial | {"seq": 2},  # exported twice
                     account(3, " A@x.example", "Free Trial", "2025-01-01", exp="2030-01-01", customer="c1", company="none"),
                     account(4, "b@x.example", "Business", "2025-01-01", exp="2030-01-01", customer="c2", company=None),
                     account(5, None, "Free Trial", None, customer="c3")],
        "crmb_contacts": [{"crm_id": n, "seq": n, "list_id": 22, "email": email, "attributes": {}, "fetched_at": T0, "modified_at": T0}
                          for n, email in enumerate(["a@x.example", "b@x.example", "c@x.example", None])],
        "crma_contacts": [], "crma_field_values": [], "crma_fields": [], "prior_arms": []}
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/in/{name}.parquet")
    calls, build = [], inputs.account_history
    monkeypatch.setattr(inputs, "account_history", lambda *args: calls.append(args) or build(*args))

    for _ in range(2):  # a rerun replaces what the first run wrote
        rows = experiment.campaign_lists(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out").where("list = 'marketing'").collect()
        assert {(r.sheet, r.email): r.status for r in rows} == {
            (experiment.COMPLETE_SHEET, "a@x.example"): "Trials_Expired", (experiment.MISSING_SHEET, "a@x.example"): "Active_Trials",
            (experiment.COMPLETE_SHEET, "b@x.example"): "Subscriptions", (experiment.MISSING_SHEET, "b@x.example"): "Subscriptions",
            (experiment.COMPLETE_SHEET, "c@x.example"): "Leads", (experiment.MISSING_SHEET, "c@x.example"): "Leads"}
        assert len(rows) == 6
    assert len(calls) == 2  # once a run
