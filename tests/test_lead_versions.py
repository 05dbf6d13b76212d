"""Lead histories against lead tables that SQL makes for every month."""

import datetime as dt
import itertools
import os

import duckdb
import pytest

import oracle
from helpers import frame
from leadflow.plans import saved
from leadflow.plans.inputs import leads_cte_sql
from leadflow.plans.trend import TREND_FIRST, TREND_LAST, month_starts
from leadflow.schemas import LEAD_COLUMNS


def expected(folder):
    days, seen = month_starts(TREND_FIRST, TREND_LAST), {}
    for number, day in enumerate(days):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name, column in (("crma_contacts", "fetched_at"), ("crmb_contacts", "fetched_at"), ("crma_field_values", "updated_at"), ("crma_fields", None)):
            known = f"WHERE {column} < TIMESTAMPTZ '{day} 00:00:00+00'" if column else ""
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet' {known}")
        for row in con.execute(f"WITH {leads_cte_sql()} SELECT {', '.join(LEAD_COLUMNS)} FROM lead_union").fetchall():
            lead = dict(zip(LEAD_COLUMNS, row))
            seen.setdefault((lead["agency"], lead["email"]), []).append((number, lead))
    out = set()
    for (agency, email), history in seen.items():
        starts = [0] + [k for k in range(1, len(history)) if history[k][0] != history[k - 1][0] + 1 or history[k][1] != history[k - 1][1]]
        for version, (a, b) in enumerate(itertools.zip_longest(starts, starts[1:], fillvalue=len(history)), 1):
            lead, end = history[a][1], history[b - 1][0] + 1
            changed = tuple(sorted(c for c in LEAD_COLUMNS if lead[c] != history[a - 1][1][c])) if a else ()
            out.add((agency, email, version, days[history[a][0]], days[end] if end < len(days) else "None", lead["form"], changed))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions_follow_monthly_tables(spark, name, tmp_path):
    folder = os.path.join(oracle.data_root(), name)
    got = [(r.agency, r.email, r.version, str(r.valid_from), str(r.valid_to), r.form, tuple(r.changed))
           for r in saved.lead_versions(spark, folder, out_dir=str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(folder)


def test_versions_of_odd_rows_shuffle_each_column_once(spark, tmp_path):
    """Made-up contacts: one read twice, one without an email, an answer that appears and one that goes."""
    def contact(seq, month, email, list_id=21, **attributes):
        day = dt.datetime(2024, month, 5)
        return {"seq": seq, "crm_id": 1, "email": email, "list_id": list_id, "attributes": attributes or None, "modified_at": day, "fetched_at": day}

    rows = [contact(1, 1, "a@x.example"), contact(1, 1, "a@x.example"), contact(2, 1, None, VAT="1"),
            contact(3, 3, "A@x.example ", QUALIFICA="Founder", FORMAZIONE="Master"), contact(4, 4, "a@x.example", QUALIFICA="Founder"),
            contact(5, 6, "a@x.example", 22)]  # on both lists it is no lead
    for name, content in (("crmb_contacts", rows), ("crma_contacts", []), ("crma_field_values", []), ("crma_fields", [])):
        frame(spark, name, content).write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = saved.lead_versions(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out")
    assert sorted((r.email, r.version, str(r.valid_from), str(r.valid_to), r.form, r.changed) for r in found.collect()) == [
        ("a@x.example", 1, "2024-02-01", "2024-04-01", "complete", []),
        ("a@x.example", 2, "2024-04-01", "2024-05-01", "complete", ["education", "role"]),
        ("a@x.example", 3, "2024-05-01", "2024-07-01", "complete", ["education"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "struct(" not in plan  # which would hold the columns a second time
