"""One request per row, ids that follow content, and promotions that never repeat."""

import datetime as dt
import json

import oracle
from leadflow.plans import inputs, outbox
from leadflow.sources import files
from leadflow.streaming import jobs as streams


def _promotions(spark, *emails):
    return spark.createDataFrame([(e, "business", "P", "30", "012") for e in emails],
                                 "email string, type string, promo string, duration string, vat string")


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that careless CSV settings would change.
    texts = ["007", 'a "quoted", text', "back\\slash\\", "two\nlines", "cr\r\nlf", "  padded ", "é", "-", "n/a", '"', ",", None]
    rows = [(str(i), t) for i, t in enumerate(texts)]
    schema = "id string, text string"
    files.write_csv(spark.createDataFrame(rows + [("empty", "")], schema), str(tmp_path / "t"))
    back = {r.id: r.text for r in files.read_csv(spark, str(tmp_path / "t"), schema).collect()}
    assert back == dict(rows + [("empty", None)])


def test_a_drained_stream_labels_leads_for_a_later_date(spark, tmp_path):
    data, out = oracle.sf_dir("sf0.001"), str(tmp_path / "funnel")
    streams.stream_funnel(spark, data, "2025-07-01", out_dir=out)
    later = streams.stream_funnel(spark, data, "2025-10-01", out_dir=out)
    want = inputs.classified(spark, data, "2025-10-01").select("email", "agency", "status")
    assert oracle.rows_of_spark(later) == oracle.rows_of_spark(want)


def test_streams_write_requests_that_can_be_sent(spark, tmp_path):
    data, con = oracle.sf_dir("sf0.001"), oracle.duck(oracle.sf_dir("sf0.001"))
    streams.stream_new_leads(spark, data, out_dir=str(tmp_path / "new"))
    promoted = [i for r in spark.read.parquet(str(tmp_path / "new/outbox")).collect() for i in json.loads(r.body)["request"]]
    first = dict(con.execute(f"""WITH {streams._ARRIVALS_SQL}, ranked AS (SELECT email, agency, seq, row_number() OVER (
        PARTITION BY email ORDER BY fetched_at, source_rank, seq) AS rn FROM arrivals)
        SELECT r.email, c.attributes['PARTITA_IVA'] FROM ranked r LEFT JOIN crmb_contacts c
        ON r.agency = 'agency_b' AND c.seq = r.seq WHERE rn = 1""").fetchall())
    assert {i["email"]: i["vat"] for i in promoted} == {i["email"]: first[i["email"]] or "" for i in promoted}
    assert any(i["vat"] for i in promoted)

    status = {r.email: r for r in streams.stream_funnel(spark, data, out_dir=str(tmp_path / "funnel")).collect()}
    rows = spark.read.parquet(str(tmp_path / "funnel/requests/batch_id=0/outbox")).collect()
    assert len({r.request_id for r in rows}) == len(rows) and None not in {r.request_id for r in rows}
    fields = {r.email: json.loads(r.body)["fieldValue"] for r in rows if r.target == "crm_a_field"}
    contacts = {c["email"]: c["attributes"] for r in rows if r.target == "crm_b_attributes" for c in json.loads(r.body)["contacts"]}
    assert all(f["contact"] and f["field"] == "9" and f["value"] == status[e].status for e, f in fields.items())
    assert {*fields, *contacts} == {e for e, r in status.items() if r.status != "Unclassified"}
