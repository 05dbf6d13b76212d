"""Retry policy of the request sender against a scripted transport."""

import json

import pytest

from leadflow.sources.connectors import deliver
from leadflow.sources.transport import FileTransport, HttpTransport, send_with_retry


class Scripted:
    """Replies with the given status codes in turn (made up for the test)."""

    def __init__(self, codes):
        self.codes = list(codes)
        self.calls = 0

    def post(self, target, request_id, body):
        code = self.codes[min(self.calls, len(self.codes) - 1)]
        self.calls += 1
        return code, None


def test_rate_limit_then_success():
    waits = []
    attempts = send_with_retry(Scripted([429, 204]), "promotion", "r1", {}, sleep=waits.append)
    assert [a[:2] for a in attempts] == [(1, 429), (2, 204)]
    assert waits == [1.0]


def test_retry_is_bounded_with_backoff():
    waits = []
    attempts = send_with_retry(Scripted([500]), "promotion", "r1", {}, max_attempts=4, sleep=waits.append)
    assert len(attempts) == 4 and waits == [1.0, 2.0, 4.0]


def test_bad_address_is_final():
    assert len(send_with_retry(Scripted([404, 204]), "t", "r", {}, sleep=lambda s: None)) == 1


def test_file_transport_pages(tmp_path):
    page = tmp_path / "pages" / "list_id=1" / "page=1"
    page.mkdir(parents=True)
    (page / "part-0").write_text('{"email": "b@x.test", "position": 101}\n'
                                 '{"email": "a@x.test", "position": 100}\n')
    t = FileTransport("file:" + str(tmp_path))
    assert [r["email"] for r in t.get_page(1, 100, 100)] == ["a@x.test", "b@x.test"]
    assert t.get_page(1, 200, 100) == []


def test_reads_try_again_and_never_end_a_list_on_an_error(monkeypatch):
    replies = [(429, None), (200, {"contacts": [{"email": "a@x.test"}]}), (404, None)]
    client = HttpTransport("http://crm.test")
    monkeypatch.setattr(client, "_call", lambda method, path: replies.pop(0))
    monkeypatch.setattr("leadflow.sources.transport.HttpTransport._read.__defaults__", (6, lambda seconds: None))
    assert client.get_page(1, 0, 100) == [{"email": "a@x.test"}]
    with pytest.raises(ConnectionError):
        client.get_page(1, 100, 100)


def test_deliveries_are_sent_once_and_logged(spark, tmp_path):
    # Made-up replies: one request succeeds after a rate limit, one keeps failing.
    codes = tmp_path / "replies" / "codes"
    codes.mkdir(parents=True)
    (codes / "part-0").write_text("\n".join(json.dumps({"request_id": i, "codes": c}) for i, c in (
        ("good", [429, 204]), ("bad", [500]))))
    outbox = spark.createDataFrame(
        [("good", "promotion", "a@x.test", "{}"), ("good", "promotion", "a@x.test", "{}"), ("bad", "promotion", None, None)],
        "request_id string, target string, email string, body string")
    spec, log = {"kind": "file", "root": str(tmp_path / "replies")}, str(tmp_path / "log")

    def send():
        return deliver(outbox, spec, log, max_attempts=2, backoff=0.0, partitions=2)

    first = send()
    rows = sorted(first.collect(), key=lambda r: (r.request_id, r.attempt))
    assert [(r.request_id, r.attempt, r.status_code) for r in rows] == [
        ("bad", 1, 500), ("bad", 2, 500), ("good", 1, 429), ("good", 2, 204)]
    assert set(first.collect()) == set(rows)  # times included: reading again sends nothing
    assert {r.request_id for r in send().collect()} == {"bad"}
    assert spark.read.parquet(log).count() == 6
    assert deliver(outbox.limit(0), spec, log).count() == 0
