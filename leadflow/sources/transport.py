"""Transports the connectors talk through.

``HttpTransport`` speaks JSON over HTTP with a bearer token.  ``FileTransport``
serves the same calls from a folder of landed JSON exports, so the paging,
batching and retry logic runs unchanged against files (replays, tests).
Transports are described by a small JSON-able spec and rebuilt on executors,
one per partition.
"""

from __future__ import annotations

import glob
import json
import os
import time
import urllib.error
import urllib.request


class HttpTransport:
    def __init__(self, base_url: str, token: str = "", timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def _call(self, method: str, path: str, body=None) -> tuple[int, object]:
        data = None if body is None else json.dumps(body).encode("utf-8")
        req = urllib.request.Request(f"{self.base_url}/{path.lstrip('/')}", data=data, method=method)
        req.add_header("Content-Type", "application/json")
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                raw = resp.read()
                return resp.status, (json.loads(raw) if raw else None)
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 500, None

    def _read(self, path: str, attempts: int = 6, sleep=time.sleep) -> dict:
        """A successful reply's body.  Rate limits and server errors are tried again,
        with growing waits; a read that still fails raises, so no list ends early."""
        for attempt in range(attempts):
            status, payload = self._call("GET", path)
            if status == 200:
                return payload or {}
            if status != 429 and status < 500:
                break
            if attempt + 1 < attempts:
                sleep(2.0 ** attempt)
        raise ConnectionError(f"{path}: status {status}")

    def get_page(self, list_id: int, offset: int, limit: int) -> list[dict]:
        return list(self._read(f"lists/{list_id}/contacts?offset={offset}&limit={limit}").get("contacts", []))

    def get_details(self, contact_id: str) -> list[dict]:
        return list(self._read(f"contacts/{contact_id}/fieldValues").get("fieldValues", []))

    def post(self, target: str, request_id: str, body: dict) -> tuple[int, object]:
        return self._call("POST", target, body)


class FileTransport:
    """Serves landed exports: ``pages/list_id=L/page=P/part-*`` (one JSON contact per
    line), ``details/contact_id=C/*.json``, ``replies/*.json`` keyed by request
    and ``codes/*.json`` (scripted status codes per request id, in order)."""

    def __init__(self, root: str):
        root = root[len("file:"):] if root.startswith("file:") else root
        self.root = root.rstrip("/")
        self._codes: dict[str, list[int]] | None = None
        self._sent: dict[str, int] = {}

    def _lines(self, pattern: str) -> list[dict]:
        out = []
        for path in sorted(glob.glob(os.path.join(self.root, pattern))):
            with open(path, encoding="utf-8") as fh:
                out += [json.loads(line) for line in fh if line.strip()]
        return out

    def get_page(self, list_id: int, offset: int, limit: int) -> list[dict]:
        rows = self._lines(f"pages/list_id={list_id}/page={offset // limit}/part-*")
        return sorted(rows, key=lambda r: r.get("position", 0))

    def get_details(self, contact_id: str) -> list[dict]:
        return self._lines(f"details/contact_id={contact_id}/part-*")

    def post(self, target: str, request_id: str, body: dict) -> tuple[int, object]:
        if self._codes is None:
            self._codes = {}
            for row in self._lines("codes/part-*"):
                self._codes[row["request_id"]] = row["codes"]
        n = self._sent.get(request_id, 0)
        self._sent[request_id] = n + 1
        codes = self._codes.get(request_id)
        if codes is not None:
            code = codes[min(n, len(codes) - 1)]
            return code, None
        replies = self._lines(f"replies/request_id={request_id}/part-*")
        return (200, replies[0]["body"]) if replies else (404, None)


def build(spec: dict):
    """Rebuild a transport from its spec: ``{"kind": "http"|"file", ...}``."""
    kind = spec.get("kind")
    if kind == "http":
        return HttpTransport(spec["base_url"], spec.get("token", ""), float(spec.get("timeout", 30)))
    if kind == "file":
        return FileTransport(spec["root"])
    raise ValueError(f"unknown transport kind: {kind!r}")


def send_with_retry(transport, target: str, request_id: str, body: dict,
                    max_attempts: int = 5, backoff: float = 1.0, sleep=time.sleep):
    """Send one request, retrying 429 and network errors with bounded
    exponential backoff.  Returns the list of (attempt, status_code, payload)."""
    attempts = []
    for attempt in range(1, max_attempts + 1):
        code, payload = transport.post(target, request_id, body)
        attempts.append((attempt, code, payload))
        if code not in (429, 500):
            break
        if attempt < max_attempts:
            sleep(backoff * (2 ** (attempt - 1)))
    return attempts
