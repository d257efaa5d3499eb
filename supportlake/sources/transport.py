"""HTTP transports for the paged API readers and the webhook writer.

Readers and writers run on executors, so a transport is described by a
string option and built there: ``http`` for real requests, or
``pages:<folder>`` for a page store of recorded responses (used for offline
runs and tests). Both return ``(status, headers, body_text)``.
"""

from __future__ import annotations

import base64
import glob
import hashlib
import json
import os
import urllib.error
import urllib.request
from collections.abc import Collection


def page_key(url: str) -> str:
    """Stable file key of a URL in a page store."""
    return hashlib.sha1(url.encode("utf-8")).hexdigest()[:20]


class HttpTransport:
    """Plain HTTPS with basic or bearer auth, a timeout and no retries of its own."""

    def __init__(self, user: str | None = None, password: str | None = None, token: str | None = None, timeout: float = 60.0):
        self.headers = {"Accept": "application/json"}
        if token:
            self.headers["Authorization"] = f"Bearer {token}"
        elif user is not None:
            cred = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self.headers["Authorization"] = f"Basic {cred}"
        self.timeout = timeout

    def request(self, method: str, url: str, body: str | None = None, headers: dict | None = None):
        h = dict(self.headers, **(headers or {}))
        data = body.encode("utf-8") if body is not None else None
        req = urllib.request.Request(url, data=data, headers=h, method=method)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")

    def get(self, url: str):
        return self.request("GET", url)

    def post(self, url: str, body: str, headers: dict | None = None):
        return self.request("POST", url, body, dict({"Content-Type": "application/json"}, **(headers or {})))


class PageStoreTransport:
    """Recorded responses: ``<root>/page_key=<key>/*.json`` holds one line per URL.

    Each line is ``{"url", "status", "link", "body"}``; ``link`` becomes the
    ``Link: <...>; rel="next"`` header. POSTs are appended under
    ``<root>/posted/`` as files named by their idempotency key; keys in
    ``refuse`` are answered with status 503 instead.
    """

    def __init__(self, root: str, refuse: Collection[str] = ()):
        self.root = root.rstrip("/")
        self.refuse = frozenset(refuse)

    def get(self, url: str):
        for path in sorted(glob.glob(f"{self.root}/page_key={page_key(url)}/*.json")):
            with open(path, encoding="utf-8") as fh:
                for line in fh:
                    rec = json.loads(line)
                    if rec.get("url") == url:
                        headers = {}
                        if rec.get("link"):
                            headers["Link"] = f'<{rec["link"]}>; rel="next"'
                        return int(rec.get("status", 200)), headers, rec.get("body") or ""
        return 404, {}, ""

    def post(self, url: str, body: str, headers: dict | None = None):
        key = (headers or {}).get("Idempotency-Key") or hashlib.sha256(body.encode()).hexdigest()
        if key in self.refuse:
            return 503, {}, ""
        os.makedirs(f"{self.root}/posted", exist_ok=True)
        with open(f"{self.root}/posted/{key}.json", "w", encoding="utf-8") as fh:
            json.dump({"url": url, "body": body}, fh)
        return 200, {}, ""


def make_transport(spec: str, options: dict | None = None):
    """Build a transport from its option string (``http`` or ``pages:<folder>``)."""
    options = options or {}
    if spec.startswith("pages:"):
        return PageStoreTransport(spec[len("pages:"):], options.get("refuse", ()))
    if spec == "http":
        return HttpTransport(
            options.get("user"), options.get("password"), options.get("token"), float(options.get("timeout", 60))
        )
    raise ValueError(f"unknown transport {spec!r}")


def next_link(headers: dict) -> str | None:
    """The first ``<url>`` of a ``Link`` header, or None."""
    link = headers.get("Link") or headers.get("link")
    if not link:
        return None
    start, end = link.find("<"), link.find(">")
    return link[start + 1:end] if start >= 0 and end > start else None
