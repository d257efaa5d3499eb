"""Paged web API readers as Spark Python data sources.

* ``link_paged`` follows the ``Link`` header page by page (helpdesk API): the
  body of each page is a JSON array of records.
* ``cursor_paged`` runs a remote query and follows ``nextRecordsUrl`` until
  ``done`` (CRM API).

Each configured URL or query is one input partition, and with the option
``slices`` up to so many of them read the pages of one extract side by side.
The first page tells how to address the others: by page number, or by the row
at which a cursor goes on. Where it does not, the pages are read one after the
other. Records become rows of text columns named in
the declared schema, matched to record keys ignoring case; nested values are
kept as JSON text, exactly as the raw tables stage them. A non-200 page fails
the task instead of silently truncating the extract.
"""

from __future__ import annotations

import json
import re
import urllib.parse

from pyspark.sql.datasource import DataSource, DataSourceReader, GreaterThanOrEqual, InputPartition

from supportlake.sources.transport import make_transport, next_link


def as_text(value) -> str | None:
    """A JSON value as staged text: strings unchanged, nested values as JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False)
    return json.dumps(value)


def record_row(record: dict, fields: list[str]) -> tuple:
    lower = {k.lower(): v for k, v in record.items()}
    return tuple(as_text(lower.get(f.lower())) for f in fields)


class _Slice(InputPartition):
    """Pages from ``url`` on, whose ``body`` may be known already.

    ``step`` is how many page numbers to go on at a time. A cursor's slice goes from row ``start`` to before ``stop``.
    """

    def __init__(self, url: str, body: str | None = None, step: int = 1, start: int = 0, stop: int | None = None):
        super().__init__(url)
        self.url, self.body, self.step, self.start, self.stop = url, body, step, start, stop


_PAGE_NUMBER = re.compile(r"(?<=[?&]page=)\d+")


class _PagedReader(DataSourceReader):
    def __init__(self, schema, options):
        self.fields = [f.name for f in schema.fields]
        self.options = dict(options)
        self.urls = json.loads(self.options["urls"])
        self.updated_since = self.options.get("updated_since")
        self.slices = int(self.options.get("slices", 1))

    def partitions(self):
        urls = [self._first(u) for u in self.urls]
        return [_Slice(u) for u in urls] if self.slices < 2 else [part for u in urls for part in self._sliced(u, *self._get(self._transport(), u))]

    def _first(self, url: str) -> str:
        return url

    def _transport(self):
        return make_transport(self.options.get("transport", "http"), self.options)

    def _get(self, transport, url: str) -> tuple[dict, str]:
        status, headers, body = transport.get(url)
        if status != 200:
            raise RuntimeError(f"GET {url} returned {status}")
        return headers, body


class LinkPagedReader(_PagedReader):
    """Follows ``Link: <next>`` headers; pushes ``updated_at >= t`` into the first URL."""

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, GreaterThanOrEqual) and f.attribute == ("updated_at",) and isinstance(f.value, str):
                self.updated_since = f.value
            else:
                yield f

    def _first(self, url):
        if not self.updated_since:
            return url
        sep = "&" if "?" in url else "?"
        return f"{url}{sep}{self.options.get('since_parameter') or 'updated_since'}={urllib.parse.quote(self.updated_since)}"

    def _sliced(self, url, headers, body):
        """Slice ``i`` of ``n`` reads the pages ``i``, ``i + n`` and so on; pages past the last one are empty."""
        second = next_link(headers)
        if not second or (number := _PAGE_NUMBER.search(second)) is None or number[0] != "2":
            return [_Slice(url)]
        others = [_Slice(_PAGE_NUMBER.sub(str(i), second), step=self.slices) for i in range(2, self.slices + 1)]
        return [_Slice(_PAGE_NUMBER.sub("1", second), body, self.slices), *others]

    def read(self, partition):
        transport, url, body, more = self._transport(), partition.url, partition.body, True
        while url:
            if body is None:
                headers, body = self._get(transport, url)
                more = next_link(headers)
            records = json.loads(body or "[]")
            for record in records:
                yield record_row(record, self.fields)
            if partition.step == 1:
                url = more
            else:
                url = _PAGE_NUMBER.sub(lambda n: str(int(n[0]) + partition.step), url) if more and records else None
            body = None


class CursorPagedReader(_PagedReader):
    """Runs each query URL and follows ``nextRecordsUrl`` until ``done``."""

    def _sliced(self, url, headers, body):
        """Runs of whole pages, as a cursor's address ends with the row at which it goes on."""
        page = json.loads(body)
        cursor, total = re.fullmatch(r"(.*-)(\d+)", page.get("nextRecordsUrl") or ""), page.get("totalSize")
        size = len(page.get("records", []))
        if page.get("done", True) or not cursor or not total or int(cursor[2]) != size:
            return [_Slice(url, body)]
        pages = -(-total // size)
        count = min(self.slices, pages)
        starts = [size * (pages * i // count) for i in range(count)]
        return [_Slice(self._absolute(f"{cursor[1]}{start}") if start else url, None if start else body, start=start, stop=stop)
                for start, stop in zip(starts, [*starts[1:], None])]

    def _absolute(self, url):
        return url if url.startswith("http") else self.options.get("base_url", "") + url

    def read(self, partition):
        transport, url, body, at = self._transport(), partition.url, partition.body, partition.start
        while url:
            page = json.loads(self._get(transport, url)[1] if body is None else body)
            records = page.get("records", [])
            for record in records if partition.stop is None else records[: partition.stop - at]:
                yield record_row(record, self.fields)
            at, body, nxt = at + len(records), None, page.get("nextRecordsUrl")
            over = page.get("done", True) or not nxt or partition.stop is not None and at >= partition.stop
            url = None if over else self._absolute(nxt)


class LinkPagedDataSource(DataSource):
    """``spark.read.format("link_paged").schema(...).option("urls", json_list)``."""

    @classmethod
    def name(cls):
        return "link_paged"

    def reader(self, schema):
        return LinkPagedReader(schema, self.options)


class CursorPagedDataSource(DataSource):
    """``spark.read.format("cursor_paged").schema(...).option("urls", json_list)``."""

    @classmethod
    def name(cls):
        return "cursor_paged"

    def reader(self, schema):
        return CursorPagedReader(schema, self.options)


def register(spark) -> None:
    """Make both readers available to ``spark.read.format``.

    The link reader takes the lookback filter as a request parameter, which
    needs Python data-source filter pushdown (off by default).
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(LinkPagedDataSource)
    spark.dataSource.register(CursorPagedDataSource)


def soql_url(base_url: str, soql: str, api_version: str = "v57.0") -> str:
    """Query URL of a SOQL statement."""
    return f"{base_url.rstrip('/')}/services/data/{api_version}/query?q={urllib.parse.quote(soql)}"
