"""Queries without reference SQL, checked over the smallest data set against plain Python.

Identity groups are rebuilt with a union-find over the links the query
promises; payload documents must reassemble exactly into the ordered feed.
"""

import json
import unicodedata

import pytest

from supportlake.functions import BLOCKED_DOMAINS
from supportlake.plans import jobs


def _fold(name):
    """Case- and accent-insensitive form of a name (NULL stays NULL)."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _usable(domain):
    return domain is not None and domain not in ("null", "nan") and domain not in BLOCKED_DOMAINS


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_identity_groups_match_union_find(spark, small):
    companies = jobs.companies_current(spark, small).collect()
    accounts = jobs.accounts(spark, small).collect()
    nodes, links = [], []
    for c in companies:
        node = f"company:{c.company_id}"
        nodes.append(node)
        links.append((node, ("name", _fold(c.company_name))))
        for d in c.company_domains or []:
            links.append((node, ("domain", d.lower() if d is not None else None)))
    for a in accounts:
        node = f"account:{a.account_id}"
        nodes.append(node)
        links.append((node, ("name", _fold(a.account_name))))
        links.append((node, ("domain", a.domain.lower() if a.domain is not None else None)))
    links = [
        (n, k) for n, k in links
        if k[1] is not None and (k[0] == "name" or _usable(k[1]))
    ]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for n, k in links:
        if k in first_by_key:
            ra, rb = find(first_by_key[k]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first_by_key[k] = n
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expect = {
        tuple(n.split(":", 1)): (min(group), len(group)) for group in members.values() for n in group
    }
    got = {
        (r.record_kind, r.record_id): (r.group_id, r.group_size)
        for r in jobs.company_identity_groups(spark, small).collect()
    }
    assert got == expect
    assert any(size > 1 for _, size in got.values())


def _reassembled(payloads):
    docs = sorted(payloads.collect(), key=lambda r: r.payload_no)
    assert [d.payload_no for d in docs] == list(range(1, len(docs) + 1))
    rows = []
    for d in docs:
        body = json.loads(d.body)
        assert len(body["data"]) == d.row_count
        rows.extend(body["data"])
    return docs, rows


def _ordered_feed(feed):
    rows = feed.collect()
    return sorted(rows, key=lambda r: (r.company_name is not None, r.company_name or "", r.company_id or ""))


@pytest.mark.parametrize("name, feed_name, n", [
    ("company_sync_payloads", "company_sync", 100),
    ("active_company_sync_payloads", "active_company_sync", 1),
])
def test_payloads_reassemble_to_the_ordered_feed(spark, small, name, feed_name, n):
    feed = getattr(jobs, feed_name)(spark, small)
    docs, rows = _reassembled(getattr(jobs, name)(spark, small))
    ordered = _ordered_feed(feed)
    assert [r["company_id"] for r in rows] == [r.company_id for r in ordered]
    total = len(ordered)
    sizes = [d.row_count for d in docs]
    q, rem = divmod(total, n)
    assert sizes == [q + 1] * rem + [q] * (min(n, total) - rem)
    fields = [f["name"] for f in json.loads(docs[0].body)["schema"]["fields"]] if docs else feed.columns
    assert fields == feed.columns
    for r, o in zip(rows, ordered):
        assert set(r) == set(feed.columns)
        assert isinstance(r["fields_to_update"], str) or r["fields_to_update"] is None
        assert r["company_name"] == o.company_name
