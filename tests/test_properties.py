"""Properties checked against brute-force versions on small made-up inputs."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rows import raw, ticket
from supportlake.operators.chunking import contiguous_chunks, table_json_payloads
from supportlake.operators.components import connected_components
from supportlake.operators.latest import latest_per_key
from supportlake.operators.upsert import upsert
from supportlake.plans import loads


def _made_up_loads(seed=7, tickets=12, n_loads=6):
    rnd = random.Random(seed)
    rows = []
    for load in range(n_loads):
        stamp = f"202403{load + 1:02d}060000"
        for t in rnd.sample(range(tickets), rnd.randint(1, tickets)):
            for _ in range(rnd.randint(1, 2)):
                day = rnd.randint(1, 28)
                rows.append(ticket(str(t) + rnd.choice(["", ".0"]), f"2024-02-{day:02d}T{rnd.randint(0, 23):02d}:00:00Z",
                                   status=rnd.choice(["2", "3", "4", "5"]), inserted_time=stamp))
    return rows


def _sequential_replay(rows):
    """Apply loads one by one with replace-into, in plain Python."""
    stored, history = {}, {}
    by_load = {}
    for r in rows:
        by_load.setdefault(r["inserted_time"], []).append(r)
    for stamp in sorted(by_load):
        best = {}
        for r in by_load[stamp]:
            tid = r["id"].split(".")[0]
            key = (r["updated_at"], r["id"], r["status"])
            if tid not in best or key > best[tid][0]:
                best[tid] = (key, r)
        for tid, (_, r) in best.items():
            stored[tid] = (r["updated_at"], stamp, r["status"])
        for tid, (upd, _stamp, status) in stored.items():
            history[(tid, upd[:10])] = (upd, status)
    return stored, history


def test_collapsed_loads_equal_sequential_replay(spark):
    rows = _made_up_loads()
    stored, history = _sequential_replay(rows)
    df = raw(spark, "fd_tickets_raw", rows)
    got = {r.ticket_id: (r.last_update.strftime("%Y-%m-%dT%H:%M:%SZ"), r.record_inserted_time.strftime("%Y%m%d%H%M%S"), r.ticket_status)
           for r in loads.upsert_rows(loads.collapse_loads(df)).collect()}
    assert got == stored
    hist = {(r.ticket_id, r.last_update.strftime("%Y-%m-%d")): (r.last_update.strftime("%Y-%m-%dT%H:%M:%SZ"), r.status)
            for r in loads.history_day_rows(df).collect()}
    assert hist == history


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string")
    b = spark.createDataFrame([("2", "c"), ("3", "d")], "k string, v string")
    once = upsert(t, b, ["k"])
    twice = upsert(once, b, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("1", "a"), ("2", "c"), ("3", "d")]


def test_latest_row_ignores_partitioning(spark):
    rnd = random.Random(3)
    data = [(str(rnd.randint(0, 20)), rnd.randint(0, 5), str(rnd.random())) for _ in range(400)]
    df = spark.createDataFrame(data, "k string, v int, w string")
    order = [F.col("v").desc(), F.col("w").desc()]
    a = sorted(latest_per_key(df, ["k"], order).collect())
    b = sorted(latest_per_key(df.repartition(7), ["k"], order).collect())
    expect = {}
    for k, v, w in data:
        if k not in expect or (v, w) > expect[k]:
            expect[k] = (v, w)
    assert a == b == sorted((k, v, w) for k, (v, w) in expect.items())


def test_chunks_match_ntile_and_payloads_reassemble(spark):
    rnd = random.Random(11)
    data = [(rnd.choice([None, "acme", "Beta", "beta", "Zed"]), f"{i:04d}") for i in range(137)]
    df = spark.createDataFrame(data, "company_name string, company_id string")
    order = [F.col("company_name").asc_nulls_first(), F.col("company_id").asc_nulls_first()]
    for n in (1, 10, 100, 200):
        chunked = contiguous_chunks(df, n, order, partitions=5)
        got = {(r.company_id, r.payload_no) for r in chunked.collect()}
        w = Window.orderBy(*order)
        expect = {(r.company_id, r.nt) for r in df.withColumn("nt", F.ntile(n).over(w)).collect()}
        assert got == expect
    import json

    payloads = table_json_payloads(contiguous_chunks(df, 10, order, partitions=3), ["company_name", "company_id"])
    docs = sorted(payloads.collect(), key=lambda r: r.payload_no)
    rebuilt = [(d["company_name"], d["company_id"]) for p in docs for d in json.loads(p.body)["data"]]
    assert rebuilt == sorted(data, key=lambda x: (x[0] is not None, x[0] or "", x[1]))
    assert [f["name"] for f in json.loads(docs[0].body)["schema"]["fields"]] == ["company_name", "company_id"]


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(60)]
    member = [(n, f"k{rnd.randint(0, 40)}") for n in nodes for _ in range(rnd.randint(0, 2))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in member:
        by_key.setdefault(k, []).append(n)
    for group in by_key.values():
        for other in group[1:]:
            ra, rb = find(group[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    expect = {n: min(c) for c in comps.values() for n in c}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    mdf = spark.createDataFrame(member, "node string, key string")
    got = {r.node: r.component for r in connected_components(ndf, [mdf]).collect()}
    assert got == expect


def test_every_domain_has_one_owner_and_every_name_one_account(spark, data_root):
    from supportlake.plans.model_set import ModelSet

    m = ModelSet(spark, f"{data_root}/odd")
    owned = m.company_domains.select(F.explode("domains").alias("d"))
    assert owned.count() == owned.distinct().count()
    from supportlake.functions import name_key

    acc = m.accounts
    assert acc.count() == acc.select(name_key("account_name").alias("n")).distinct().count()
    assert m.company_sync.count() == m.company_sync.select("company_id").distinct().count()
    assert m.ticket_details.count() == m.ticket_details.select("ticket_id").distinct().count()


def test_history_ids_are_md5_of_id_and_day(spark):
    df = raw(spark, "fd_tickets_raw", [ticket("7", "2024-03-05T23:59:59Z"), ticket("7", "2024-03-06T00:00:00Z", inserted_time="20240306060000")])
    import hashlib

    got = {r.id for r in loads.history_day_rows(df).collect()}
    assert got == {hashlib.md5(b"72024-03-05").hexdigest(), hashlib.md5(b"72024-03-06").hexdigest()}
