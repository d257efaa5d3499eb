"""Landing and delivery do no more work than they need."""

import os

from supportlake.plans import jobs, sync
from supportlake.sources.raw import RAW_TABLES
from rows import raw


def test_both_feeds_start_from_one_sync_table(spark, scratch, monkeypatch):
    names = ("Acme", "Bolt", "Crane")
    tables = {
        "fd_companies_raw": [{"id": str(i), "name": n, "created_at": "2024-03-01T00:00:00Z", "updated_at": "2024-03-01T00:00:00Z"} for i, n in enumerate(names)],
        "sf_managed_customers_raw": [{"id": f"001{n}", "name": n, "account_stage__c": "Customer"} for n in names],
    }
    for table in RAW_TABLES:
        raw(spark, table, tables.get(table, [])).write.parquet(f"{scratch}/{table}.parquet")
    made, company_sync = spark.sparkContext.accumulator(0), sync.company_sync

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    def watched(*tables):
        feed = company_sync(*tables)
        return feed.mapInArrow(counted, feed.schema)

    monkeypatch.setattr(sync, "company_sync", watched)
    log = jobs.deliver_sync_payloads(spark, scratch).collect()
    assert made.value == sum(r.row_count for r in log if r.feed == "company_info") == 3
