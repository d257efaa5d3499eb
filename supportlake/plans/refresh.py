"""The scheduled run: rebuild every table in dependency order and post the feeds.

Order (each step reads only the outputs of earlier ones):

1. helpdesk and CRM current-state tables (upserts, companies rebuilt);
2. accounts; 3. ticket view and history; 4. domain ownership;
5. sync feed; 6. active feed; 7. both feeds cut into payloads and delivered.

Every table is written once and later steps read the written version, so each
step's lineage starts at stored Parquet and a lost executor repeats one step.

Independent writes (the step-1 tables; accounts beside the ticket history) are
submitted from a few driver threads. Spark runs jobs from separate threads
concurrently, so small tables no longer leave most executors idle while they
wait their turn.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators.chunking import contiguous_chunks, table_json_payloads
from supportlake.plans import crm, domains, sync, ticket_view
from supportlake.plans.model_set import ModelSet
from supportlake.plans.sync import SYNC_COLUMNS
from supportlake.sources.store import VersionedTable, batch_id_now
from supportlake.sources.webhook import deliver


def _payloads(df: DataFrame, n: int) -> DataFrame:
    order = [F.col("company_name").asc_nulls_first(), F.col("company_id").asc_nulls_first()]
    return table_json_payloads(contiguous_chunks(df, n, order), list(SYNC_COLUMNS))


# Driver threads submitting independent table writes at once.
CONCURRENT_WRITES = 4


def all_at_once(spark: SparkSession, steps: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent store steps from a few driver threads; results by name.

    Each thread inherits the caller's local properties and job tags, so the
    steps stay in the caller's scheduler pool and can be cancelled with it.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(inherit(fn)) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def run_transforms(
    spark: SparkSession,
    m: ModelSet,
    root: str,
    env: str = "prod",
    hour_now: int = 22,
    transport: str | None = None,
    full_feed_url: str = "https://hooks.example/company-info",
    active_feed_url: str = "https://hooks.example/company-info-active",
) -> DataFrame:
    """Write all tables under ``root`` and deliver both feeds; returns ``(step, table_name, rows)``."""
    batch = batch_id_now()
    written: list[tuple[int, str, DataFrame]] = []

    def store(step: int, name: str, df: DataFrame, keys: list[str] | None = None, partition_by=()) -> DataFrame:
        t = VersionedTable(spark, f"{root}/{name}", partition_by)
        out = t.upsert(df, keys, batch) if keys else t.write(df, batch)
        written.append((step, name, out))
        return out

    first = all_at_once(spark, {
        "fd_agents": lambda: store(1, "fd_agents", m.agents, ["agent_id"]),
        "fd_companies": lambda: store(1, "fd_companies", m.companies),
        "fd_contacts": lambda: store(1, "fd_contacts", m.contacts, ["contact_id"]),
        "fd_groups": lambda: store(1, "fd_groups", m.groups, ["group_id"]),
        "fd_ticket_fields": lambda: store(1, "fd_ticket_fields", m.ticket_fields, ["ticket_field_id"]),
        "fd_tickets": lambda: store(1, "fd_tickets", m.tickets, ["ticket_id"]),
        "sf_managed_customers": lambda: store(1, "sf_managed_customers", m.managed, ["sf_managed_customer_account_id"]),
        "sf_unmanaged_customers": lambda: store(
            1, "sf_unmanaged_customers", m.unmanaged, ["sf_unmanaged_customer_account_id"]
        ),
        "sf_prospects": lambda: store(1, "sf_prospects", m.prospects, ["sf_prospects_account_id"]),
        "sf_contacts": lambda: store(1, "sf_contacts", m.crm_contacts, ["contact_id"]),
    })
    companies, contacts, crm_contacts = first["fd_companies"], first["fd_contacts"], first["sf_contacts"]
    rows = ticket_view.detail_rows(
        first["fd_tickets"], companies, first["fd_agents"], first["fd_groups"], first["fd_ticket_fields"], m.as_of
    )
    details = ticket_view.publish_view(rows.select(*ticket_view.DETAIL_COLUMNS))
    second = all_at_once(spark, {
        "sf_accounts": lambda: store(
            2, "sf_accounts",
            crm.accounts(first["sf_managed_customers"], first["sf_unmanaged_customers"], first["sf_prospects"]),
        ),
        "fd_tickets_history": lambda: store(
            3, "fd_tickets_history", ticket_view.history_rows(rows), ["id"], ["last_update_day"]
        ),
    })
    accounts = second["sf_accounts"]
    owned = store(4, "fd_company_domains", domains.company_domains(companies, contacts, accounts, crm_contacts))
    feed = store(5, "fd_company_webhook", sync.company_sync(companies, accounts, owned))
    active = sync.active_company_sync(feed, details, m.as_of)
    spec = transport or f"pages:{root}/webhook"
    log = deliver(_payloads(feed, 100), full_feed_url, "company_info", env, hour_now, 22, spec).withColumn(
        "feed", F.lit("company_info")
    ).unionByName(
        deliver(_payloads(active, 1), active_feed_url, "company_info_active", env, hour_now, 0, spec).withColumn(
            "feed", F.lit("company_info_active")
        )
    )
    store(6, "webhook_log", log)
    report = None
    for step, name, df in sorted(written, key=lambda w: (w[0], w[1])):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), F.col("rows").cast("long")
        )
        report = part if report is None else report.unionByName(part)
    return report
