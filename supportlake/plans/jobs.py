"""Runnable jobs: read the raw tables under a data folder, build a model, store it.

Each job takes ``(spark, data_dir)`` and returns the stored result as a
DataFrame. Current-state tables are upserted (or rebuilt) into versioned
Parquet stores; reports are returned unstored.

Jobs that store a table take ``tables_root``, the folder where tables live from
run to run: rows of equal keys are replaced there and all others stay. Without
it, a run keeps its table in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators.chunking import contiguous_chunks, table_json_payloads
from supportlake.operators.upsert import migrate_schema
from supportlake.functions import as_of_instant, parse_load_stamp
from supportlake.plans import crm_objects, history_ranges, identity, loads, matching, quality, reports, revenue, sync_changes
from supportlake.plans import domains as _domains
from supportlake.plans.feeds import DEFAULT_FEEDS, Feed, feed_payloads
from supportlake.plans.sync import SYNC_COLUMNS
from supportlake.sources.landing import LandingZone, incremental_window, retained
from supportlake.sources.raw import CRM_TABLES, RAW_COLUMNS, RAW_TABLES, read_all_raw
from supportlake.plans import helpdesk, ticket_view
from supportlake.plans.model_set import ModelSet
from supportlake.session import workspace
from supportlake.sources.store import VersionedTable, batch_id_now


def _table(spark: SparkSession, name: str, tables_root: str | None, partition_by: Sequence[str] = ()) -> VersionedTable:
    root = f"{tables_root.rstrip('/')}/{name}" if tables_root else workspace(spark, name)
    return VersionedTable(spark, root, partition_by)


def _upsert(spark: SparkSession, name: str, batch: DataFrame, keys: list[str], tables_root: str | None) -> DataFrame:
    return _table(spark, name, tables_root).upsert(batch, keys, batch_id_now())


def _rebuild(spark: SparkSession, name: str, df: DataFrame, tables_root: str | None) -> DataFrame:
    return _table(spark, name, tables_root).write(df, batch_id_now())


def agents_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current helpdesk agents into the agents table."""
    return _upsert(spark, "fd_agents", ModelSet(spark, data_dir).agents, ["agent_id"], tables_root)


def groups_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current helpdesk groups into the groups table."""
    return _upsert(spark, "fd_groups", ModelSet(spark, data_dir).groups, ["group_id"], tables_root)


def helpdesk_contacts_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current helpdesk contacts into the contacts table."""
    return _upsert(spark, "fd_contacts", ModelSet(spark, data_dir).contacts, ["contact_id"], tables_root)


def ticket_fields_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current ticket field definitions into the ticket-fields table."""
    return _upsert(spark, "fd_ticket_fields", ModelSet(spark, data_dir).ticket_fields, ["ticket_field_id"], tables_root)


def companies_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the companies table from the newest company snapshot."""
    return _rebuild(spark, "fd_companies", ModelSet(spark, data_dir).companies, tables_root)


def tickets_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert the full typed ticket table (33 columns)."""
    return _upsert(spark, "fd_tickets", ModelSet(spark, data_dir).tickets, ["ticket_id"], tables_root)


def ticket_core_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert the core ticket columns into the ticket table."""
    core = helpdesk.ticket_core(ModelSet(spark, data_dir).tickets)
    return _upsert(spark, "fd_tickets_core", core, ["ticket_id"], tables_root)


def ticket_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cleaned custom fields of each current ticket."""
    return helpdesk.ticket_custom_fields(ModelSet(spark, data_dir).tickets)


def ticket_lifecycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle timestamps of each current ticket."""
    return helpdesk.ticket_lifecycle_times(ModelSet(spark, data_dir).tickets)


def ticket_status_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded status and priority of every ticket whose codes are defined."""
    return ModelSet(spark, data_dir).decoded


def ticket_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket reporting view, published as the ``fd_tickets_details`` view."""
    return ticket_view.publish_view(ModelSet(spark, data_dir).ticket_details)


def managed_customers_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current managed customer accounts."""
    return _upsert(
        spark, "sf_managed_customers", ModelSet(spark, data_dir).managed, ["sf_managed_customer_account_id"], tables_root
    )


def unmanaged_customers_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current unmanaged customer accounts."""
    return _upsert(
        spark, "sf_unmanaged_customers", ModelSet(spark, data_dir).unmanaged, ["sf_unmanaged_customer_account_id"], tables_root
    )


def prospects_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current opportunities with their prospect account."""
    return _upsert(spark, "sf_prospects", ModelSet(spark, data_dir).prospects, ["sf_prospects_account_id"], tables_root)


def crm_contacts_current(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Upsert current CRM contacts."""
    return _upsert(spark, "sf_contacts", ModelSet(spark, data_dir).crm_contacts, ["contact_id"], tables_root)


def accounts(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the unified account list."""
    return _rebuild(spark, "sf_accounts", ModelSet(spark, data_dir).accounts, tables_root)


def company_domains(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the domain ownership table."""
    return _rebuild(spark, "fd_company_domains", ModelSet(spark, data_dir).company_domains, tables_root)


def company_sync(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Rebuild the reverse-sync table."""
    return _rebuild(spark, "fd_company_webhook", ModelSet(spark, data_dir).company_sync, tables_root)


def active_company_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync rows of companies with an active ticket."""
    return ModelSet(spark, data_dir).active_company_sync


def business_email_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpdesk contacts with a business e-mail address."""
    return reports.business_email_contacts(ModelSet(spark, data_dir).contacts)


def customer_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM accounts that moved between the managed and unmanaged extracts."""
    m = ModelSet(spark, data_dir)
    return reports.customer_segment_moves(m.raw("sf_managed_customers_raw"), m.raw("sf_unmanaged_customers_raw"))


def prospect_bookings_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline by prospect stage and deal band."""
    return reports.prospect_bookings_by_stage(ModelSet(spark, data_dir).prospects)


def managed_book_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each success owner's book of managed customers."""
    return reports.managed_book_by_owner(ModelSet(spark, data_dir).managed)


def account_arr_by_type_and_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring revenue by account type and band."""
    return reports.account_arr_by_type_and_band(ModelSet(spark, data_dir).accounts)


def orphan_ticket_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tickets pointing at ids no current table holds, per kind."""
    m = ModelSet(spark, data_dir)
    return reports.orphan_ticket_references(m.tickets, m.companies, m.agents, m.groups, m.contacts)


def unmatched_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and accounts without a same-named partner in the other system."""
    m = ModelSet(spark, data_dir)
    return reports.unmatched_companies(m.companies, m.accounts)


def domain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains claimed by several helpdesk companies."""
    return _domains.domain_conflicts(ModelSet(spark, data_dir).companies)


def contact_domain_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose e-mail domain their company does not own."""
    m = ModelSet(spark, data_dir)
    return _domains.contact_domain_mismatch(m.contacts, m.company_domains)


def renewals_with_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer renewals in the next 90 days with their open tickets."""
    m = ModelSet(spark, data_dir)
    return reports.renewals_with_open_tickets(m.accounts, m.ticket_details, m.as_of)


def customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM value and risk beside the helpdesk load of every synced company."""
    m = ModelSet(spark, data_dir)
    return reports.customer_health(m.company_sync, m.tickets, m.as_of)


def company_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per synced company: tickets of the last 30 and 90 days, escalations and reopenings beside ARR, risk and renewal."""
    m = ModelSet(spark, data_dir)
    reopened = reports.reopened_tickets(m.raw("fd_tickets_raw"))
    return reports.company_churn_signals(m.company_sync, m.tickets, reopened, m.as_of)


def sla_breaches_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-time breaches per company."""
    m = ModelSet(spark, data_dir)
    return reports.sla_breaches_by_company(m.tickets, m.as_of)


def company_ticket_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets created per company and month."""
    return reports.company_ticket_volume_monthly(ModelSet(spark, data_dir).tickets)


def agent_open_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open workload per agent."""
    m = ModelSet(spark, data_dir)
    return reports.agent_open_workload(m.tickets, m.agents)


def first_response_hours_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean first-response hours per group."""
    m = ModelSet(spark, data_dir)
    return reports.first_response_hours_by_group(helpdesk.first_responses(m.raw("fd_tickets_raw")), m.groups)


def tag_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag use per month of ticket creation."""
    return reports.tag_counts_monthly(ModelSet(spark, data_dir).tickets)


def top_companies_by_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty companies with the most open tickets."""
    m = ModelSet(spark, data_dir)
    return reports.top_companies_by_open_tickets(m.tickets, m.companies)


def escalation_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalation share per platform."""
    return reports.escalation_rate_by_platform(ModelSet(spark, data_dir).tickets)


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate resolution-hour percentiles per decoded priority."""
    m = ModelSet(spark, data_dir)
    return reports.resolution_time_percentiles(ticket_view.decode_status(m.tickets, m.ticket_fields))


def distinct_requesters_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct requesters per company over all loads."""
    return reports.distinct_requesters_per_company(ModelSet(spark, data_dir).raw("fd_tickets_raw"))


def ticket_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive ticket versions."""
    return reports.ticket_status_transitions(ModelSet(spark, data_dir).raw("fd_tickets_raw"))


def reopened_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets reopened after being resolved or closed."""
    return reports.reopened_tickets(ModelSet(spark, data_dir).raw("fd_tickets_raw"))


def ticket_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day ticket counts per status, January to June 2024."""
    return reports.ticket_backlog_by_day(ModelSet(spark, data_dir).raw("fd_tickets_raw"))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected identity groups of companies and accounts."""
    m = ModelSet(spark, data_dir)
    return identity.company_identity_groups(m.companies, m.accounts)


# ---- data quality -------------------------------------------------------------


def raw_sentinel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, null-text and empty counts of every raw column."""
    return quality.raw_sentinel_report(read_all_raw(spark, data_dir, RAW_TABLES))


def duplicate_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verbatim repeated rows per raw table."""
    return quality.duplicate_load_rows(read_all_raw(spark, data_dir, RAW_TABLES))


def stale_version_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket versions landed after a newer one."""
    return quality.stale_version_arrivals(ModelSet(spark, data_dir).raw("fd_tickets_raw"))


def quarantine_invalid_ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unusable staged ticket rows; valid rows feed the current-state load."""
    m = ModelSet(spark, data_dir)
    valid, bad = quality.split_invalid_ticket_rows(m.raw("fd_tickets_raw"))
    root = workspace(spark, "fd_tickets_quarantine")
    quarantined = VersionedTable(spark, root + "/quarantine").write(bad, batch_id_now())
    VersionedTable(spark, root + "/tickets").upsert(helpdesk.tickets(valid, m.url_base), ["ticket_id"], batch_id_now())
    return quarantined


# ---- loads, history and payloads ------------------------------------------------------


def replay_ticket_upserts(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Apply every ticket load in stamp order as last-load-wins upserts into a new table version."""
    raw = ModelSet(spark, data_dir).raw("fd_tickets_raw")
    batch = loads.upsert_rows(loads.collapse_loads(loads.deciding_columns(raw, "status")))
    store = _table(spark, "fd_tickets_replay", tables_root)
    last = raw.select(F.max("inserted_time")).first()[0] or batch_id_now()
    return store.upsert(batch, ["ticket_id"], str(last))


def ticket_history_days(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """History keys after replaying every ticket load, upserted into the history table."""
    rows = loads.history_day_rows(ModelSet(spark, data_dir).raw("fd_tickets_raw"))
    store = _table(spark, "fd_tickets_history_days", tables_root, ["last_update_day"])
    return store.upsert(rows, ["id"], batch_id_now()).select("id", "ticket_id", "last_update", "status")


def ticket_history(
    spark: SparkSession, data_dir: str, tables_root: str | None = None, as_of: str = ticket_view.DEFAULT_AS_OF
) -> DataFrame:
    """The day-grain ticket history: this run's view rows upserted by MD5 key, so that older days stay as they were."""
    m = ModelSet(spark, data_dir, as_of)
    rows = ticket_view.history_rows(m.detail_rows)
    store = _table(spark, "fd_tickets_history", tables_root, ["last_update_day"])
    return store.upsert(rows, ["id"], batch_id_now()).drop("last_update_day")


def ticket_history_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed day-grain ticket history as status validity ranges per ticket."""
    rows = loads.history_day_rows(ModelSet(spark, data_dir).raw("fd_tickets_raw"))
    return history_ranges.status_ranges(rows)


def incremental_ticket_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket rows inside the seven-day incremental lookback."""
    m = ModelSet(spark, data_dir)
    return incremental_window(m.raw("fd_tickets_raw"), m.as_of, -7)


def expire_old_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every ticket load, expire those older than seven days, read back what is kept."""
    m = ModelSet(spark, data_dir)
    raw = m.raw("fd_tickets_raw")
    cols = list(RAW_COLUMNS["fd_tickets_raw"])
    zone = LandingZone(spark, workspace(spark, "fd_tickets_landing"))
    zone.land(raw.where(F.col("inserted_time").rlike(r"^\d{14}$")), "fd_tickets")
    zone.expire("fd_tickets", m.as_of, 7)
    odd = retained(raw.where(~F.coalesce(F.col("inserted_time").rlike(r"^\d{14}$"), F.lit(False))), m.as_of, 7)
    landed = zone.read("fd_tickets", cols) if zone._made else None
    kept = landed.unionByName(odd.select(*cols, "file", "inserted_time")) if landed is not None else odd
    return kept


def land_and_read_ticket_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each ticket load as stamped JSON and read every landed file back with lineage."""
    raw = ModelSet(spark, data_dir).raw("fd_tickets_raw")
    zone = LandingZone(spark, workspace(spark, "fd_tickets_landing"))
    zone.land(raw, "fd_tickets")
    return zone.read("fd_tickets", list(RAW_COLUMNS["fd_tickets_raw"]))


def migrate_ticket_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move stored core tickets to a schema without the link and with a new source column."""
    from pyspark.sql.types import StringType, StructField, StructType

    core = ticket_core_current(spark, data_dir)
    kept = [f for f in core.schema.fields if f.name != "ticket_url"]
    target = StructType(kept + [StructField("ticket_source", StringType(), True)])
    store = VersionedTable(spark, workspace(spark, "fd_tickets_migrated"))
    return store.write(migrate_schema(core, target), batch_id_now())


def _payloads(df: DataFrame, n: int) -> DataFrame:
    order = [F.col("company_name").asc_nulls_first(), F.col("company_id").asc_nulls_first()]
    return table_json_payloads(contiguous_chunks(df, n, order), list(SYNC_COLUMNS))


def company_sync_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full sync feed as 100 ordered, contiguous payload documents."""
    return _payloads(ModelSet(spark, data_dir).company_sync, 100)


def active_company_sync_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-company sync feed as one payload document."""
    return _payloads(ModelSet(spark, data_dir).active_company_sync, 1)


def legacy_quote_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contact names with the legacy staging damage applied."""
    from supportlake.functions import scrub_quotes

    c = ModelSet(spark, data_dir).crm_contacts
    return c.select("contact_id", scrub_quotes("contact_name").alias("contact_name"))


# ---- streams ------------------------------------------------------------------


def ingest_pending_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ticket loads and stream them into current tickets (checkpointed, archived)."""
    from supportlake.streaming.tickets import ingest_ticket_loads

    raw = ModelSet(spark, data_dir).raw("fd_tickets_raw")
    return ingest_ticket_loads(spark, raw, workspace(spark, "fd_tickets_stream"))


def stream_contacts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land contact loads and stream them into current contacts."""
    from supportlake.streaming.tickets import ingest_contact_loads

    raw = ModelSet(spark, data_dir).raw("fd_contacts_raw")
    return ingest_contact_loads(spark, raw, workspace(spark, "fd_contacts_stream")).select(
        "contact_id", "contact_email", "contact_company_id", "last_update", "record_inserted_time"
    )


def stream_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ticket loads and maintain the day-grain history from them as a stream."""
    from supportlake.streaming.tickets import stream_history

    raw = ModelSet(spark, data_dir).raw("fd_tickets_raw")
    return stream_history(spark, raw, workspace(spark, "fd_tickets_history_stream"))


def hourly_ticket_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed hourly counts of on-time ticket updates, computed as a stream."""
    from supportlake.streaming.tickets import hourly_updates

    raw = ModelSet(spark, data_dir).raw("fd_tickets_raw")
    return hourly_updates(spark, raw, workspace(spark, "fd_tickets_hourly"))


# ---- delivery and the nightly run ----------------------------------------------------


def deliver_sync_payloads(spark: SparkSession, data_dir: str, env: str = "prod", hour_now: int = 22) -> DataFrame:
    """Post both sync feeds through a recording transport and store the delivery log.

    At ``hour_now`` before 22 the full feed is held; the active feed has no hour gate. In ``env`` "stg" nothing is sent.
    Production runs pass ``transport="http"`` and the webhook URL instead.
    """
    from supportlake.sources.webhook import deliver

    m = ModelSet(spark, data_dir)
    root = workspace(spark, "webhook")
    spec = f"pages:{root}/sink"
    m.company_sync = VersionedTable(spark, f"{root}/feed").write(m.company_sync, batch_id_now())  # both feeds start from it
    full = deliver(_payloads(m.company_sync, 100), "https://hooks.example/company-info", "company_info", env, hour_now, 22, spec)
    active = deliver(
        _payloads(m.active_company_sync, 1), "https://hooks.example/company-info-active", "company_info_active", env, hour_now, 0, spec
    )
    log = full.withColumn("feed", F.lit("company_info")).unionByName(active.withColumn("feed", F.lit("company_info_active")))
    return VersionedTable(spark, f"{root}/log").write(log, batch_id_now())


def refresh_from_staged(
    spark: SparkSession, data_dir: str, tables_root: str | None = None, as_of: str = ticket_view.DEFAULT_AS_OF
) -> DataFrame:
    """Run every transform in dependency order over the staged raw tables and post both feeds.

    Returns the run report: rows written per table.
    """
    from supportlake.plans.refresh import run_transforms

    return run_transforms(spark, ModelSet(spark, data_dir, as_of), tables_root or workspace(spark, "nightly"))


def escalation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on finished tickets and score every open ticket for escalation risk."""
    from supportlake.plans.escalation import score_open_tickets

    m = ModelSet(spark, data_dir)
    return score_open_tickets(m.tickets, m.companies, m.as_of)


def similar_resolved_tickets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every open ticket, the finished tickets with the most similar subject, whose solutions may fit again."""
    from supportlake.plans.similar import similar_finished_tickets

    return similar_finished_tickets(ModelSet(spark, data_dir).tickets, k)


def ticket_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension spanning every day of ticket activity (creation to due date)."""
    from supportlake.plans.calendar import calendar

    t = ModelSet(spark, data_dir).tickets
    bounds = t.agg(
        F.to_date(F.min("ticket_created_at")).alias("s"),
        F.to_date(F.greatest(F.max("ticket_due_by"), F.max("last_update"))).alias("e"),
    )
    spine = bounds.select(F.explode(F.sequence("s", "e")).alias("calendar_date"))
    return calendar(spine)


# ---- backfills, feeds and comparisons --------------------------------------------------


def backfill_all_loads(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Apply every extract load that is not applied yet to the ten stored tables; returns the ledger of changes."""
    from supportlake.plans.backfill import backfill

    m = ModelSet(spark, data_dir)
    return backfill(spark, {t: m.raw(t) for t in RAW_TABLES}, tables_root or workspace(spark, "backfill"))


def crm_extract_selection(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Select the four CRM extracts from the newest records and store each as a table."""
    m = ModelSet(spark, data_dir)
    extracts = crm_objects.select_extracts(*[m.raw(t) for t in CRM_TABLES])
    root = tables_root or workspace(spark, "crm_extracts")
    return crm_objects.selected_records({name: _rebuild(spark, name, df, root) for name, df in extracts.items()})


def configured_sql_feeds(spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = DEFAULT_FEEDS) -> DataFrame:
    """The payloads of every feed that is configured as SQL text over the sync table and the ticket view."""
    m = ModelSet(spark, data_dir)
    published = {"company_sync": m.company_sync, "ticket_details": m.ticket_details}
    root = workspace(spark, "feeds")
    return feed_payloads(spark, feeds, {name: _rebuild(spark, name, df, root) for name, df in published.items()})


def account_match_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Accounts with a nearly equal name or a shared domain, for companies that no account matches by name."""
    m = ModelSet(spark, data_dir)
    return matching.account_suggestions(m.companies, m.accounts, max_distance)


def company_sync_changes(
    spark: SparkSession, data_dir: str, previous_run: str = "2024-06-30T00:00:00Z", tables_root: str | None = None
) -> DataFrame:
    """Companies whose update document changed since the previous run; stores the new feed for the next one.

    The feed that the previous run stored is what counts. Without one, it is rebuilt from the loads before ``previous_run``.
    """
    store = _table(spark, "fd_company_webhook", tables_root)
    old, m = store.current(), ModelSet(spark, data_dir)
    if old is None:
        earlier = parse_load_stamp("inserted_time") < as_of_instant(previous_run)
        old = ModelSet(spark, data_dir, raw_tables={t: m.raw(t).where(earlier) for t in RAW_TABLES}).company_sync
    return sync_changes.feed_changes(old, store.write(m.company_sync, batch_id_now()))


def sync_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field in which a helpdesk company differs from the CRM facts sent to it."""
    m = ModelSet(spark, data_dir)
    return sync_changes.sync_drift(m.company_sync, m.companies)


def arr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring revenue won, expanded, reduced and lost between consecutive CRM snapshots."""
    m = ModelSet(spark, data_dir)
    return revenue.arr_movements(m.raw("sf_managed_customers_raw"), m.raw("sf_unmanaged_customers_raw"))


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from past CRM snapshots and score every current customer for churn risk."""
    from supportlake.plans.churn import score_customers

    m = ModelSet(spark, data_dir)
    return score_customers(m.raw("sf_managed_customers_raw"), m.raw("sf_unmanaged_customers_raw"), m.raw("fd_tickets_raw"), m.companies)


def withdraw_ticket_load(spark: SparkSession, data_dir: str, bad_load: str = "20240430140200") -> DataFrame:
    """Store current tickets and their history from all loads, then take one faulty load back out of both."""
    raw, root = ModelSet(spark, data_dir).raw("fd_tickets_raw"), workspace(spark, "withdraw")
    replay_ticket_upserts(spark, data_dir, root)
    ticket_history_days(spark, data_dir, root)
    history = _table(spark, "fd_tickets_history_days", root, ["last_update_day"])
    return loads.withdraw_load(raw, bad_load, _table(spark, "fd_tickets_replay", root), history)
