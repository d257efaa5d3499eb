"""Helpdesk current-state tables: agents, groups, contacts, ticket fields, companies, tickets.

Every function here is a pure transform from a raw extract DataFrame to its
typed table. Storing is done by :mod:`supportlake.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import (
    clean_whitespace,
    compact_json,
    has_key,
    is_json_object,
    json_array_or_null,
    json_members,
    member,
    normalize_id,
    null_sentinels,
    parse_day,
    parse_instant,
    to_flag,
)
from supportlake.plans.current import latest_helpdesk_rows, select_as, text

DEFAULT_TICKET_URL = "https://support.example/a/tickets/"

# Ticket custom-field keys and the typed column each one fills.
TICKET_CUSTOM_FIELDS = (
    ("ticket_account_type", "cf_account_type"),
    ("ticket_app_id", "cf_app_id"),
    ("ticket_assigned_team", "cf_assigned_team"),
    ("ticket_platform", "cf_platform"),
    ("ticket_planning_period", "cf_planning_week515231"),
    ("ticket_assigned_csm_se", "cf_main_cs_contact"),
    ("ticket_clickup_task_url", "cf_clickup_task_url"),
    ("ticket_clickup_task_id", "cf_clickup_task_id"),
    ("ticket_clickup_custom_task_id", "cf_clickup_custom_task_id"),
    ("ticket_clickup_status", "cf_clickup_task_status"),
)

# Lifecycle times in the ticket's stats object and the typed column each fills.
TICKET_STATS = (
    ("ticket_status_updated_at", "status_updated_at"),
    ("ticket_reopened_at", "reopened_at"),
    ("ticket_resolved_at", "resolved_at"),
    ("ticket_closed_at", "closed_at"),
    ("ticket_pending_since", "pending_since"),
)
STATS_KEYS = ("first_responded_at",) + tuple(k for _, k in TICKET_STATS)

# Company custom-field keys (text and date members).
COMPANY_TEXT_FIELDS = (
    ("company_account_type", "account_type2"),
    ("company_assigned_csm_se", "assigned_csmse2"),
    ("company_band", "band2"),
    ("company_account_stage", "account_stage"),
    ("company_account_stage_detail", "account_stage_detail"),
)

TICKET_CORE_COLUMNS = (
    "ticket_id", "ticket_group_id", "ticket_agent_id", "ticket_company_id", "ticket_contact_id",
    "ticket_priority", "ticket_status", "ticket_subject", "ticket_type", "ticket_due_by",
    "ticket_is_escalated", "ticket_associated_count", "ticket_tags", "ticket_created_at",
    "ticket_url", "record_inserted_time", "last_update",
)

# Column order of the stored ticket table.
TICKET_COLUMNS = (
    "ticket_id", "ticket_group_id", "ticket_agent_id", "ticket_company_id", "ticket_priority",
    "ticket_status", "ticket_subject", "ticket_type", "ticket_due_by", "ticket_is_escalated",
    "ticket_contact_id", "ticket_account_type", "ticket_app_id", "ticket_assigned_team",
    "ticket_created_at", "ticket_updated_at", "ticket_associated_count", "ticket_tags",
    "ticket_status_updated_at", "ticket_reopened_at", "ticket_resolved_at", "ticket_closed_at",
    "ticket_pending_since", "ticket_platform", "ticket_planning_period", "ticket_clickup_task_url",
    "ticket_url", "ticket_assigned_csm_se", "ticket_clickup_task_id", "ticket_clickup_custom_task_id",
    "ticket_clickup_status", "record_inserted_time", "last_update",
)


def _lineage():
    return [
        ("record_inserted_time", F.col("_loaded")),
        ("last_update", F.col("_updated")),
    ]


def agents(raw: DataFrame) -> DataFrame:
    """One row per agent: id, type, and e-mail and name from the nested contact."""
    rows = latest_helpdesk_rows(raw).withColumn("_c", json_members(text("contact"), ["email", "name"]))
    return select_as(rows, [
        ("agent_id", F.col("_id")),
        ("agent_type", text("type")),
        ("agent_email", member(F.col("_c"), "email")),
        ("agent_name", member(F.col("_c"), "name")),
        *_lineage(),
    ])


def groups(raw: DataFrame) -> DataFrame:
    """One row per group: id and name."""
    rows = latest_helpdesk_rows(raw)
    return select_as(rows, [("group_id", F.col("_id")), ("group_name", text("name")), *_lineage()])


def contacts(raw: DataFrame) -> DataFrame:
    """One row per helpdesk contact: name, e-mail and company id (orphans kept)."""
    rows = latest_helpdesk_rows(raw)
    return select_as(rows, [
        ("contact_id", F.col("_id")),
        ("contact_name", text("name")),
        ("contact_email", text("email")),
        ("contact_company_id", normalize_id("company_id")),
        *_lineage(),
    ])


def ticket_fields(raw: DataFrame) -> DataFrame:
    """One row per ticket field definition with its choices as compact JSON text."""
    rows = latest_helpdesk_rows(raw)
    return select_as(rows, [
        ("ticket_field_id", F.col("_id")),
        ("ticket_field_name", text("name")),
        ("ticket_field_label", text("label")),
        ("ticket_field_description", text("description")),
        ("ticket_field_choices", compact_json("choices")),
        *_lineage(),
    ])


def _amount(cf, key: str, data_type: str):
    """Custom-field amount: absent key NULL, JSON null or sentinel 0, else the value if it fits."""
    value = null_sentinels(F.get_json_object(cf, f"$.{key}"))
    return F.when(has_key(cf, key), F.coalesce(value, F.lit("0")).try_cast(data_type))


def newest_load(raw: DataFrame) -> DataFrame:
    """Rows of the newest load only: ``inserted_time`` equal to the table's greatest."""
    newest = raw.select(F.max("inserted_time")).scalar()
    return raw.where(F.col("inserted_time") == newest)


def companies(raw: DataFrame) -> DataFrame:
    """Companies as of the newest snapshot; companies absent from it are gone."""
    rows = latest_helpdesk_rows(newest_load(raw))
    cf = text("custom_fields")
    members = json_members(cf, [k for _, k in COMPANY_TEXT_FIELDS] + ["customer_won_date"])
    rows = rows.withColumn("_m", members)
    return select_as(rows, [
        ("company_id", F.col("_id")),
        ("company_name", text("name")),
        ("company_account_type", member(F.col("_m"), "account_type2")),
        ("company_arr", _amount(cf, "arr", "decimal(10,2)")),
        ("company_assigned_csm_se", member(F.col("_m"), "assigned_csmse2")),
        ("company_renewal_date", parse_day(text("renewal_date"))),
        ("company_domains", json_array_or_null("domains")),
        ("company_risk_rating", _amount(cf, "risk_rating", "decimal(10,2)")),
        ("company_band", member(F.col("_m"), "band2")),
        ("company_won_date", parse_day(member(F.col("_m"), "customer_won_date"))),
        ("company_account_stage", member(F.col("_m"), "account_stage")),
        ("company_account_stage_detail", member(F.col("_m"), "account_stage_detail")),
        *_lineage(),
    ])


def current_ticket_rows(raw: DataFrame) -> DataFrame:
    """The chosen raw row of every ticket with its JSON objects parsed once."""
    rows = latest_helpdesk_rows(raw)
    cf = text("custom_fields")
    stats = text("stats")
    return rows.withColumn("_cf", json_members(cf, [k for _, k in TICKET_CUSTOM_FIELDS])).withColumn(
        "_st", F.when(is_json_object(stats), json_members(stats, list(STATS_KEYS)))
    )


def tickets(raw: DataFrame, url_base: str = DEFAULT_TICKET_URL) -> DataFrame:
    """The full typed ticket table: core columns, custom fields, lifecycle times, tags, link."""
    rows = current_ticket_rows(raw)
    exprs = {
        "ticket_id": F.col("_id"),
        "ticket_group_id": normalize_id("group_id"),
        "ticket_agent_id": normalize_id("responder_id"),
        "ticket_company_id": normalize_id("company_id"),
        "ticket_contact_id": normalize_id("requester_id"),
        "ticket_priority": text("priority"),
        "ticket_status": text("status"),
        "ticket_subject": text("subject"),
        "ticket_type": text("type"),
        "ticket_due_by": parse_instant(text("due_by")),
        "ticket_is_escalated": to_flag("is_escalated"),
        "ticket_associated_count": F.coalesce(normalize_id("associated_tickets_count"), F.lit("0")).try_cast("int"),
        "ticket_tags": json_array_or_null("tags"),
        "ticket_created_at": parse_instant(text("created_at")),
        "ticket_updated_at": F.col("_updated"),
        "ticket_url": F.concat(F.lit(url_base), F.col("_id")),
        "record_inserted_time": F.col("_loaded"),
        "last_update": F.col("_updated"),
    }
    for name, key in TICKET_CUSTOM_FIELDS:
        exprs[name] = clean_whitespace(member(F.col("_cf"), key))
    for name, key in TICKET_STATS:
        exprs[name] = parse_instant(member(F.col("_st"), key))
    return rows.select(*[exprs[c].alias(c) for c in TICKET_COLUMNS])


def ticket_core(tickets_df: DataFrame) -> DataFrame:
    """Core columns of the ticket table: ids, codes, text, flags, tags, times and link."""
    return tickets_df.select(*TICKET_CORE_COLUMNS)


def ticket_custom_fields(tickets_df: DataFrame) -> DataFrame:
    """The ten cleaned custom fields of each ticket."""
    return tickets_df.select("ticket_id", *[n for n, _ in TICKET_CUSTOM_FIELDS])


def ticket_lifecycle_times(tickets_df: DataFrame) -> DataFrame:
    """Lifecycle timestamps of each ticket from its stats object."""
    return tickets_df.select("ticket_id", *[n for n, _ in TICKET_STATS])


def first_responses(raw: DataFrame) -> DataFrame:
    """``ticket_id``, group, creation and first agent response time of each ticket's chosen row."""
    rows = current_ticket_rows(raw)
    return rows.select(
        F.col("_id").alias("ticket_id"),
        normalize_id("group_id").alias("ticket_group_id"),
        parse_instant(text("created_at")).alias("ticket_created_at"),
        parse_instant(member(F.col("_st"), "first_responded_at")).alias("first_responded_at"),
    )
