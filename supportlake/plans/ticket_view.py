"""The ticket reporting view and the day-grain ticket history.

The view joins each current ticket to its company, agent and group, decodes
status and priority codes with the lookups defined in the ticket-field
table, fills report defaults and cuts times to days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import (
    as_of_instant,
    blank_to_default,
    choices_map,
    first_element_or_self,
    relabel_priority,
)

DEFAULT_AS_OF = "2024-07-01T00:00:00Z"
DETAILS_VIEW = "fd_tickets_details"

DETAIL_COLUMNS = (
    "ticket_id", "subject", "ticket_url", "clickup_task_url", "company_name", "company_arr",
    "company_band", "company_risk_rating", "company_renewal_date", "account_type", "assigned_csm_se",
    "assigned_team", "status", "priority", "type", "platform", "planning_period", "ticket_is_escalated",
    "agent_name", "group_name", "resolution_sla_due_date", "created_date", "resolved_date",
    "closed_date", "pending_since", "clickup_task_id", "clickup_custom_task_id", "clickup_status",
    "inserted_time",
)


def _code(c):
    """Codes compare as numbers, so ``'2'`` and ``'2.0'`` are the same code."""
    return c.try_cast("double")


def status_lookup(fields: DataFrame) -> DataFrame:
    """``(_status_code, status)`` from the choices of the field named ``status``.

    Each key is a code; the label is element 0 of its value (the value itself
    when it is not an array). The table is as large as the field definition.
    """
    entries = fields.where(F.col("ticket_field_name") == "status").select(
        F.explode(choices_map("ticket_field_choices")).alias("k", "v")
    )
    return (
        entries.select(_code(F.col("k")).alias("_status_code"), first_element_or_self(F.col("v")).alias("label"))
        .where(F.col("_status_code").isNotNull())
        .groupBy("_status_code")
        .agg(F.max("label").alias("status"))
    )


def priority_lookup(fields: DataFrame) -> DataFrame:
    """``(_priority_code, _priority_label)`` from the choices of the field named ``priority``."""
    entries = fields.where(F.col("ticket_field_name") == "priority").select(
        F.explode(choices_map("ticket_field_choices")).alias("k", "v")
    )
    return (
        entries.select(_code(F.col("v")).alias("_priority_code"), F.col("k").alias("label"))
        .where(F.col("_priority_code").isNotNull())
        .groupBy("_priority_code")
        .agg(F.max("label").alias("_priority_label"))
    )


def decode_status(tickets_df: DataFrame, fields: DataFrame) -> DataFrame:
    """Tickets whose status and priority codes are both defined, with decoded labels.

    Adds ``status`` (the label unchanged) and ``priority`` (report label or
    NULL). Tickets with an undefined code are dropped.
    """
    t = tickets_df.withColumn("_status_code", _code(F.col("ticket_status"))).withColumn(
        "_priority_code", _code(F.col("ticket_priority"))
    )
    t = t.join(status_lookup(fields), "_status_code", "inner")
    t = t.join(priority_lookup(fields), "_priority_code", "inner")
    return t.withColumn("priority", relabel_priority(F.col("_priority_label"))).drop(
        "_status_code", "_priority_code", "_priority_label"
    )


def ticket_status_decoding(tickets_df: DataFrame, fields: DataFrame) -> DataFrame:
    """``ticket_id``, decoded ``status`` and ``priority`` of every decodable ticket."""
    return decode_status(tickets_df, fields).select("ticket_id", "status", "priority")


def enrich(tickets_df: DataFrame, companies: DataFrame, agents: DataFrame, groups: DataFrame) -> DataFrame:
    """Left-join each ticket to its company, agent and group (no match gives NULL)."""
    c = companies.select(
        F.col("company_id").alias("ticket_company_id"),
        "company_name", "company_arr", "company_band", "company_risk_rating", "company_renewal_date",
    )
    a = agents.select(F.col("agent_id").alias("ticket_agent_id"), "agent_name")
    g = groups.select(F.col("group_id").alias("ticket_group_id"), "group_name")
    return (
        tickets_df.join(c, "ticket_company_id", "left")
        .join(a, "ticket_agent_id", "left")
        .join(g, "ticket_group_id", "left")
    )


def detail_rows(
    tickets_df: DataFrame,
    companies: DataFrame,
    agents: DataFrame,
    groups: DataFrame,
    fields: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The view's columns plus ``last_update``, shared by the view and the history."""
    t = enrich(decode_status(tickets_df, fields), companies, agents, groups)
    na = blank_to_default
    return t.select(
        F.col("ticket_id"),
        F.col("ticket_subject").alias("subject"),
        F.col("ticket_url"),
        F.col("ticket_clickup_task_url").alias("clickup_task_url"),
        na("company_name").alias("company_name"),
        F.col("company_arr"),
        na("company_band").alias("company_band"),
        F.col("company_risk_rating"),
        F.col("company_renewal_date"),
        na("ticket_account_type").alias("account_type"),
        na("ticket_assigned_csm_se").alias("assigned_csm_se"),
        na("ticket_assigned_team").alias("assigned_team"),
        F.col("status"),
        F.col("priority"),
        na("ticket_type").alias("type"),
        na("ticket_platform").alias("platform"),
        na("ticket_planning_period").alias("planning_period"),
        F.col("ticket_is_escalated"),
        na("agent_name").alias("agent_name"),
        na("group_name").alias("group_name"),
        F.to_date("ticket_due_by").alias("resolution_sla_due_date"),
        F.to_date("ticket_created_at").alias("created_date"),
        F.to_date("ticket_resolved_at").alias("resolved_date"),
        F.to_date("ticket_closed_at").alias("closed_date"),
        F.to_date("ticket_pending_since").alias("pending_since"),
        na("ticket_clickup_task_id").alias("clickup_task_id"),
        na("ticket_clickup_custom_task_id").alias("clickup_custom_task_id"),
        na("ticket_clickup_status").alias("clickup_status"),
        as_of_instant(as_of).alias("inserted_time"),
        F.col("last_update"),
    )


def ticket_details(
    tickets_df: DataFrame,
    companies: DataFrame,
    agents: DataFrame,
    groups: DataFrame,
    fields: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The ticket reporting view, one row per decodable current ticket."""
    return detail_rows(tickets_df, companies, agents, groups, fields, as_of).select(*DETAIL_COLUMNS)


def publish_view(df: DataFrame, name: str = DETAILS_VIEW) -> DataFrame:
    """Expose ``df`` to SQL users under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def history_key(ticket_id, day):
    """Lower-case hex MD5 of the ticket id followed by the day as ``yyyy-MM-dd``."""
    return F.md5(F.concat(ticket_id, F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit(""))))


def history_rows(details_with_update: DataFrame) -> DataFrame:
    """History rows for a run: the view plus the last-update day and its MD5 key."""
    d = details_with_update
    cols = [c for c in DETAIL_COLUMNS if c != "inserted_time"]
    idx = cols.index("pending_since") + 1
    ordered = cols[:idx] + ["last_update"] + cols[idx:] + ["inserted_time"]
    return d.select(
        history_key(F.col("ticket_id"), F.to_date("last_update")).alias("id"),
        *ordered,
        F.to_date("last_update").alias("last_update_day"),
    )
