"""Reference SQL (DuckDB) for the helpdesk current-state tables."""

from __future__ import annotations

from supportlake.plans.sql_fragments import (
    amount,
    clean,
    day,
    has_key,
    instant,
    latest_helpdesk,
    member,
    nid,
    spaces,
    string_array,
)

AGENTS_CURRENT_SQL = f"""
WITH r AS ({latest_helpdesk('fd_agents_raw')})
SELECT _id AS agent_id, {clean('type')} AS agent_type,
       {member(clean('contact'), 'email')} AS agent_email, {member(clean('contact'), 'name')} AS agent_name,
       _loaded AS record_inserted_time, _updated AS last_update
FROM r
"""

GROUPS_CURRENT_SQL = f"""
WITH r AS ({latest_helpdesk('fd_groups_raw')})
SELECT _id AS group_id, {clean('name')} AS group_name, _loaded AS record_inserted_time, _updated AS last_update
FROM r
"""

HELPDESK_CONTACTS_CURRENT_SQL = f"""
WITH r AS ({latest_helpdesk('fd_contacts_raw')})
SELECT _id AS contact_id, {clean('name')} AS contact_name, {clean('email')} AS contact_email,
       {nid('company_id')} AS contact_company_id, _loaded AS record_inserted_time, _updated AS last_update
FROM r
"""

TICKET_FIELDS_CURRENT_SQL = f"""
WITH r AS ({latest_helpdesk('fd_ticket_fields_raw')})
SELECT _id AS ticket_field_id, {clean('name')} AS ticket_field_name, {clean('label')} AS ticket_field_label,
       {clean('description')} AS ticket_field_description,
       CASE WHEN json_valid({clean('choices')}) AND trim({clean('choices')}) <> '[]'
            THEN CAST(json({clean('choices')}) AS VARCHAR) END AS ticket_field_choices,
       _loaded AS record_inserted_time, _updated AS last_update
FROM r
"""

_CF = clean("custom_fields")
COMPANIES_CURRENT_SQL = f"""
WITH r AS ({latest_helpdesk('fd_companies_raw', "inserted_time = (SELECT max(inserted_time) FROM fd_companies_raw)")})
SELECT _id AS company_id, {clean('name')} AS company_name,
       {member(_CF, 'account_type2')} AS company_account_type,
       CASE WHEN {has_key(_CF, 'arr')} THEN {amount(f"({_CF} ->> '$.arr')", 'DECIMAL(10,2)')} END AS company_arr,
       {member(_CF, 'assigned_csmse2')} AS company_assigned_csm_se,
       {day(clean('renewal_date'))} AS company_renewal_date,
       {string_array('domains')} AS company_domains,
       CASE WHEN {has_key(_CF, 'risk_rating')} THEN {amount(f"({_CF} ->> '$.risk_rating')", 'DECIMAL(10,2)')} END AS company_risk_rating,
       {member(_CF, 'band2')} AS company_band,
       {day(member(_CF, 'customer_won_date'))} AS company_won_date,
       {member(_CF, 'account_stage')} AS company_account_stage,
       {member(_CF, 'account_stage_detail')} AS company_account_stage_detail,
       _loaded AS record_inserted_time, _updated AS last_update
FROM r
"""

_TCF = clean("custom_fields")
_ST = clean("stats")
TICKETS_CTE = f"""
tickets AS (
  SELECT
    _id AS ticket_id,
    {nid('group_id')} AS ticket_group_id,
    {nid('responder_id')} AS ticket_agent_id,
    {nid('company_id')} AS ticket_company_id,
    {nid('requester_id')} AS ticket_contact_id,
    {clean('priority')} AS ticket_priority,
    {clean('status')} AS ticket_status,
    {clean('subject')} AS ticket_subject,
    {clean('type')} AS ticket_type,
    {instant(clean('due_by'))} AS ticket_due_by,
    coalesce(is_escalated IN ('1', 'true'), FALSE) AS ticket_is_escalated,
    try_cast(coalesce({nid('associated_tickets_count')}, '0') AS INTEGER) AS ticket_associated_count,
    {string_array('tags')} AS ticket_tags,
    {instant(clean('created_at'))} AS ticket_created_at,
    'https://support.example/a/tickets/' || _id AS ticket_url,
    _loaded AS record_inserted_time,
    _updated AS last_update,
    {spaces(member(_TCF, 'cf_account_type'))} AS ticket_account_type,
    {spaces(member(_TCF, 'cf_app_id'))} AS ticket_app_id,
    {spaces(member(_TCF, 'cf_assigned_team'))} AS ticket_assigned_team,
    {spaces(member(_TCF, 'cf_platform'))} AS ticket_platform,
    {spaces(member(_TCF, 'cf_planning_week515231'))} AS ticket_planning_period,
    {spaces(member(_TCF, 'cf_main_cs_contact'))} AS ticket_assigned_csm_se,
    {spaces(member(_TCF, 'cf_clickup_task_url'))} AS ticket_clickup_task_url,
    {spaces(member(_TCF, 'cf_clickup_task_id'))} AS ticket_clickup_task_id,
    {spaces(member(_TCF, 'cf_clickup_custom_task_id'))} AS ticket_clickup_custom_task_id,
    {spaces(member(_TCF, 'cf_clickup_task_status'))} AS ticket_clickup_status,
    {instant(member(_ST, 'status_updated_at'))} AS ticket_status_updated_at,
    {instant(member(_ST, 'reopened_at'))} AS ticket_reopened_at,
    {instant(member(_ST, 'resolved_at'))} AS ticket_resolved_at,
    {instant(member(_ST, 'closed_at'))} AS ticket_closed_at,
    {instant(member(_ST, 'pending_since'))} AS ticket_pending_since,
    {instant(member(_ST, 'first_responded_at'))} AS first_responded_at
  FROM ({latest_helpdesk('fd_tickets_raw')})
)"""

TICKET_CORE_CURRENT_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_id, ticket_group_id, ticket_agent_id, ticket_company_id, ticket_contact_id, ticket_priority,
       ticket_status, ticket_subject, ticket_type, ticket_due_by, ticket_is_escalated, ticket_associated_count,
       ticket_tags, ticket_created_at, ticket_url, record_inserted_time, last_update
FROM tickets
"""

TICKET_CUSTOM_FIELDS_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_id, ticket_account_type, ticket_app_id, ticket_assigned_team, ticket_platform,
       ticket_planning_period, ticket_assigned_csm_se, ticket_clickup_task_url, ticket_clickup_task_id,
       ticket_clickup_custom_task_id, ticket_clickup_status
FROM tickets
"""

TICKET_LIFECYCLE_TIMES_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_id, ticket_status_updated_at, ticket_reopened_at, ticket_resolved_at, ticket_closed_at,
       ticket_pending_since
FROM tickets
"""

REFERENCE_SQL = {
    "agents_current": AGENTS_CURRENT_SQL,
    "groups_current": GROUPS_CURRENT_SQL,
    "helpdesk_contacts_current": HELPDESK_CONTACTS_CURRENT_SQL,
    "ticket_fields_current": TICKET_FIELDS_CURRENT_SQL,
    "companies_current": COMPANIES_CURRENT_SQL,
    "ticket_core_current": TICKET_CORE_CURRENT_SQL,
    "ticket_custom_fields": TICKET_CUSTOM_FIELDS_SQL,
    "ticket_lifecycle_times": TICKET_LIFECYCLE_TIMES_SQL,
}
