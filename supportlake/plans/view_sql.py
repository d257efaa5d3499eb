"""Reference SQL (DuckDB) for the ticket view, domain ownership and the sync feed."""

from __future__ import annotations

from supportlake.plans.crm_sql import ACCOUNTS_CTE, CRM_CONTACTS_SQL
from supportlake.plans.helpdesk_sql import (
    AGENTS_CURRENT_SQL,
    COMPANIES_CURRENT_SQL,
    GROUPS_CURRENT_SQL,
    HELPDESK_CONTACTS_CURRENT_SQL,
    TICKET_FIELDS_CURRENT_SQL,
    TICKETS_CTE,
)
from supportlake.plans.sql_fragments import name_key

AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"


def _na(c: str) -> str:
    return f"coalesce(nullif({c}, ''), 'NA')"


DECODED_CTE = f"""
{TICKETS_CTE},
fields AS ({TICKET_FIELDS_CURRENT_SQL}),
status_entries AS (
    SELECT k, json_extract(ticket_field_choices, '$."' || k || '"') AS v
    FROM (SELECT ticket_field_choices, unnest(json_keys(ticket_field_choices)) AS k
          FROM fields WHERE ticket_field_name = 'status' AND json_type(ticket_field_choices) = 'OBJECT')
),
status_lookup AS (
    SELECT try_cast(k AS DOUBLE) AS code,
           max(CASE WHEN json_type(v) = 'ARRAY' THEN coalesce(v ->> '$[0]', CAST(v AS VARCHAR)) ELSE v ->> '$' END) AS status
    FROM status_entries WHERE try_cast(k AS DOUBLE) IS NOT NULL GROUP BY 1
),
priority_entries AS (
    SELECT k, json_extract(ticket_field_choices, '$."' || k || '"') AS v
    FROM (SELECT ticket_field_choices, unnest(json_keys(ticket_field_choices)) AS k
          FROM fields WHERE ticket_field_name = 'priority' AND json_type(ticket_field_choices) = 'OBJECT')
),
priority_lookup AS (
    SELECT try_cast(v ->> '$' AS DOUBLE) AS code, max(k) AS label
    FROM priority_entries WHERE try_cast(v ->> '$' AS DOUBLE) IS NOT NULL GROUP BY 1
),
decoded AS (
    SELECT t.*, s.status,
           CASE p.label WHEN 'Urgent' THEN 'P0-Urgent' WHEN 'High' THEN 'P1-High'
                        WHEN 'Medium' THEN 'P2-Medium' WHEN 'Low' THEN 'P3-Low' END AS priority
    FROM tickets t
    JOIN status_lookup s ON try_cast(t.ticket_status AS DOUBLE) = s.code
    JOIN priority_lookup p ON try_cast(t.ticket_priority AS DOUBLE) = p.code
)"""

TICKET_STATUS_DECODING_SQL = f"WITH {DECODED_CTE}\nSELECT ticket_id, status, priority FROM decoded"

DETAILS_CTE = f"""
{DECODED_CTE},
companies AS ({COMPANIES_CURRENT_SQL}),
agents AS ({AGENTS_CURRENT_SQL}),
groups_ AS ({GROUPS_CURRENT_SQL}),
details AS (
    SELECT d.ticket_id, d.ticket_subject AS subject, d.ticket_url, d.ticket_clickup_task_url AS clickup_task_url,
           {_na('c.company_name')} AS company_name, c.company_arr, {_na('c.company_band')} AS company_band,
           c.company_risk_rating, c.company_renewal_date,
           {_na('d.ticket_account_type')} AS account_type, {_na('d.ticket_assigned_csm_se')} AS assigned_csm_se,
           {_na('d.ticket_assigned_team')} AS assigned_team, d.status, d.priority, {_na('d.ticket_type')} AS type,
           {_na('d.ticket_platform')} AS platform, {_na('d.ticket_planning_period')} AS planning_period,
           d.ticket_is_escalated, {_na('a.agent_name')} AS agent_name, {_na('g.group_name')} AS group_name,
           CAST(d.ticket_due_by AS DATE) AS resolution_sla_due_date, CAST(d.ticket_created_at AS DATE) AS created_date,
           CAST(d.ticket_resolved_at AS DATE) AS resolved_date, CAST(d.ticket_closed_at AS DATE) AS closed_date,
           CAST(d.ticket_pending_since AS DATE) AS pending_since,
           {_na('d.ticket_clickup_task_id')} AS clickup_task_id,
           {_na('d.ticket_clickup_custom_task_id')} AS clickup_custom_task_id,
           {_na('d.ticket_clickup_status')} AS clickup_status, {AS_OF} AS inserted_time
    FROM decoded d
    LEFT JOIN companies c ON c.company_id = d.ticket_company_id
    LEFT JOIN agents a ON a.agent_id = d.ticket_agent_id
    LEFT JOIN groups_ g ON g.group_id = d.ticket_group_id
)"""

TICKET_DETAILS_SQL = f"WITH {DETAILS_CTE}\nSELECT * FROM details"

BLOCKED = "('gmail.com', 'outlook.com', 'yahoo.com', 'freshdesk.com', 'icloud.com')"

DOMAINS_CTE = f"""
companies AS ({COMPANIES_CURRENT_SQL}),
contacts AS ({HELPDESK_CONTACTS_CURRENT_SQL}),
crm_contacts AS ({CRM_CONTACTS_SQL}),
{ACCOUNTS_CTE},
candidates AS (
    SELECT company_id, unnest(company_domains) AS domain, 1 AS source FROM companies
    UNION ALL
    SELECT c.company_id, split_part(ct.contact_email, '@', -1), 2
    FROM contacts ct JOIN companies c ON c.company_id = ct.contact_company_id AND c.company_name IS NOT NULL
    UNION ALL
    SELECT c.company_id, a.domain, 3
    FROM companies c JOIN accounts a ON {name_key('c.company_name')} = {name_key('a.account_name')}
    UNION ALL
    SELECT c.company_id, split_part(cc.contact_email, '@', -1), 4
    FROM companies c JOIN crm_contacts cc ON {name_key('c.company_name')} = {name_key('cc.contact_account_name')}
),
filtered AS (
    SELECT x.company_id, lower(x.domain) AS domain, min(x.source) AS source, any_value(c.company_name) AS company_name
    FROM candidates x JOIN companies c USING (company_id)
    WHERE lower(x.domain) IS NOT NULL AND lower(x.domain) NOT IN ('null', 'nan') AND lower(x.domain) NOT IN {BLOCKED}
      AND NOT coalesce(contains(lower(c.company_name), 'freshdesk'), FALSE)
    GROUP BY 1, 2
),
owners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY domain
            ORDER BY CASE WHEN coalesce(contains(lower(company_name), split_part(domain, '.', 1)), FALSE) THEN 0 ELSE 1 END,
                     source, company_id) AS _rn
        FROM filtered) WHERE _rn = 1
),
company_domains AS (
    SELECT o.company_id, c.company_name, list_sort(list(DISTINCT o.domain)) AS domains
    FROM owners o JOIN companies c USING (company_id)
    GROUP BY o.company_id, c.company_name
)"""

COMPANY_DOMAINS_SQL = f"WITH {DOMAINS_CTE}\nSELECT * FROM company_domains"

SYNC_CTE = f"""
{DOMAINS_CTE},
company_sync AS (
    SELECT c.company_id, c.company_name,
           coalesce(a.assigned_csm_se, 'N/A') AS assigned_csm_se, coalesce(a.account_type, 'N/A') AS account_type,
           CAST(round(a.arr) AS BIGINT) AS arr, coalesce(a.band, 'N/A') AS band,
           CAST(round(a.risk_rating) AS BIGINT) AS risk_rating,
           CASE WHEN a.renewal_date < DATE '2000-01-01' THEN DATE '2000-01-01' ELSE a.renewal_date END AS renewal_date,
           a.account_stage, a.account_stage_detail, a.customer_won_date, d.domains,
           to_json(struct_pack(
               note := '', domains := d.domains, renewal_date := strftime(a.renewal_date, '%Y-%m-%d'),
               custom_fields := struct_pack(
                   account_type2 := a.account_type, arr := CAST(round(a.arr) AS BIGINT),
                   assigned_csmse2 := a.assigned_csm_se, risk_rating := CAST(round(a.risk_rating) AS BIGINT),
                   band2 := a.band, customer_won_date := strftime(a.customer_won_date, '%Y-%m-%d'),
                   account_stage := a.account_stage, account_stage_detail := a.account_stage_detail)))::VARCHAR
               AS fields_to_update
    FROM companies c
    JOIN accounts a ON {name_key('c.company_name')} = {name_key('a.account_name')}
    LEFT JOIN company_domains d ON d.company_id = c.company_id
)"""

COMPANY_SYNC_SQL = f"WITH {SYNC_CTE}\nSELECT * FROM company_sync"

ACTIVE_COMPANY_SYNC_SQL = f"""
WITH {DETAILS_CTE}, {SYNC_CTE.replace('companies AS (', 'companies_s AS (', 1).replace('FROM companies', 'FROM companies_s').replace('JOIN companies ', 'JOIN companies_s ')}
SELECT * FROM company_sync s
WHERE {name_key('s.company_name')} IN (
    SELECT {name_key('company_name')} FROM details
    WHERE coalesce(lower(status) NOT IN ('closed', 'resolved'), FALSE)
       OR coalesce(coalesce(resolved_date, closed_date) >= DATE '2024-06-29', FALSE))
"""

REFERENCE_SQL = {
    "ticket_status_decoding": TICKET_STATUS_DECODING_SQL,
    "ticket_details": TICKET_DETAILS_SQL,
    "company_domains": COMPANY_DOMAINS_SQL,
    "company_sync": COMPANY_SYNC_SQL,
    "active_company_sync": ACTIVE_COMPANY_SYNC_SQL,
}
