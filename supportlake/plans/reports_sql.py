"""Reference SQL (DuckDB) for reports, data-quality checks and load replay."""

from __future__ import annotations

from supportlake.plans.crm_sql import ACCOUNTS_CTE
from supportlake.plans.helpdesk_sql import (
    AGENTS_CURRENT_SQL,
    COMPANIES_CURRENT_SQL,
    GROUPS_CURRENT_SQL,
    HELPDESK_CONTACTS_CURRENT_SQL,
    TICKETS_CTE,
)
from supportlake.plans.sql_fragments import ISO_INSTANT_RE, clean, instant, is_object, name_key, nid, rest_desc, stamp
from supportlake.plans.view_sql import DETAILS_CTE, DOMAINS_CTE, SYNC_CTE, DECODED_CTE
from supportlake.sources.raw import RAW_COLUMNS, RAW_TABLES

AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"
AS_OF_DATE = "DATE '2024-07-01'"
TICKET_COLS = ", ".join(RAW_COLUMNS["fd_tickets_raw"] + ("file", "inserted_time"))

ORPHAN_TICKET_REFERENCES_SQL = f"""
WITH {TICKETS_CTE},
companies AS ({COMPANIES_CURRENT_SQL}), agents AS ({AGENTS_CURRENT_SQL}), groups_ AS ({GROUPS_CURRENT_SQL}),
contacts AS ({HELPDESK_CONTACTS_CURRENT_SQL})
SELECT 'company' AS kind, count(*) AS orphan_tickets, count(DISTINCT ticket_company_id) AS missing_ids FROM tickets
WHERE ticket_company_id IS NOT NULL AND ticket_company_id NOT IN (SELECT company_id FROM companies)
UNION ALL
SELECT 'agent', count(*), count(DISTINCT ticket_agent_id) FROM tickets
WHERE ticket_agent_id IS NOT NULL AND ticket_agent_id NOT IN (SELECT agent_id FROM agents)
UNION ALL
SELECT 'group', count(*), count(DISTINCT ticket_group_id) FROM tickets
WHERE ticket_group_id IS NOT NULL AND ticket_group_id NOT IN (SELECT group_id FROM groups_)
UNION ALL
SELECT 'contact', count(*), count(DISTINCT ticket_contact_id) FROM tickets
WHERE ticket_contact_id IS NOT NULL AND ticket_contact_id NOT IN (SELECT contact_id FROM contacts)
"""

SIMILAR_RESOLVED_TICKETS_SQL = rf"""
WITH {TICKETS_CTE},
t AS (SELECT ticket_id, last_update, coalesce(ticket_status IN ('4', '5'), false) AS finished,
             list_distinct(regexp_extract_all(lower(ticket_subject), '[\p{{L}}\p{{Nd}}]+')) AS words FROM tickets),
pairs AS (SELECT o.ticket_id, f.ticket_id AS similar_ticket_id, f.last_update, len(list_intersect(o.words, f.words)) AS shared,
                 shared / (len(o.words) + len(f.words) - shared) AS similarity
          FROM t o JOIN t f ON NOT o.finished AND f.finished AND list_has_any(o.words, f.words)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY similarity DESC, last_update DESC, similar_ticket_id) AS rank FROM pairs)
SELECT ticket_id, rank, similar_ticket_id, similarity FROM ranked WHERE rank <= 5
"""

UNMATCHED_COMPANIES_SQL = f"""
WITH companies AS ({COMPANIES_CURRENT_SQL}), {ACCOUNTS_CTE}
SELECT 'company' AS side, company_id AS record_id, company_name AS name FROM companies c
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE {name_key('a.account_name')} = {name_key('c.company_name')})
UNION ALL
SELECT 'account', account_id, account_name FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE {name_key('a.account_name')} = {name_key('c.company_name')})
"""

DOMAIN_CONFLICTS_SQL = f"""
WITH companies AS ({COMPANIES_CURRENT_SQL}),
p AS (SELECT DISTINCT company_id, lower(d) AS domain FROM (SELECT company_id, unnest(company_domains) AS d FROM companies)
      WHERE d IS NOT NULL AND lower(d) NOT IN ('null', 'nan'))
SELECT domain, count(*) AS companies, list_sort(list(company_id)) AS company_ids FROM p GROUP BY domain HAVING count(*) >= 2
"""

CONTACT_DOMAIN_MISMATCH_SQL = f"""
WITH {DOMAINS_CTE}
SELECT ct.contact_id, ct.contact_company_id, lower(split_part(ct.contact_email, '@', -1)) AS email_domain
FROM contacts ct JOIN company_domains d ON d.company_id = ct.contact_company_id
WHERE ct.contact_email IS NOT NULL AND contains(ct.contact_email, '@')
  AND NOT list_contains(d.domains, lower(split_part(ct.contact_email, '@', -1)))
"""

RENEWALS_WITH_OPEN_TICKETS_SQL = f"""
WITH {DETAILS_CTE}, {ACCOUNTS_CTE.replace('managed AS (', 'managed AS (', 1)}
SELECT a.account_id, a.account_name, a.renewal_date, a.arr, a.risk_rating,
       (SELECT count(*) FROM details d WHERE {name_key('d.company_name')} = {name_key('a.account_name')}
          AND coalesce(lower(d.status) NOT IN ('closed', 'resolved'), FALSE)) AS open_tickets
FROM accounts a
WHERE a.account_type IN ('Managed Customer', 'Unmanaged Customer')
  AND a.renewal_date BETWEEN {AS_OF_DATE} AND {AS_OF_DATE} + INTERVAL 90 DAY
"""

CUSTOMER_HEALTH_SQL = f"""
WITH {SYNC_CTE}, {TICKETS_CTE}
SELECT s.company_id, s.arr, s.risk_rating,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id AND t.ticket_status NOT IN ('4', '5')) AS open_tickets,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id AND t.ticket_status NOT IN ('4', '5') AND t.ticket_is_escalated) AS escalated_open,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id
     AND t.ticket_created_at >= {AS_OF} - INTERVAL 90 DAY AND t.ticket_created_at < {AS_OF}) AS tickets_90d
FROM company_sync s
"""

SLA_BREACHES_BY_COMPANY_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_company_id AS company_id, count(*) AS tickets,
       count(*) FILTER (WHERE coalesce(ticket_resolved_at, {AS_OF}) > ticket_due_by) AS breached,
       count(*) FILTER (WHERE coalesce(ticket_resolved_at, {AS_OF}) > ticket_due_by) / count(*) AS breach_rate
FROM tickets WHERE ticket_due_by IS NOT NULL GROUP BY 1
"""

COMPANY_TICKET_VOLUME_MONTHLY_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_company_id AS company_id, CAST(date_trunc('month', ticket_created_at) AS DATE) AS month,
       count(*) AS created, count(*) FILTER (WHERE ticket_is_escalated) AS escalated,
       count(*) FILTER (WHERE ticket_priority IN ('3', '4')) AS high_priority
FROM tickets WHERE ticket_created_at IS NOT NULL GROUP BY 1, 2
"""

AGENT_OPEN_WORKLOAD_SQL = f"""
WITH {TICKETS_CTE}, agents AS ({AGENTS_CURRENT_SQL})
SELECT t.ticket_agent_id AS agent_id, any_value(a.agent_name) AS agent_name, count(*) AS open_tickets,
       count(*) FILTER (WHERE t.ticket_priority = '4') AS urgent_open, min(t.ticket_created_at) AS oldest_open_created_at
FROM tickets t LEFT JOIN agents a ON a.agent_id = t.ticket_agent_id
WHERE t.ticket_status NOT IN ('4', '5') GROUP BY 1
"""

FIRST_RESPONSE_HOURS_BY_GROUP_SQL = f"""
WITH {TICKETS_CTE}, groups_ AS ({GROUPS_CURRENT_SQL})
SELECT t.ticket_group_id AS group_id, any_value(g.group_name) AS group_name, count(*) AS responded,
       avg(epoch(t.first_responded_at) - epoch(t.ticket_created_at)) / 3600.0 AS mean_hours
FROM tickets t LEFT JOIN groups_ g ON g.group_id = t.ticket_group_id
WHERE t.ticket_created_at IS NOT NULL AND t.first_responded_at IS NOT NULL AND t.first_responded_at >= t.ticket_created_at
GROUP BY 1
"""

TAG_COUNTS_MONTHLY_SQL = f"""
WITH {TICKETS_CTE}
SELECT tag, month, count(*) AS tickets FROM (
    SELECT DISTINCT ticket_id, unnest(ticket_tags) AS tag, CAST(date_trunc('month', ticket_created_at) AS DATE) AS month
    FROM tickets WHERE ticket_created_at IS NOT NULL)
WHERE tag IS NOT NULL GROUP BY 1, 2
"""

TOP_COMPANIES_BY_OPEN_TICKETS_SQL = f"""
WITH {TICKETS_CTE}, companies AS ({COMPANIES_CURRENT_SQL}),
c AS (SELECT ticket_company_id AS company_id, count(*) AS open_tickets FROM tickets
      WHERE ticket_status NOT IN ('4', '5') AND ticket_company_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY open_tickets DESC, company_id) AS INTEGER) AS rank, c.company_id,
       co.company_name, open_tickets
FROM c LEFT JOIN companies co USING (company_id)
QUALIFY rank <= 20
"""

ESCALATION_RATE_BY_PLATFORM_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_platform AS platform, count(*) AS tickets, count(*) FILTER (WHERE ticket_is_escalated) AS escalated,
       count(*) FILTER (WHERE ticket_is_escalated) / count(*) AS escalation_rate
FROM tickets GROUP BY 1
"""

RESOLUTION_TIME_PERCENTILES_SQL = f"""
WITH {DECODED_CTE},
h AS (SELECT priority, (epoch(ticket_resolved_at) - epoch(ticket_created_at)) / 3600.0 AS hours FROM decoded
      WHERE ticket_resolved_at IS NOT NULL AND ticket_created_at IS NOT NULL AND ticket_resolved_at >= ticket_created_at),
r AS (SELECT priority, hours, row_number() OVER (PARTITION BY priority ORDER BY hours) AS rk,
             count(*) OVER (PARTITION BY priority) AS n FROM h)
SELECT priority, any_value(n) AS tickets,
       min(hours) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50_hours,
       min(hours) FILTER (WHERE rk >= ceil(0.9 * n)) AS p90_hours
FROM r GROUP BY priority
"""

DISTINCT_REQUESTERS_PER_COMPANY_SQL = f"""
SELECT company_id, CAST(count(DISTINCT requester) AS DOUBLE) AS approx_requesters FROM (
    SELECT {nid('company_id')} AS company_id, {nid('requester_id')} AS requester FROM fd_tickets_raw)
WHERE company_id IS NOT NULL AND requester IS NOT NULL GROUP BY 1
"""

VERSIONS_CTE = f"""
versions AS (
    SELECT ticket_id, updated, max(status) AS status FROM (
        SELECT {nid('id')} AS ticket_id, {instant('updated_at')} AS updated, status FROM fd_tickets_raw)
    WHERE ticket_id IS NOT NULL AND updated IS NOT NULL GROUP BY 1, 2
),
ordered AS (
    SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY updated) AS prev_status FROM versions
)"""

TICKET_STATUS_TRANSITIONS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets
FROM ordered WHERE prev_status IS NOT NULL AND prev_status <> status GROUP BY 1, 2
"""

REOPENED_TICKETS_SQL = f"""
WITH {VERSIONS_CTE},
f AS (SELECT ticket_id, min(updated) FILTER (WHERE status IN ('4', '5')) AS first_finished_at,
             count(*) FILTER (WHERE status NOT IN ('4', '5') AND prev_status IN ('4', '5')) AS reopen_count
      FROM ordered GROUP BY 1)
SELECT f.ticket_id, f.first_finished_at,
       (SELECT min(o.updated) FROM ordered o WHERE o.ticket_id = f.ticket_id AND o.status NOT IN ('4', '5')
          AND o.updated > f.first_finished_at) AS reopened_at,
       f.reopen_count
FROM f WHERE f.reopen_count > 0
"""

COMPANY_CHURN_SIGNALS_SQL = f"""
WITH {SYNC_CTE}, {TICKETS_CTE}, reopened AS ({REOPENED_TICKETS_SQL})
SELECT s.company_id, s.company_name, s.account_type, s.arr, s.risk_rating, s.renewal_date,
  date_diff('day', {AS_OF_DATE}, s.renewal_date) AS days_to_renewal,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id
     AND t.ticket_created_at >= {AS_OF} - INTERVAL 30 DAY AND t.ticket_created_at < {AS_OF}) AS tickets_30d,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id
     AND t.ticket_created_at >= {AS_OF} - INTERVAL 90 DAY AND t.ticket_created_at < {AS_OF}) AS tickets_90d,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id AND t.ticket_is_escalated
     AND t.ticket_created_at >= {AS_OF} - INTERVAL 90 DAY AND t.ticket_created_at < {AS_OF}) AS escalated_90d,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id AND t.ticket_status NOT IN ('4', '5')) AS open_tickets,
  (SELECT count(*) FROM tickets t WHERE t.ticket_company_id = s.company_id
     AND t.ticket_id IN (SELECT ticket_id FROM reopened)) AS reopened_tickets
FROM company_sync s
"""

TICKET_BACKLOG_BY_DAY_SQL = f"""
WITH {VERSIONS_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
state AS (
    SELECT d.day, v.ticket_id, arg_max(v.status, v.updated) AS status
    FROM days d JOIN versions v ON v.updated < d.day + INTERVAL 1 DAY
    GROUP BY 1, 2
)
SELECT day, status, count(*) AS tickets FROM state GROUP BY 1, 2
"""

def _profile(table: str) -> str:
    parts = []
    for c in RAW_COLUMNS[table] + ("file", "inserted_time"):
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = 'null') AS null_texts, "
            f"count(*) FILTER (WHERE {c} = 'nan') AS nan_texts, count(*) FILTER (WHERE {c} = '') AS empty FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_SENTINEL_REPORT_SQL = "\nUNION ALL\n".join(_profile(t) for t in RAW_TABLES)


def _dupes(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus, "
        f"(SELECT count(*) FROM (SELECT id, inserted_time FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys"
    )


DUPLICATE_LOAD_ROWS_SQL = "\nUNION ALL\n".join(_dupes(t) for t in RAW_TABLES)

STALE_VERSION_ARRIVALS_SQL = f"""
WITH r AS (SELECT DISTINCT {nid('id')} AS ticket_id, {stamp('inserted_time')} AS record_inserted_time,
                  {instant('updated_at')} AS last_update FROM fd_tickets_raw),
u AS (SELECT * FROM r WHERE ticket_id IS NOT NULL AND record_inserted_time IS NOT NULL AND last_update IS NOT NULL),
s AS (SELECT a.ticket_id, a.record_inserted_time, a.last_update,
             (SELECT max(b.last_update) FROM u b WHERE b.ticket_id = a.ticket_id AND b.record_inserted_time < a.record_inserted_time) AS newest_seen
      FROM u a)
SELECT * FROM s WHERE last_update < newest_seen
"""

def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('null', 'nan'))"


QUARANTINE_INVALID_TICKET_ROWS_SQL = f"""
SELECT * FROM (
    SELECT {TICKET_COLS},
      CASE WHEN id IS NULL OR id = '' OR id IN ('null', 'nan') THEN 'missing_id'
           WHEN {instant('updated_at')} IS NULL THEN 'bad_updated_at'
           WHEN NOT {_missing('custom_fields')} AND NOT coalesce({is_object('custom_fields')}, FALSE) THEN 'bad_custom_fields'
           WHEN NOT {_missing('stats')} AND NOT coalesce({is_object('stats')}, FALSE) THEN 'bad_stats'
      END AS reason
    FROM fd_tickets_raw)
WHERE reason IS NOT NULL
"""

PER_LOAD_CTE = f"""
k AS (SELECT *, {nid('id')} AS _id, {instant('updated_at')} AS _updated, {stamp('inserted_time')} AS _loaded
      FROM fd_tickets_raw),
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id, inserted_time
                                     ORDER BY _updated DESC NULLS LAST, {rest_desc('fd_tickets_raw', ('updated_at', 'inserted_time'))}) AS _rn
        FROM k WHERE _id IS NOT NULL AND _updated IS NOT NULL) WHERE _rn = 1
)"""

REPLAY_TICKET_UPSERTS_SQL = f"""
WITH {PER_LOAD_CTE}
SELECT _id AS ticket_id, _updated AS last_update, _loaded AS record_inserted_time, status AS ticket_status
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _loaded DESC NULLS LAST, inserted_time DESC) AS _r FROM per_load)
WHERE _r = 1
"""

TICKET_HISTORY_DAYS_SQL = f"""
WITH {PER_LOAD_CTE}
SELECT md5(_id || strftime(_updated, '%Y-%m-%d')) AS id, _id AS ticket_id, _updated AS last_update, status
FROM (SELECT *, row_number() OVER (PARTITION BY _id, CAST(_updated AS DATE)
                                   ORDER BY _loaded DESC NULLS LAST, inserted_time DESC) AS _r FROM per_load)
WHERE _r = 1
"""

TICKET_HISTORY_SCD_SQL = f"""
WITH h AS ({TICKET_HISTORY_DAYS_SQL}),
d AS (SELECT ticket_id, status, last_update, CAST(last_update AS DATE) AS day FROM h),
m AS (SELECT *, CASE WHEN lag(day) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY ticket_id ORDER BY day)),
n AS (SELECT *, sum(s) OVER (PARTITION BY ticket_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS g FROM m),
r AS (SELECT ticket_id, g, any_value(status) AS status, min(day) AS valid_from, max(last_update) AS last_update,
             count(*) AS days_recorded FROM n GROUP BY ticket_id, g)
SELECT ticket_id, status, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       last_update, days_recorded,
       lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) IS NULL AS is_current
FROM r
"""

INCREMENTAL_TICKET_WINDOW_SQL = f"""
SELECT {TICKET_COLS} FROM fd_tickets_raw WHERE {instant('updated_at')} >= TIMESTAMP '2024-06-24 00:00:00'
"""

EXPIRE_OLD_LOADS_SQL = f"""
SELECT {TICKET_COLS} FROM fd_tickets_raw
WHERE {stamp('inserted_time')} IS NULL OR {stamp('inserted_time')} >= TIMESTAMP '2024-06-24 00:00:00'
"""

LAND_AND_READ_TICKET_EXTRACTS_SQL = f"SELECT {TICKET_COLS} FROM fd_tickets_raw"

MIGRATE_TICKET_SCHEMA_SQL = f"""
WITH {TICKETS_CTE}
SELECT ticket_id, ticket_group_id, ticket_agent_id, ticket_company_id, ticket_contact_id, ticket_priority,
       ticket_status, ticket_subject, ticket_type, ticket_due_by, ticket_is_escalated, ticket_associated_count,
       ticket_tags, ticket_created_at, record_inserted_time, last_update, CAST(NULL AS VARCHAR) AS ticket_source
FROM tickets
"""

BUSINESS_EMAIL_CONTACTS_SQL = f"""
WITH contacts AS ({HELPDESK_CONTACTS_CURRENT_SQL})
SELECT contact_id, contact_email FROM contacts
WHERE contact_email IS NOT NULL AND contact_email <> ''
  AND NOT (lower(contact_email) LIKE '%@gmail.com' OR lower(contact_email) LIKE '%@outlook.com'
           OR lower(contact_email) LIKE '%@yahoo.com' OR lower(contact_email) LIKE '%@freshdesk.com'
           OR lower(contact_email) LIKE '%@icloud.com')
"""

REFERENCE_SQL = {
    "orphan_ticket_references": ORPHAN_TICKET_REFERENCES_SQL,
    "unmatched_companies": UNMATCHED_COMPANIES_SQL,
    "similar_resolved_tickets": SIMILAR_RESOLVED_TICKETS_SQL,
    "domain_conflicts": DOMAIN_CONFLICTS_SQL,
    "contact_domain_mismatch": CONTACT_DOMAIN_MISMATCH_SQL,
    "renewals_with_open_tickets": RENEWALS_WITH_OPEN_TICKETS_SQL,
    "customer_health": CUSTOMER_HEALTH_SQL,
    "company_churn_signals": COMPANY_CHURN_SIGNALS_SQL,
    "sla_breaches_by_company": SLA_BREACHES_BY_COMPANY_SQL,
    "company_ticket_volume_monthly": COMPANY_TICKET_VOLUME_MONTHLY_SQL,
    "agent_open_workload": AGENT_OPEN_WORKLOAD_SQL,
    "first_response_hours_by_group": FIRST_RESPONSE_HOURS_BY_GROUP_SQL,
    "tag_counts_monthly": TAG_COUNTS_MONTHLY_SQL,
    "top_companies_by_open_tickets": TOP_COMPANIES_BY_OPEN_TICKETS_SQL,
    "escalation_rate_by_platform": ESCALATION_RATE_BY_PLATFORM_SQL,
    "resolution_time_percentiles": RESOLUTION_TIME_PERCENTILES_SQL,
    "distinct_requesters_per_company": DISTINCT_REQUESTERS_PER_COMPANY_SQL,
    "ticket_status_transitions": TICKET_STATUS_TRANSITIONS_SQL,
    "reopened_tickets": REOPENED_TICKETS_SQL,
    "ticket_backlog_by_day": TICKET_BACKLOG_BY_DAY_SQL,
    "raw_sentinel_report": RAW_SENTINEL_REPORT_SQL,
    "duplicate_load_rows": DUPLICATE_LOAD_ROWS_SQL,
    "stale_version_arrivals": STALE_VERSION_ARRIVALS_SQL,
    "quarantine_invalid_ticket_rows": QUARANTINE_INVALID_TICKET_ROWS_SQL,
    "replay_ticket_upserts": REPLAY_TICKET_UPSERTS_SQL,
    "ticket_history_days": TICKET_HISTORY_DAYS_SQL,
    "ticket_history_scd": TICKET_HISTORY_SCD_SQL,
    "incremental_ticket_window": INCREMENTAL_TICKET_WINDOW_SQL,
    "expire_old_loads": EXPIRE_OLD_LOADS_SQL,
    "land_and_read_ticket_extracts": LAND_AND_READ_TICKET_EXTRACTS_SQL,
    "migrate_ticket_schema": MIGRATE_TICKET_SCHEMA_SQL,
    "business_email_contacts": BUSINESS_EMAIL_CONTACTS_SQL,
}
