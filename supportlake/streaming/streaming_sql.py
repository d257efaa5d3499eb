"""Reference SQL (DuckDB) for the streaming jobs: what the final tables hold."""

from __future__ import annotations

from supportlake.plans.reports_sql import REPLAY_TICKET_UPSERTS_SQL, TICKET_HISTORY_DAYS_SQL
from supportlake.plans.sql_fragments import clean, instant, nid, rest_desc, stamp

STREAM_CONTACTS_CURRENT_SQL = f"""
WITH k AS (SELECT *, {nid('id')} AS _id, {instant('updated_at')} AS _updated, {stamp('inserted_time')} AS _loaded
           FROM fd_contacts_raw),
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id, inserted_time
                                     ORDER BY _updated DESC NULLS LAST, {rest_desc('fd_contacts_raw', ('updated_at', 'inserted_time'))}) AS _rn
        FROM k WHERE _id IS NOT NULL AND _updated IS NOT NULL) WHERE _rn = 1
)
SELECT _id AS contact_id, {clean('email')} AS contact_email, {nid('company_id')} AS contact_company_id,
       _updated AS last_update, _loaded AS record_inserted_time
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _loaded DESC NULLS LAST, inserted_time DESC) AS _r FROM per_load)
WHERE _r = 1
"""

HOURLY_TICKET_UPDATES_STREAM_SQL = f"""
WITH r AS (SELECT {nid('id')} AS ticket_id, {instant('updated_at')} AS updated, {stamp('inserted_time')} AS loaded
           FROM fd_tickets_raw),
v AS (SELECT DISTINCT ticket_id, updated FROM r
      WHERE ticket_id IS NOT NULL AND updated IS NOT NULL AND loaded <= updated + INTERVAL 8 DAY)
SELECT date_trunc('hour', updated) AS window_start, count(*) AS versions, count(DISTINCT ticket_id) AS tickets
FROM v GROUP BY 1
"""

REFERENCE_SQL = {
    "ingest_pending_ticket_files": REPLAY_TICKET_UPSERTS_SQL,
    "stream_ticket_history": TICKET_HISTORY_DAYS_SQL,
    "stream_contacts_current": STREAM_CONTACTS_CURRENT_SQL,
    "hourly_ticket_updates_stream": HOURLY_TICKET_UPDATES_STREAM_SQL,
}
