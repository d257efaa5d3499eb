"""Reference SQL (DuckDB) for the CRM tables and the unified account list."""

from __future__ import annotations

from supportlake.plans.sql_fragments import amount, clean, day, latest_crm, member, name_key


def _customers_sql(table: str, prefix: str, with_owner: bool) -> str:
    owner = member(clean("cs_owner2__r"), "Name") if with_owner else "CAST(NULL AS VARCHAR)"
    p = prefix
    return f"""
    SELECT _id AS {p}account_id, {clean('name')} AS {p}account_name, {clean('email_domain__c')} AS {p}domain,
           {owner} AS {p}csm, {clean('account_stage__c')} AS {p}account_stage,
           {clean('account_stage_detail__c')} AS {p}account_stage_detail, {clean('band__c')} AS {p}band,
           {amount('arr__c', 'DECIMAL(10,1)')} AS {p}arr, {day(clean('global_renewal_date__c'))} AS {p}renewal_date,
           {amount('risk_rating__c', 'DECIMAL(10,1)')} AS {p}risk_rating,
           {day(clean('customer_won_date__c'))} AS {p}won_date, {day(clean('customer_churned_date__c'))} AS {p}churned_date,
           _loaded AS record_inserted_time
    FROM ({latest_crm(table)})"""


MANAGED_SQL = _customers_sql("sf_managed_customers_raw", "sf_managed_customer_", True)
UNMANAGED_SQL = _customers_sql("sf_unmanaged_customers_raw", "sf_unmanaged_customer_", False)

_ACC = clean("account")
PROSPECTS_SQL = f"""
    SELECT _id AS sf_prospects_account_id, {member(_ACC, 'Name')} AS sf_prospects_account_name,
           {member(_ACC, 'Email_Domain__c')} AS sf_prospects_domain, {member(clean('se_owner__r'), 'Name')} AS sf_prospects_se,
           {member(_ACC, 'Account_Stage__c')} AS sf_prospects_account_stage,
           {member(_ACC, 'Account_Stage_Detail__c')} AS sf_prospects_account_stage_detail,
           {clean('deal_band__c')} AS sf_prospects_band, {amount('bookings_amt__c', 'DECIMAL(10,1)')} AS sf_prospects_arr,
           {day(clean('closedate'))} AS sf_prospects_close_date, _loaded AS record_inserted_time
    FROM ({latest_crm('sf_prospects_raw')})"""

CRM_CONTACTS_SQL = f"""
    SELECT _id AS contact_id, {clean('name')} AS contact_name, {clean('email')} AS contact_email,
           {clean('contact_status__c')} AS contact_status, {clean('contact_status_detail__c')} AS contact_status_detail,
           {clean('accountid')} AS contact_account_id, {member(_ACC, 'Name')} AS contact_account_name
    FROM ({latest_crm('sf_contacts_raw')})"""

ACCOUNTS_CTE = f"""
managed AS ({MANAGED_SQL}),
unmanaged AS ({UNMANAGED_SQL}),
prospects AS ({PROSPECTS_SQL}),
customers AS (
    SELECT sf_unmanaged_customer_account_name AS account_name, sf_unmanaged_customer_account_id AS account_id,
           sf_unmanaged_customer_csm AS assigned_csm_se, 'Unmanaged Customer' AS account_type,
           sf_unmanaged_customer_arr AS arr, sf_unmanaged_customer_band AS band,
           sf_unmanaged_customer_risk_rating AS risk_rating, sf_unmanaged_customer_renewal_date AS renewal_date,
           sf_unmanaged_customer_account_stage AS account_stage,
           sf_unmanaged_customer_account_stage_detail AS account_stage_detail,
           sf_unmanaged_customer_won_date AS customer_won_date, sf_unmanaged_customer_domain AS domain,
           record_inserted_time AS _loaded, 0 AS _seg
    FROM unmanaged
    UNION ALL
    SELECT sf_managed_customer_account_name, sf_managed_customer_account_id, sf_managed_customer_csm,
           'Managed Customer', sf_managed_customer_arr, sf_managed_customer_band, sf_managed_customer_risk_rating,
           sf_managed_customer_renewal_date, sf_managed_customer_account_stage,
           sf_managed_customer_account_stage_detail, sf_managed_customer_won_date, sf_managed_customer_domain,
           record_inserted_time, 1
    FROM managed
),
best_customers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {name_key('account_name')}
                                     ORDER BY _loaded DESC NULLS LAST, _seg, account_id NULLS LAST) AS _rn
        FROM customers) WHERE _rn = 1
),
best_prospects AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {name_key('sf_prospects_account_name')}
                                     ORDER BY sf_prospects_close_date DESC NULLS LAST, sf_prospects_account_id NULLS LAST) AS _rn
        FROM prospects p
        WHERE sf_prospects_account_name IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c
                          WHERE {name_key('c.account_name')} = {name_key('p.sf_prospects_account_name')})
    ) WHERE _rn = 1
),
accounts AS (
    SELECT account_name, account_id, assigned_csm_se, account_type, arr, band, risk_rating, renewal_date,
           account_stage, account_stage_detail, customer_won_date, domain
    FROM best_customers
    UNION ALL
    SELECT sf_prospects_account_name, sf_prospects_account_id, sf_prospects_se, 'Prospect', sf_prospects_arr,
           sf_prospects_band, CAST(NULL AS DECIMAL(10,1)), CAST(NULL AS DATE), sf_prospects_account_stage,
           sf_prospects_account_stage_detail, CAST(NULL AS DATE), sf_prospects_domain
    FROM best_prospects
)"""

ACCOUNTS_SQL = f"WITH {ACCOUNTS_CTE}\nSELECT * FROM accounts"

CUSTOMER_SEGMENT_MOVES_SQL = f"""
WITH l AS (
    SELECT {clean('id')} AS account_id, inserted_time, 0 AS seg FROM sf_managed_customers_raw
    UNION ALL
    SELECT {clean('id')}, inserted_time, 1 FROM sf_unmanaged_customers_raw
), a AS (
    SELECT account_id,
           count(DISTINCT inserted_time) FILTER (WHERE seg = 0) AS managed_loads,
           count(DISTINCT inserted_time) FILTER (WHERE seg = 1) AS unmanaged_loads,
           max(inserted_time) AS mx,
           max(seg) FILTER (WHERE inserted_time = (SELECT max(inserted_time) FROM l l2 WHERE l2.account_id = l.account_id)) AS latest_seg
    FROM l WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, managed_loads, unmanaged_loads,
       CASE WHEN latest_seg = 1 THEN 'Unmanaged Customer' ELSE 'Managed Customer' END AS latest_segment
FROM a WHERE managed_loads > 0 AND unmanaged_loads > 0
"""

PROSPECT_BOOKINGS_BY_STAGE_SQL = f"""
WITH p AS ({PROSPECTS_SQL})
SELECT sf_prospects_account_stage AS account_stage, sf_prospects_band AS band, count(*) AS opportunities,
       CAST(coalesce(sum(sf_prospects_arr), 0) AS DECIMAL(20,1)) AS bookings,
       count(DISTINCT {name_key('sf_prospects_account_name')}) AS accounts
FROM p GROUP BY ALL
"""

MANAGED_BOOK_BY_OWNER_SQL = f"""
WITH m AS ({MANAGED_SQL})
SELECT sf_managed_customer_csm AS csm, count(*) AS accounts,
       CAST(sum(sf_managed_customer_arr) AS DECIMAL(20,1)) AS total_arr,
       avg(CAST(sf_managed_customer_risk_rating AS DOUBLE)) AS mean_risk,
       count(*) FILTER (WHERE sf_managed_customer_account_stage = 'Past Customer') AS past_customers
FROM m GROUP BY ALL
"""

ACCOUNT_ARR_BY_TYPE_AND_BAND_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT account_type, band, count(*) AS accounts, CAST(sum(arr) AS DECIMAL(20,1)) AS total_arr,
       avg(CAST(risk_rating AS DOUBLE)) AS mean_risk
FROM accounts GROUP BY ALL
"""

LEGACY_QUOTE_SCRUB_SQL = f"""
WITH c AS ({CRM_CONTACTS_SQL})
SELECT contact_id, replace(replace(contact_name, '''', '^'), '"', '') AS contact_name FROM c
"""

REFERENCE_SQL = {
    "managed_customers_current": MANAGED_SQL,
    "unmanaged_customers_current": UNMANAGED_SQL,
    "prospects_current": PROSPECTS_SQL,
    "crm_contacts_current": CRM_CONTACTS_SQL,
    "accounts": ACCOUNTS_SQL,
    "customer_segment_moves": CUSTOMER_SEGMENT_MOVES_SQL,
    "prospect_bookings_by_stage": PROSPECT_BOOKINGS_BY_STAGE_SQL,
    "managed_book_by_owner": MANAGED_BOOK_BY_OWNER_SQL,
    "account_arr_by_type_and_band": ACCOUNT_ARR_BY_TYPE_AND_BAND_SQL,
    "legacy_quote_scrub": LEGACY_QUOTE_SCRUB_SQL,
}
