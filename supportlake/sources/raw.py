"""Raw extract tables.

A raw table is one staged extract: every column nullable text, nested values as
JSON text, closed by the lineage columns ``file`` and ``inserted_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HELPDESK_TABLES = (
    "fd_tickets_raw",
    "fd_contacts_raw",
    "fd_companies_raw",
    "fd_agents_raw",
    "fd_groups_raw",
    "fd_ticket_fields_raw",
)
CRM_TABLES = (
    "sf_managed_customers_raw",
    "sf_unmanaged_customers_raw",
    "sf_prospects_raw",
    "sf_contacts_raw",
)
RAW_TABLES = HELPDESK_TABLES + CRM_TABLES

# Entity columns of each raw table, in staged order (lineage columns follow).
RAW_COLUMNS = {
    "fd_tickets_raw": (
        "id", "group_id", "responder_id", "company_id", "requester_id", "priority", "status",
        "subject", "type", "due_by", "is_escalated", "associated_tickets_count", "tags",
        "custom_fields", "stats", "created_at", "updated_at",
    ),
    "fd_contacts_raw": ("id", "name", "email", "company_id", "phone", "active", "created_at", "updated_at"),
    "fd_companies_raw": (
        "id", "name", "description", "domains", "renewal_date", "custom_fields", "created_at", "updated_at",
    ),
    "fd_agents_raw": ("id", "type", "ticket_scope", "contact", "created_at", "updated_at"),
    "fd_groups_raw": (
        "id", "name", "description", "escalate_to", "unassigned_for", "created_at", "updated_at",
    ),
    "fd_ticket_fields_raw": (
        "id", "name", "label", "description", "position", "required_for_closure", "type", "choices",
        "created_at", "updated_at",
    ),
    "sf_managed_customers_raw": (
        "attributes", "id", "name", "email_domain__c", "cs_owner2__r", "account_stage__c",
        "account_stage_detail__c", "band__c", "arr__c", "global_renewal_date__c", "risk_rating__c",
        "customer_won_date__c", "customer_churned_date__c",
    ),
    "sf_prospects_raw": (
        "attributes", "id", "account", "se_owner__r", "deal_band__c", "bookings_amt__c", "closedate",
    ),
    "sf_contacts_raw": (
        "attributes", "id", "name", "email", "contact_status__c", "contact_status_detail__c",
        "accountid", "account",
    ),
}
RAW_COLUMNS["sf_unmanaged_customers_raw"] = RAW_COLUMNS["sf_managed_customers_raw"]
LINEAGE_COLUMNS = ("file", "inserted_time")


def raw_schema_ddl(table: str) -> str:
    """DDL of a raw table: all entity and lineage columns as strings."""
    cols = RAW_COLUMNS[table] + LINEAGE_COLUMNS
    return ", ".join(f"`{c}` string" for c in cols)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the staged raw table ``table`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_all_raw(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw tables under ``data_dir`` by name."""
    return {t: read_raw(spark, data_dir, t) for t in tables}
