"""Reverse-sync feed: CRM facts carried back to matching helpdesk companies.

Each helpdesk company whose name matches a CRM account (ignoring case and
accents) gets flat report columns and a ``fields_to_update`` JSON document in
the shape the helpdesk's company update accepts. The document keeps the raw
account values (nulls included, dates unfloored); the flat columns carry
report defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import (
    as_of_date,
    floor_date,
    name_key,
    null_to_default,
    round_to_integer,
)
from supportlake.plans.ticket_view import DEFAULT_AS_OF

SYNC_COLUMNS = (
    "company_id", "company_name", "assigned_csm_se", "account_type", "arr", "band", "risk_rating",
    "renewal_date", "account_stage", "account_stage_detail", "customer_won_date", "domains",
    "fields_to_update",
)


def company_sync(companies: DataFrame, accounts: DataFrame, domains: DataFrame) -> DataFrame:
    """One row per helpdesk company matched by name to a CRM account."""
    comp = companies.select("company_id", "company_name").withColumn("_name", name_key("company_name"))
    acct = accounts.withColumn("_name", name_key("account_name")).drop("domain")
    dom = domains.select("company_id", "domains")
    j = comp.join(acct, "_name", "inner").join(dom, "company_id", "left")
    arr = round_to_integer("arr")
    risk = round_to_integer("risk_rating")
    doc = F.struct(
        F.lit("").alias("note"),
        F.col("domains").alias("domains"),
        F.col("renewal_date").alias("renewal_date"),
        F.struct(
            F.col("account_type").alias("account_type2"),
            arr.alias("arr"),
            F.col("assigned_csm_se").alias("assigned_csmse2"),
            risk.alias("risk_rating"),
            F.col("band").alias("band2"),
            F.col("customer_won_date").alias("customer_won_date"),
            F.col("account_stage").alias("account_stage"),
            F.col("account_stage_detail").alias("account_stage_detail"),
        ).alias("custom_fields"),
    )
    return j.select(
        "company_id",
        "company_name",
        null_to_default("assigned_csm_se").alias("assigned_csm_se"),
        null_to_default("account_type").alias("account_type"),
        arr.alias("arr"),
        null_to_default("band").alias("band"),
        risk.alias("risk_rating"),
        floor_date("renewal_date").alias("renewal_date"),
        "account_stage",
        "account_stage_detail",
        "customer_won_date",
        "domains",
        F.to_json(doc, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("fields_to_update"),
    )


def active_rows(details: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """View rows for open tickets, or tickets resolved or closed in the last ``days`` days."""
    finished = F.lower("status").isin("closed", "resolved")
    recent = F.coalesce("resolved_date", "closed_date") >= F.date_sub(as_of_date(as_of), days)
    return details.where(F.coalesce(~finished, F.lit(False)) | F.coalesce(recent, F.lit(False)))


def active_company_sync(sync: DataFrame, details: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sync rows for companies named on an active ticket of the view."""
    names = active_rows(details, as_of).select(name_key("company_name").alias("_name")).distinct()
    return (
        sync.withColumn("_name", name_key("company_name"))
        .join(names, "_name", "left_semi")
        .select(*SYNC_COLUMNS)
    )
