"""CRM current-state tables and the unified account list.

Customers arrive in two extracts: accounts with a success owner (managed) and
without one (unmanaged). Prospects are sales opportunities whose parent
account is still in a pre-sale stage; they carry the opportunity id, never an
account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import json_members, member, name_key, number_or_zero, parse_day
from supportlake.operators.latest import latest_per_key
from supportlake.plans.current import latest_crm_rows, select_as, text

CUSTOMER_FIELDS = (
    "account_id", "account_name", "domain", "csm", "account_stage", "account_stage_detail", "band",
    "arr", "renewal_date", "risk_rating", "won_date", "churned_date",
)

ACCOUNT_COLUMNS = (
    "account_name", "account_id", "assigned_csm_se", "account_type", "arr", "band", "risk_rating",
    "renewal_date", "account_stage", "account_stage_detail", "customer_won_date", "domain",
)

MANAGED = "Managed Customer"
UNMANAGED = "Unmanaged Customer"
PROSPECT = "Prospect"


def customers(raw: DataFrame, prefix: str, with_owner: bool) -> DataFrame:
    """One row per customer account id, typed and prefixed (``sf_managed_customer_`` ...)."""
    rows = latest_crm_rows(raw)
    owner = member(json_members(text("cs_owner2__r"), ["Name"]), "Name") if with_owner else F.lit(None).cast("string")
    mapping = {
        "account_id": F.col("_id"),
        "account_name": text("name"),
        "domain": text("email_domain__c"),
        "csm": owner,
        "account_stage": text("account_stage__c"),
        "account_stage_detail": text("account_stage_detail__c"),
        "band": text("band__c"),
        "arr": number_or_zero("arr__c", "decimal(10,1)"),
        "renewal_date": parse_day(text("global_renewal_date__c")),
        "risk_rating": number_or_zero("risk_rating__c", "decimal(10,1)"),
        "won_date": parse_day(text("customer_won_date__c")),
        "churned_date": parse_day(text("customer_churned_date__c")),
    }
    cols = [(prefix + k, mapping[k]) for k in CUSTOMER_FIELDS]
    return select_as(rows, [*cols, ("record_inserted_time", F.col("_loaded"))])


def managed_customers(raw: DataFrame) -> DataFrame:
    """Customer accounts with a success owner."""
    return customers(raw, "sf_managed_customer_", with_owner=True)


def unmanaged_customers(raw: DataFrame) -> DataFrame:
    """Customer accounts without a success owner; ``csm`` is always NULL."""
    return customers(raw, "sf_unmanaged_customer_", with_owner=False)


def prospects(raw: DataFrame) -> DataFrame:
    """One row per opportunity, its pre-sale account flattened; bookings as ARR."""
    rows = latest_crm_rows(raw)
    acct = json_members(
        text("account"), ["Name", "Email_Domain__c", "Account_Stage__c", "Account_Stage_Detail__c"]
    )
    rows = rows.withColumn("_a", acct).withColumn("_se", json_members(text("se_owner__r"), ["Name"]))
    return select_as(rows, [
        ("sf_prospects_account_id", F.col("_id")),
        ("sf_prospects_account_name", member(F.col("_a"), "Name")),
        ("sf_prospects_domain", member(F.col("_a"), "Email_Domain__c")),
        ("sf_prospects_se", member(F.col("_se"), "Name")),
        ("sf_prospects_account_stage", member(F.col("_a"), "Account_Stage__c")),
        ("sf_prospects_account_stage_detail", member(F.col("_a"), "Account_Stage_Detail__c")),
        ("sf_prospects_band", text("deal_band__c")),
        ("sf_prospects_arr", number_or_zero("bookings_amt__c", "decimal(10,1)")),
        ("sf_prospects_close_date", parse_day(text("closedate"))),
        ("record_inserted_time", F.col("_loaded")),
    ])


def crm_contacts(raw: DataFrame) -> DataFrame:
    """One row per CRM contact with status and parent account; no load time."""
    rows = latest_crm_rows(raw).withColumn("_a", json_members(text("account"), ["Name"]))
    return select_as(rows, [
        ("contact_id", F.col("_id")),
        ("contact_name", text("name")),
        ("contact_email", text("email")),
        ("contact_status", text("contact_status__c")),
        ("contact_status_detail", text("contact_status_detail__c")),
        ("contact_account_id", text("accountid")),
        ("contact_account_name", member(F.col("_a"), "Name")),
    ])


def _customer_rows(df: DataFrame, prefix: str, account_type: str, rank: int) -> DataFrame:
    p = prefix
    return df.select(
        F.col(p + "account_name").alias("account_name"),
        F.col(p + "account_id").alias("account_id"),
        F.col(p + "csm").alias("assigned_csm_se"),
        F.lit(account_type).alias("account_type"),
        F.col(p + "arr").alias("arr"),
        F.col(p + "band").alias("band"),
        F.col(p + "risk_rating").alias("risk_rating"),
        F.col(p + "renewal_date").alias("renewal_date"),
        F.col(p + "account_stage").alias("account_stage"),
        F.col(p + "account_stage_detail").alias("account_stage_detail"),
        F.col(p + "won_date").alias("customer_won_date"),
        F.col(p + "domain").alias("domain"),
        F.col("record_inserted_time").alias("_loaded"),
        F.lit(rank).alias("_segment_rank"),
    )


def accounts(managed: DataFrame, unmanaged: DataFrame, prospects_df: DataFrame) -> DataFrame:
    """One row per account name (case- and accent-insensitive); customers outrank prospects.

    Among customers the most recently loaded row wins, unmanaged before managed,
    then the smaller account id. A prospect counts only if its name is set and
    no customer has it; the latest close date wins (NULL last), then the
    smaller opportunity id.
    """
    both = _customer_rows(unmanaged, "sf_unmanaged_customer_", UNMANAGED, 0).unionByName(
        _customer_rows(managed, "sf_managed_customer_", MANAGED, 1)
    ).withColumn("_name", name_key("account_name"))
    cust = latest_per_key(
        both,
        ["_name"],
        [F.col("_loaded").desc_nulls_last(), F.col("_segment_rank").asc(), F.col("account_id").asc_nulls_last()],
    )
    pr = prospects_df.select(
        F.col("sf_prospects_account_name").alias("account_name"),
        F.col("sf_prospects_account_id").alias("account_id"),
        F.col("sf_prospects_se").alias("assigned_csm_se"),
        F.lit(PROSPECT).alias("account_type"),
        F.col("sf_prospects_arr").alias("arr"),
        F.col("sf_prospects_band").alias("band"),
        F.lit(None).cast("decimal(10,1)").alias("risk_rating"),
        F.lit(None).cast("date").alias("renewal_date"),
        F.col("sf_prospects_account_stage").alias("account_stage"),
        F.col("sf_prospects_account_stage_detail").alias("account_stage_detail"),
        F.lit(None).cast("date").alias("customer_won_date"),
        F.col("sf_prospects_domain").alias("domain"),
        F.col("sf_prospects_close_date").alias("_close"),
    ).where(F.col("account_name").isNotNull()).withColumn("_name", name_key("account_name"))
    customer_names = both.select("_name").where(F.col("_name").isNotNull())
    pr = pr.join(customer_names, "_name", "left_anti")
    pr = latest_per_key(
        pr, ["_name"], [F.col("_close").desc_nulls_last(), F.col("account_id").asc_nulls_last()]
    )
    return cust.select(*ACCOUNT_COLUMNS).unionByName(pr.select(*ACCOUNT_COLUMNS))
