"""Selecting CRM extracts from full object tables.

The CRM's own query service usually filters and nests records before they are
extracted. When the objects arrive whole instead (a bulk export of every
account, opportunity and contact), these operators produce the same extracts
with Spark: customer accounts split by whether a success owner is set,
opportunities of pre-sale accounts, contacts with a business e-mail address,
and a parent record nested into each child as a nullable struct.

All are narrow filters or one equi-join, so they run where the data sits and
filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions import BLOCKED_DOMAINS, clean_all, is_business_email, json_members, member, null_sentinels
from supportlake.operators.latest import latest_per_key, raw_tiebreak

# Account stages that make an account a customer.
CUSTOMER_STAGES = ("Customer", "Past Customer")
# Parent-account stages that make an opportunity part of the open pipeline.
PROSPECT_STAGES = ("Opportunity", "Attempted", "Connected")
# What an opportunity carries of its parent account.
PARENT_FIELDS = ("Name", "Email_Domain__c", "Account_Stage__c", "Account_Stage_Detail__c")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_customers(
    accounts: DataFrame, stage: Column | str = "Account_Stage__c", owner: Column | str = "CS_Owner2__r.Name"
) -> tuple[DataFrame, DataFrame]:
    """``(managed, unmanaged)``: customer-stage accounts with and without a success owner."""
    customers = accounts.where(_col(stage).isin(*CUSTOMER_STAGES))
    owner_c = _col(owner)
    return customers.where(owner_c.isNotNull()), customers.where(owner_c.isNull())


def filter_prospects(opportunities: DataFrame, stage: Column | str = "Account.Account_Stage__c") -> DataFrame:
    """Opportunities whose parent account is still in a pre-sale stage."""
    return opportunities.where(_col(stage).isin(*PROSPECT_STAGES))


def filter_business_emails(
    contacts: DataFrame, email: Column | str = "Email", blocked: tuple[str, ...] = BLOCKED_DOMAINS
) -> DataFrame:
    """Contacts whose e-mail is set, not empty and not at a blocked domain (any case)."""
    return contacts.where(is_business_email(email, blocked))


def nest_parent(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the parent record's ``fields`` as a struct, NULL when no parent matches.

    A left equi-join on ``child[key] = parent[parent_key]``; parents are unique by
    their key, so each child keeps exactly one row. Adaptive execution
    broadcasts the projected parent side while it is small and otherwise
    sort-merge joins, splitting a hot parent key.
    """
    nested = parent.select(
        F.col(parent_key).alias("_parent_key"), F.struct(*[F.col(f) for f in fields]).alias(name)
    )
    joined = child.join(nested, child[key] == nested["_parent_key"], "left")
    return joined.drop("_parent_key")


def _nested(c: str, fields: Sequence[str]) -> Column:
    """The JSON object in ``c`` as a struct of text members; NULL if it is missing or has none of them."""
    parsed = json_members(null_sentinels(c), list(fields))
    members = [member(parsed, f) for f in fields]
    return F.when(F.coalesce(*members).isNotNull(), F.struct(*[m.alias(f) for m, f in zip(members, fields)]))


def _newest(raw: DataFrame, *tie: Column) -> DataFrame:
    """The newest row of each id, null texts as NULL."""
    clean = clean_all(raw, keep=("inserted_time", "file")).where("id is not null")
    return latest_per_key(clean, ["id"], [F.col("inserted_time").desc_nulls_last(), *tie, *raw_tiebreak(raw, ("id", "inserted_time"))])


def select_extracts(managed: DataFrame, unmanaged: DataFrame, opportunities: DataFrame, contacts: DataFrame) -> dict[str, DataFrame]:
    """The four CRM extracts by name, selected from the newest record of every account, opportunity and contact.

    An account that both customer tables hold counts once, by its newest row (of equally new ones the unmanaged), so
    it is in one segment at most. Owners and parent accounts are nested objects, NULL if missing.
    """
    both = managed.withColumn("_managed", F.lit(1)).unionByName(unmanaged.withColumn("_managed", F.lit(0)))
    accounts = _newest(both, F.col("_managed")).drop("_managed").withColumn("cs_owner2__r", _nested("cs_owner2__r", ["Name"]))
    with_owner, without_owner = segment_customers(accounts, "account_stage__c", "cs_owner2__r.Name")
    deals = _newest(opportunities)
    deals = deals.withColumn("account", _nested("account", PARENT_FIELDS)).withColumn("se_owner__r", _nested("se_owner__r", ["Name"]))
    people = filter_business_emails(_newest(contacts).drop("account"), "email")
    return {
        "sf_managed_customers": with_owner,
        "sf_unmanaged_customers": without_owner,
        "sf_prospects": filter_prospects(deals, "account.Account_Stage__c"),
        "sf_contacts": nest_parent(people, accounts.withColumnRenamed("name", "Name"), "accountid", "id", ["Name"], "account"),
    }


def selected_records(extracts: dict[str, DataFrame]) -> DataFrame:
    """``extract_name``, ``id`` and ``parent_name`` of every record in the extracts of :func:`select_extracts`."""
    parents = {"sf_managed_customers": "cs_owner2__r.Name", "sf_unmanaged_customers": "cs_owner2__r.Name",
               "sf_prospects": "account.Name", "sf_contacts": "account.Name"}
    parts = [df.select(F.lit(name).alias("extract_name"), "id", F.col(parents[name]).alias("parent_name")) for name, df in extracts.items()]
    return reduce(DataFrame.unionByName, parts)
