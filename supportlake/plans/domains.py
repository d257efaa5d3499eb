"""Domain ownership: each e-mail domain assigned to exactly one helpdesk company.

Candidate (company, domain) pairs come from four sources: (1) the company's own
domain list, (2) its helpdesk contacts' e-mails, (3) the CRM account with the
same name, (4) CRM contacts of the account with the same name. Every source is
reduced to distinct pairs before it is joined or ranked, so a company with
millions of contacts contributes one row per domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import BLOCKED_DOMAINS, email_domain, name_contains_label, name_key, usable_domain

VENDOR_NAME = "freshdesk"


def _companies(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", "company_name")


def domain_candidates(
    companies: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    crm_contacts: DataFrame,
    blocked: tuple[str, ...] = BLOCKED_DOMAINS,
) -> DataFrame:
    """``(company_id, domain, source)`` with the lowest source per pair, filtered."""
    comp = _companies(companies)
    named = comp.where(F.col("company_name").isNotNull()).withColumn("_name", name_key("company_name"))

    own = companies.select("company_id", F.explode("company_domains").alias("domain"), F.lit(1).alias("source"))

    c_dom = (
        contacts.select(F.col("contact_company_id").alias("company_id"), email_domain("contact_email").alias("domain"))
        .distinct()
    )
    helpdesk = c_dom.join(named.select("company_id"), "company_id", "inner").withColumn("source", F.lit(2))

    acct = accounts.select(name_key("account_name").alias("_name"), F.col("domain")).distinct()
    crm = named.join(acct, "_name", "inner").select("company_id", "domain", F.lit(3).alias("source"))

    cc = crm_contacts.select(
        name_key("contact_account_name").alias("_name"), email_domain("contact_email").alias("domain")
    ).distinct()
    crm_people = named.join(cc, "_name", "inner").select("company_id", "domain", F.lit(4).alias("source"))

    allc = own.unionByName(helpdesk).unionByName(crm).unionByName(crm_people).withColumn(
        "domain", F.lower("domain")
    )
    allc = allc.where(usable_domain(F.col("domain"), blocked))
    pairs = allc.groupBy("company_id", "domain").agg(F.min("source").alias("source"))
    vendor = F.coalesce(F.lower("company_name").contains(VENDOR_NAME), F.lit(False))
    return pairs.join(comp, "company_id", "left").where(~vendor)


def resolve_owners(candidates: DataFrame) -> DataFrame:
    """One owner per domain: name contains the domain's first label, then lowest source, then smallest id."""
    match = F.when(name_contains_label(F.col("company_name"), F.col("domain")), 0).otherwise(1)
    ranked = candidates.withColumn("_match", match)
    # Ranking needs one row per candidate company: the pairs are already distinct.
    best = ranked.groupBy("domain").agg(
        F.min(F.struct("_match", "source", "company_id")).alias("_best")
    )
    return best.select("domain", F.col("_best.company_id").alias("company_id"))


def company_domains(
    companies: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    crm_contacts: DataFrame,
    blocked: tuple[str, ...] = BLOCKED_DOMAINS,
) -> DataFrame:
    """``company_id``, helpdesk ``company_name`` and its owned ``domains`` (ascending)."""
    owners = resolve_owners(domain_candidates(companies, contacts, accounts, crm_contacts, blocked))
    per_company = owners.groupBy("company_id").agg(F.array_sort(F.collect_set("domain")).alias("domains"))
    return per_company.join(_companies(companies), "company_id", "inner").select("company_id", "company_name", "domains")


def domain_conflicts(companies: DataFrame) -> DataFrame:
    """Domains listed by two or more distinct companies, with their ids ascending."""
    pairs = (
        companies.select("company_id", F.explode("company_domains").alias("domain"))
        .withColumn("domain", F.lower("domain"))
        .where(F.col("domain").isNotNull() & ~F.col("domain").isin("null", "nan"))
        .distinct()
    )
    return (
        pairs.groupBy("domain")
        .agg(F.count("*").alias("companies"), F.array_sort(F.collect_list("company_id")).alias("company_ids"))
        .where(F.col("companies") >= 2)
    )


def contact_domain_mismatch(contacts: DataFrame, domains: DataFrame) -> DataFrame:
    """Contacts whose lower-cased e-mail domain is not one their company owns."""
    c = contacts.where(F.col("contact_email").isNotNull() & F.col("contact_email").contains("@")).select(
        "contact_id", "contact_company_id", F.lower(email_domain("contact_email")).alias("email_domain")
    )
    d = domains.select(F.col("company_id").alias("contact_company_id"), "domains")
    return (
        c.join(d, "contact_company_id", "inner")
        .where(~F.array_contains("domains", F.col("email_domain")))
        .select("contact_id", "contact_company_id", "email_domain")
    )
