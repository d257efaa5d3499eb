"""Identity groups: helpdesk companies and CRM accounts linked by name or domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import BLOCKED_DOMAINS, name_key, usable_domain
from supportlake.operators.components import connected_components


def company_identity_groups(companies: DataFrame, accounts: DataFrame, blocked=BLOCKED_DOMAINS) -> DataFrame:
    """One row per company and account node with its component id and size.

    Nodes sharing a case- and accent-insensitive name, or a usable lower-cased
    domain, are linked; groups are the transitive closure of these links.
    """
    comp = companies.select(
        F.concat(F.lit("company:"), F.col("company_id")).alias("node"), "company_name", "company_domains"
    )
    acct = accounts.select(F.concat(F.lit("account:"), F.col("account_id")).alias("node"), "account_name", "domain")
    nodes = comp.select("node").unionByName(acct.select("node"))
    names = comp.select("node", name_key("company_name").alias("key")).unionByName(
        acct.select("node", name_key("account_name").alias("key"))
    )
    own = comp.select("node", F.explode("company_domains").alias("key")).withColumn("key", F.lower("key"))
    doms = own.unionByName(
        acct.select("node", F.lower("domain").alias("key"))
    ).where(usable_domain(F.col("key"), blocked))
    labels = connected_components(nodes, [names, doms])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component", "inner").select(
        F.substring_index("node", ":", 1).alias("record_kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("record_id"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("long"),
    )
