"""Comparing the reverse-sync feed: with the feed before it, and with what the helpdesk holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of an update document's custom fields, and the company column that the helpdesk fills from each.
TEXT_FIELDS = {
    "account_type2": "company_account_type",
    "assigned_csmse2": "company_assigned_csm_se",
    "band2": "company_band",
    "account_stage": "company_account_stage",
    "account_stage_detail": "company_account_stage_detail",
}
NUMBER_FIELDS = {"arr": "company_arr", "risk_rating": "company_risk_rating"}
DATE_FIELDS = {"customer_won_date": "company_won_date"}
CUSTOM_FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS, *DATE_FIELDS)

DOCUMENT = f"domains array<string>, renewal_date string, custom_fields struct<{', '.join(f'{f}: string' for f in CUSTOM_FIELDS)}>"


def _members(document: str) -> dict[str, Column]:
    """The comparable members of a parsed update document by name."""
    custom = {f: F.col(f"{document}.custom_fields.{f}") for f in CUSTOM_FIELDS}
    return {"domains": F.col(f"{document}.domains"), "renewal_date": F.col(f"{document}.renewal_date")} | custom


def feed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Companies whose update document differs between two feeds: ``company_id``, ``change``, ``changed_fields``, ``fields_to_update``.

    Documents compare member by member, so the order of members and their spacing do not matter.
    """
    def parsed(feed: DataFrame, name: str) -> DataFrame:
        return feed.select(F.col("company_id").alias(f"{name}_id"), F.from_json("fields_to_update", DOCUMENT).alias(name),
                           F.col("fields_to_update").alias(f"{name}_text"))

    both = parsed(old, "old").join(parsed(new, "new"), F.col("old_id") == F.col("new_id"), "full")
    before, after = _members("old"), _members("new")
    differing = F.array_compact(F.array(*[F.when(~before[f].eqNullSafe(after[f]), F.lit(f)) for f in sorted(before)]))
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed").when(F.size(differing) > 0, "changed")
    rows = both.withColumn("change", change).where("change is not null")
    return rows.select(F.coalesce("new_id", "old_id").alias("company_id"), "change",
                       F.when(F.col("change") == "changed", differing).alias("changed_fields"), F.col("new_text").alias("fields_to_update"))


def _plain_number(c: Column) -> Column:
    """A number as text without trailing zeros; NULL counts as 0."""
    return F.regexp_replace(F.coalesce(c.cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).cast("string"), r"\.?0+$", "")


def _domain_list(c: Column) -> Column:
    """Domains in lower case, each once and in order, joined by commas; NULL if there are none."""
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(F.transform(F.array_compact(c), F.lower))), ","), F.lit(""))


def sync_drift(sync: DataFrame, companies: DataFrame) -> DataFrame:
    """Every member in which a helpdesk company differs from its update document: ``company_id``, ``field``, both values as text."""
    sent = sync.select(F.col("company_id").alias("_id"), F.from_json("fields_to_update", DOCUMENT).alias("d"))
    both, custom = companies.join(sent, F.col("company_id") == F.col("_id")), _members("d")
    pairs = {"domains": (_domain_list(custom["domains"]), _domain_list(F.col("company_domains")))}
    pairs["renewal_date"] = custom["renewal_date"], F.col("company_renewal_date").cast("string")
    pairs |= {f: (custom[f], F.col(c).cast("string")) for f, c in (TEXT_FIELDS | DATE_FIELDS).items()}
    pairs |= {f: (_plain_number(custom[f]), _plain_number(F.col(c))) for f, c in NUMBER_FIELDS.items()}
    listed = F.array(*[F.struct(F.lit(f).alias("field"), a.alias("crm_value"), b.alias("helpdesk_value")) for f, (a, b) in pairs.items()])
    return both.select("company_id", F.inline(listed)).where("not crm_value <=> helpdesk_value")
