"""Extract and stage: fetch each entity from its API, land it, stage it as a raw table.

Helpdesk entities are read with the ``link_paged`` source, CRM entities with
``cursor_paged``. Each load is landed under a stamped folder and staged as a
raw text table (a new version of the entity's raw store). Contacts and tickets
are incremental: the lookback filter is pushed into the first request.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions import BLOCKED_DOMAINS
from supportlake.plans.crm_objects import CUSTOMER_STAGES, PROSPECT_STAGES
from supportlake.sources import paged_api
from supportlake.sources.landing import LandingZone
from supportlake.sources.raw import RAW_COLUMNS
from supportlake.sources.store import VersionedTable

# Helpdesk endpoints: entity, API path, and the parameter that limits an incremental extract to recent updates.
HELPDESK_ENDPOINTS = (
    ("fd_agents", "/api/v2/agents?per_page=100", None),
    ("fd_companies", "/api/v2/companies?per_page=100", None),
    ("fd_contacts", "/api/v2/contacts?per_page=100", "_updated_since"),
    ("fd_groups", "/api/v2/groups?per_page=100", None),
    ("fd_tickets", "/api/v2/tickets?include=stats&per_page=100", "updated_since"),
    ("fd_ticket_fields", "/api/v2/ticket_fields?per_page=100", None),
)

# Tasks that read the pages of one extract side by side.
SLICES = 16

# The look-back of a first load. Without any, the helpdesk leaves out tickets created over 30 days ago.
EVERYTHING = "1970-01-01T00:00:00Z"

# Members that the CRM nests in a record, by raw column; contacts carry their account's name alone.
NESTED_FIELDS = {
    "cs_owner2__r": ("name",),
    "se_owner__r": ("name",),
    "account": ("name", "email_domain__c", "account_stage__c", "account_stage_detail__c"),
}


def _remote_query(entity: str, source: str, *conditions: str) -> tuple[str, str]:
    """The entity and a query for the fields of its raw table, from the remote object ``source``."""
    fields = []
    for column in RAW_COLUMNS[f"{entity}_raw"]:
        nested = ("name",) if source == "contact" else NESTED_FIELDS.get(column)
        if column in NESTED_FIELDS:
            fields += [f"{column}.{field}" for field in nested]
        elif column != "attributes":  # comes with every record
            fields.append(column)
    return entity, f"SELECT {', '.join(fields)} FROM {source} WHERE {' AND '.join(conditions)}"


def _one_of(field: str, values: tuple[str, ...]) -> str:
    return f"{field} IN ({', '.join(map(repr, values))})"


_IS_CUSTOMER = _one_of("account_stage__c", CUSTOMER_STAGES)

# CRM extracts: entity and remote query. The remote service applies the same rules as ``crm_objects`` does.
CRM_QUERIES = (
    _remote_query("sf_managed_customers", "account", _IS_CUSTOMER, "cs_owner2__r.name != null"),
    _remote_query("sf_unmanaged_customers", "account", _IS_CUSTOMER, "cs_owner2__r.name = null"),
    _remote_query("sf_prospects", "opportunity", _one_of("account.account_stage__c", PROSPECT_STAGES)),
    _remote_query("sf_contacts", "contact", "email != ''", *(f"(NOT email LIKE '%@{d}')" for d in BLOCKED_DOMAINS)),
)


def _ddl(columns) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def stage_load(
    spark: SparkSession, df: DataFrame, entity: str, stamp: str, zone: LandingZone, stage_root: str
) -> DataFrame:
    """Land one extract as ``<entity>_<stamp>`` and stage it as the entity's raw table version."""
    cols = list(RAW_COLUMNS[f"{entity}_raw"])
    zone.land(df.withColumn("inserted_time", F.lit(stamp)), entity, one_load=True)
    staged = zone.read_load(entity, stamp, cols)
    return VersionedTable(spark, f"{stage_root}/{entity}_raw").write(staged, stamp)


def _is_empty(spark: SparkSession, root: str) -> bool:
    stored = VersionedTable(spark, root).current()
    return stored is None or stored.isEmpty()


def extract_helpdesk(
    spark: SparkSession,
    base_url: str,
    transport: str,
    stamp: str,
    zone: LandingZone,
    stage_root: str,
    updated_since: str | None = None,
    auth: dict | None = None,
    tables: str | None = None,
) -> dict[str, DataFrame]:
    """Fetch, land and stage the six helpdesk entities; returns the staged raw tables.

    ``tables`` is the folder of the current-state tables that the extract will update. Contacts or tickets whose
    table there is missing or empty are fetched from the beginning, whatever ``updated_since`` says.
    """
    paged_api.register(spark)
    out = {}
    for entity, path, since in HELPDESK_ENDPOINTS:
        reader = (
            spark.read.format("link_paged")
            .schema(_ddl(RAW_COLUMNS[f"{entity}_raw"]))
            .option("urls", json.dumps([base_url.rstrip("/") + path]))
            .option("transport", transport)
            .option("since_parameter", since or "")
            .option("slices", SLICES)
            .options(**(auth or {}))
        )
        df = reader.load()
        start = EVERYTHING if since and tables and _is_empty(spark, f"{tables}/{entity}") else updated_since
        if since and start:
            df = df.where(F.col("updated_at") >= F.lit(start))
        out[f"{entity}_raw"] = stage_load(spark, df, entity, stamp, zone, stage_root)
    return out


def extract_crm(
    spark: SparkSession,
    base_url: str,
    transport: str,
    stamp: str,
    zone: LandingZone,
    stage_root: str,
    auth: dict | None = None,
) -> dict[str, DataFrame]:
    """Run, land and stage the four CRM queries; returns the staged raw tables."""
    paged_api.register(spark)
    out = {}
    for entity, soql in CRM_QUERIES:
        df = (
            spark.read.format("cursor_paged")
            .schema(_ddl(RAW_COLUMNS[f"{entity}_raw"]))
            .option("urls", json.dumps([paged_api.soql_url(base_url, soql)]))
            .option("base_url", base_url.rstrip("/"))
            .option("slices", SLICES)
            .option("transport", transport)
            .options(**(auth or {}))
            .load()
        )
        out[f"{entity}_raw"] = stage_load(spark, df, entity, stamp, zone, stage_root)
    return out


def staging_summary(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows staged per raw table (one load each); an empty load reports 0 rows and no file."""
    out = None
    for name, df in staged.items():
        part = df.agg(
            F.max("file").alias("file"), F.max("inserted_time").alias("inserted_time"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), "file", "inserted_time", F.col("rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
