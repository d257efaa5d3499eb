"""All models of one data set, built lazily and shared between reports.

Reports reuse the same current-state tables; building them through one
``ModelSet`` keeps the plans identical (so Spark can reuse exchanges) and keeps
the run clock and link base in one place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supportlake.plans import crm, domains, helpdesk, sync, ticket_view
from supportlake.plans.ticket_view import DEFAULT_AS_OF
from supportlake.session import ensure_utc
from supportlake.sources.raw import read_raw


class ModelSet:
    """Current-state tables and derived models over the raw tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: str = DEFAULT_AS_OF,
        url_base: str = helpdesk.DEFAULT_TICKET_URL,
        raw_tables: dict[str, DataFrame] | None = None,
    ):
        ensure_utc(spark)
        self.raw_tables = dict(raw_tables or {})
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.url_base = url_base

    def raw(self, table: str) -> DataFrame:
        """The raw table ``table``: a given frame, else the Parquet table in ``data_dir``."""
        if table in self.raw_tables:
            return self.raw_tables[table]
        return read_raw(self.spark, self.data_dir, table)

    @cached_property
    def agents(self) -> DataFrame:
        return helpdesk.agents(self.raw("fd_agents_raw"))

    @cached_property
    def groups(self) -> DataFrame:
        return helpdesk.groups(self.raw("fd_groups_raw"))

    @cached_property
    def contacts(self) -> DataFrame:
        return helpdesk.contacts(self.raw("fd_contacts_raw"))

    @cached_property
    def ticket_fields(self) -> DataFrame:
        return helpdesk.ticket_fields(self.raw("fd_ticket_fields_raw"))

    @cached_property
    def companies(self) -> DataFrame:
        return helpdesk.companies(self.raw("fd_companies_raw"))

    @cached_property
    def tickets(self) -> DataFrame:
        return helpdesk.tickets(self.raw("fd_tickets_raw"), self.url_base)

    @cached_property
    def managed(self) -> DataFrame:
        return crm.managed_customers(self.raw("sf_managed_customers_raw"))

    @cached_property
    def unmanaged(self) -> DataFrame:
        return crm.unmanaged_customers(self.raw("sf_unmanaged_customers_raw"))

    @cached_property
    def prospects(self) -> DataFrame:
        return crm.prospects(self.raw("sf_prospects_raw"))

    @cached_property
    def crm_contacts(self) -> DataFrame:
        return crm.crm_contacts(self.raw("sf_contacts_raw"))

    @cached_property
    def accounts(self) -> DataFrame:
        return crm.accounts(self.managed, self.unmanaged, self.prospects)

    @cached_property
    def detail_rows(self) -> DataFrame:
        return ticket_view.detail_rows(
            self.tickets, self.companies, self.agents, self.groups, self.ticket_fields, self.as_of
        )

    @cached_property
    def ticket_details(self) -> DataFrame:
        return self.detail_rows.select(*ticket_view.DETAIL_COLUMNS)

    @cached_property
    def decoded(self) -> DataFrame:
        return ticket_view.ticket_status_decoding(self.tickets, self.ticket_fields)

    @cached_property
    def company_domains(self) -> DataFrame:
        return domains.company_domains(self.companies, self.contacts, self.accounts, self.crm_contacts)

    @cached_property
    def company_sync(self) -> DataFrame:
        return sync.company_sync(self.companies, self.accounts, self.company_domains)

    @cached_property
    def active_company_sync(self) -> DataFrame:
        return sync.active_company_sync(self.company_sync, self.ticket_details, self.as_of)
