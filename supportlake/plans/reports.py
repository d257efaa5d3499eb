"""Operational reports over the current-state tables and the loaded versions.

Every report is an aggregation Spark can combine partially before the
shuffle, so a company or agent holding a large share of tickets does not end
up as one oversized task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import as_of_date, as_of_instant, name_key, normalize_id
from supportlake.plans.crm import MANAGED, UNMANAGED
from supportlake.plans.ticket_view import DEFAULT_AS_OF
from supportlake.plans.versions import ticket_versions, with_previous

FINISHED_CODES = ("4", "5")
HIGH_PRIORITY_CODES = ("3", "4")
URGENT_CODE = "4"


def _open(c: str = "ticket_status"):
    return F.coalesce(~F.col(c).isin(*FINISHED_CODES), F.lit(False))


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _hours(later: str, earlier: str):
    return (F.unix_timestamp(later) - F.unix_timestamp(earlier)) / F.lit(3600.0)


def _month(c: str):
    return F.trunc(F.col(c), "month").cast("date")


def business_email_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with a business e-mail address (blocked free-mail and vendor domains excluded)."""
    from supportlake.functions import is_business_email

    return contacts.where(is_business_email("contact_email")).select("contact_id", "contact_email")


def customer_segment_moves(managed_raw: DataFrame, unmanaged_raw: DataFrame) -> DataFrame:
    """Accounts seen in both customer extracts, with load counts and their latest segment."""
    def loads(raw: DataFrame, rank: int) -> DataFrame:
        return raw.select(
            F.when(~F.col("id").isin("null", "nan"), F.col("id")).alias("account_id"),
            F.col("inserted_time"),
            F.lit(rank).alias("_seg"),
        ).where(F.col("account_id").isNotNull())

    both = loads(managed_raw, 0).unionByName(loads(unmanaged_raw, 1))
    agg = both.groupBy("account_id").agg(
        F.countDistinct(F.when(F.col("_seg") == 0, F.col("inserted_time"))).alias("managed_loads"),
        F.countDistinct(F.when(F.col("_seg") == 1, F.col("inserted_time"))).alias("unmanaged_loads"),
        F.max(F.struct("inserted_time", "_seg")).alias("_latest"),
    )
    return agg.where((F.col("managed_loads") > 0) & (F.col("unmanaged_loads") > 0)).select(
        "account_id",
        "managed_loads",
        "unmanaged_loads",
        F.when(F.col("_latest._seg") == 1, F.lit(UNMANAGED)).otherwise(F.lit(MANAGED)).alias("latest_segment"),
    )


def prospect_bookings_by_stage(prospects: DataFrame) -> DataFrame:
    """Open pipeline per prospect account stage and deal band."""
    return prospects.groupBy(
        F.col("sf_prospects_account_stage").alias("account_stage"), F.col("sf_prospects_band").alias("band")
    ).agg(
        F.count("*").alias("opportunities"),
        F.coalesce(F.sum("sf_prospects_arr"), F.lit(0)).cast("decimal(20,1)").alias("bookings"),
        F.countDistinct(name_key("sf_prospects_account_name")).alias("accounts"),
    )


def managed_book_by_owner(managed: DataFrame) -> DataFrame:
    """Each success owner's book: accounts, total ARR, mean risk and past customers."""
    return managed.groupBy(F.col("sf_managed_customer_csm").alias("csm")).agg(
        F.count("*").alias("accounts"),
        F.sum("sf_managed_customer_arr").cast("decimal(20,1)").alias("total_arr"),
        F.avg(F.col("sf_managed_customer_risk_rating").cast("double")).alias("mean_risk"),
        _count_if(F.col("sf_managed_customer_account_stage") == "Past Customer").alias("past_customers"),
    )


def account_arr_by_type_and_band(accounts: DataFrame) -> DataFrame:
    """Recurring revenue and account counts per account type and band."""
    return accounts.groupBy("account_type", "band").agg(
        F.count("*").alias("accounts"),
        F.sum("arr").cast("decimal(20,1)").alias("total_arr"),
        F.avg(F.col("risk_rating").cast("double")).alias("mean_risk"),
    )


def orphan_ticket_references(
    tickets: DataFrame, companies: DataFrame, agents: DataFrame, groups: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Per reference kind, tickets pointing at ids no current table holds (always four rows)."""
    holders = {"company": companies, "agent": agents, "group": groups, "contact": contacts}
    known = reduce(DataFrame.unionByName, [
        df.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("ref")) for kind, df in holders.items()
    ])
    # One pass over the tickets gives all four references; each id is counted before it is looked up.
    refs = tickets.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"ticket_{kind}_id").alias("ref")) for kind in holders
    ])).alias("r")).select("r.*").where("ref is not null")
    missing = refs.groupBy("kind", "ref").agg(F.count("*").alias("n")).join(known, ["kind", "ref"], "left_anti")
    counts = missing.groupBy("kind").agg(F.sum("n").alias("orphan_tickets"), F.count("*").alias("missing_ids"))
    kinds = tickets.sparkSession.createDataFrame([(kind,) for kind in holders], "kind string")
    return kinds.join(counts, "kind", "left").fillna(0, ["orphan_tickets", "missing_ids"])


def unmatched_companies(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Helpdesk companies without a same-named CRM account, and accounts without a company."""
    comp = companies.select("company_id", "company_name").withColumn("_name", name_key("company_name"))
    acct = accounts.select("account_id", "account_name").withColumn("_name", name_key("account_name"))
    left = comp.join(acct.select("_name").where(F.col("_name").isNotNull()), "_name", "left_anti").select(
        F.lit("company").alias("side"), F.col("company_id").alias("record_id"), F.col("company_name").alias("name")
    )
    right = acct.join(comp.select("_name").where(F.col("_name").isNotNull()), "_name", "left_anti").select(
        F.lit("account").alias("side"), F.col("account_id").alias("record_id"), F.col("account_name").alias("name")
    )
    return left.unionByName(right)


def renewals_with_open_tickets(accounts: DataFrame, details: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Customer accounts renewing within ``days`` days of the run, with their open ticket count."""
    start = as_of_date(as_of)
    acct = accounts.where(
        F.col("account_type").isin(MANAGED, UNMANAGED)
        & (F.col("renewal_date") >= start)
        & (F.col("renewal_date") <= F.date_add(start, days))
    ).withColumn("_name", name_key("account_name"))
    open_rows = details.where(F.coalesce(~F.lower("status").isin("closed", "resolved"), F.lit(False)))
    counts = open_rows.groupBy(name_key("company_name").alias("_name")).agg(F.count("*").alias("_open"))
    return acct.join(counts, "_name", "left").select(
        "account_id", "account_name", "renewal_date", "arr", "risk_rating",
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_tickets"),
    )


def customer_health(sync: DataFrame, tickets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One line per synced company: CRM value and risk beside its helpdesk load."""
    now = as_of_instant(as_of)
    is_open = _open()
    per_company = tickets.groupBy(F.col("ticket_company_id").alias("company_id")).agg(
        _count_if(is_open).alias("open_tickets"),
        _count_if(is_open & F.col("ticket_is_escalated")).alias("escalated_open"),
        _count_if(
            (F.col("ticket_created_at") >= now - F.expr("INTERVAL 90 DAYS")) & (F.col("ticket_created_at") < now)
        ).alias("tickets_90d"),
    )
    j = sync.select("company_id", "arr", "risk_rating").join(per_company, "company_id", "left")
    return j.select(
        "company_id", "arr", "risk_rating",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("open_tickets", "escalated_open", "tickets_90d")],
    )


def company_churn_signals(
    sync: DataFrame, tickets: DataFrame, reopened: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """One line per synced company for churn reviews: recent ticket pressure beside ARR, risk and renewal.

    Counts tickets created in the 30 and 90 days before the run, escalated
    tickets among the last 90 days', open tickets and current tickets that were
    ever reopened after being resolved or closed; ``days_to_renewal`` is
    negative once the renewal date has passed.

    The reopen flag joins on the ticket id before the company aggregation, so
    the per-company counts come from one partial-then-final aggregation and a
    company holding many tickets never gathers its rows in one task.
    """
    now = as_of_instant(as_of)

    def created_within(days: int):
        return (F.col("ticket_created_at") >= now - F.expr(f"INTERVAL {days} DAYS")) & (F.col("ticket_created_at") < now)

    flagged = tickets.join(
        reopened.select("ticket_id", F.lit(True).alias("_reopened")).distinct(), "ticket_id", "left"
    )
    per_company = flagged.groupBy(F.col("ticket_company_id").alias("company_id")).agg(
        _count_if(created_within(30)).alias("tickets_30d"),
        _count_if(created_within(90)).alias("tickets_90d"),
        _count_if(created_within(90) & F.col("ticket_is_escalated")).alias("escalated_90d"),
        _count_if(_open()).alias("open_tickets"),
        _count_if(F.col("_reopened")).alias("reopened_tickets"),
    )
    counts = ("tickets_30d", "tickets_90d", "escalated_90d", "open_tickets", "reopened_tickets")
    j = sync.select("company_id", "company_name", "account_type", "arr", "risk_rating", "renewal_date").join(
        per_company, "company_id", "left"
    )
    return j.select(
        "company_id", "company_name", "account_type", "arr", "risk_rating", "renewal_date",
        F.datediff("renewal_date", as_of_date(as_of)).alias("days_to_renewal"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
    )


def sla_breaches_by_company(tickets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per company, current tickets that missed their resolution due time."""
    t = tickets.where(F.col("ticket_due_by").isNotNull())
    done = F.coalesce(F.col("ticket_resolved_at"), as_of_instant(as_of))
    return (
        t.groupBy(F.col("ticket_company_id").alias("company_id"))
        .agg(F.count("*").alias("tickets"), _count_if(done > F.col("ticket_due_by")).alias("breached"))
        .withColumn("breach_rate", F.col("breached") / F.col("tickets"))
    )


def company_ticket_volume_monthly(tickets: DataFrame) -> DataFrame:
    """Tickets created per company per month, escalated and high-priority counts."""
    t = tickets.where(F.col("ticket_created_at").isNotNull())
    return t.groupBy(
        F.col("ticket_company_id").alias("company_id"), _month("ticket_created_at").alias("month")
    ).agg(
        F.count("*").alias("created"),
        _count_if(F.col("ticket_is_escalated")).alias("escalated"),
        _count_if(F.col("ticket_priority").isin(*HIGH_PRIORITY_CODES)).alias("high_priority"),
    )


def agent_open_workload(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Each agent's open tickets, urgent ones and the oldest still open."""
    t = tickets.where(_open())
    w = t.groupBy(F.col("ticket_agent_id").alias("agent_id")).agg(
        F.count("*").alias("open_tickets"),
        _count_if(F.col("ticket_priority") == URGENT_CODE).alias("urgent_open"),
        F.min("ticket_created_at").alias("oldest_open_created_at"),
    )
    return w.join(agents.select("agent_id", "agent_name"), "agent_id", "left").select(
        "agent_id", "agent_name", "open_tickets", "urgent_open", "oldest_open_created_at"
    )


def first_response_hours_by_group(responses: DataFrame, groups: DataFrame) -> DataFrame:
    """Mean hours from creation to first agent response, per group."""
    t = responses.where(
        F.col("ticket_created_at").isNotNull()
        & F.col("first_responded_at").isNotNull()
        & (F.col("first_responded_at") >= F.col("ticket_created_at"))
    )
    g = t.groupBy(F.col("ticket_group_id").alias("group_id")).agg(
        F.count("*").alias("responded"), F.avg(_hours("first_responded_at", "ticket_created_at")).alias("mean_hours")
    )
    return g.join(groups.select("group_id", "group_name"), "group_id", "left").select(
        "group_id", "group_name", "responded", "mean_hours"
    )


def tag_counts_monthly(tickets: DataFrame) -> DataFrame:
    """Tickets carrying each tag, per month of ticket creation."""
    t = tickets.where(F.col("ticket_created_at").isNotNull()).select(
        "ticket_id", _month("ticket_created_at").alias("month"), F.explode(F.array_distinct("ticket_tags")).alias("tag")
    ).where(F.col("tag").isNotNull())
    return t.groupBy("tag", "month").agg(F.count("*").alias("tickets"))


def top_companies_by_open_tickets(tickets: DataFrame, companies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most open tickets; ties by company id."""
    t = tickets.where(_open() & F.col("ticket_company_id").isNotNull())
    counts = t.groupBy(F.col("ticket_company_id").alias("company_id")).agg(F.count("*").alias("open_tickets"))
    top = counts.orderBy(F.desc("open_tickets"), F.asc("company_id")).limit(k)
    top = top.join(companies.select("company_id", "company_name"), "company_id", "left")
    w = Window.orderBy(F.desc("open_tickets"), F.asc("company_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company_id", "company_name", "open_tickets"
    )


def escalation_rate_by_platform(tickets: DataFrame) -> DataFrame:
    """Share of current tickets escalated, per reported platform."""
    return (
        tickets.groupBy(F.col("ticket_platform").alias("platform"))
        .agg(F.count("*").alias("tickets"), _count_if(F.col("ticket_is_escalated")).alias("escalated"))
        .withColumn("escalation_rate", F.col("escalated") / F.col("tickets"))
    )


def resolution_time_percentiles(decoded: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile hours from creation to resolution, per priority.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a dominant priority costs no extra memory.
    """
    t = decoded.where(
        F.col("ticket_created_at").isNotNull()
        & F.col("ticket_resolved_at").isNotNull()
        & (F.col("ticket_resolved_at") >= F.col("ticket_created_at"))
    ).withColumn("_h", _hours("ticket_resolved_at", "ticket_created_at"))
    return t.groupBy("priority").agg(
        F.count("*").alias("tickets"),
        F.percentile_approx("_h", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("_h", 0.9, accuracy).alias("p90_hours"),
    )


def distinct_requesters_per_company(raw_tickets: DataFrame) -> DataFrame:
    """Distinct requesting contacts per company over every loaded ticket row.

    Pairs are made distinct and counted: a sketch is off by more than its bound for companies of few contacts.
    """
    r = raw_tickets.select(
        normalize_id("company_id").alias("company_id"), normalize_id("requester_id").alias("requester")
    ).where(F.col("company_id").isNotNull() & F.col("requester").isNotNull())
    counts = r.distinct().groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("company_id", F.col("n").cast("double").alias("approx_requesters"))


def ticket_status_transitions(raw_tickets: DataFrame) -> DataFrame:
    """Counts of each status change between consecutive versions of a ticket."""
    v = with_previous(ticket_versions(raw_tickets))
    ch = v.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    return ch.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count("*").alias("transitions"), F.countDistinct("ticket_id").alias("tickets")
    )


def reopened_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Tickets resolved or closed and later reopened, with when each first happened."""
    fin = F.col("status").isin(*FINISHED_CODES)
    prev_fin = F.coalesce(F.col("prev_status").isin(*FINISHED_CODES), F.lit(False))
    so_far = Window.partitionBy("ticket_id").orderBy("updated")
    v = with_previous(ticket_versions(raw_tickets)).withColumn("_finished", F.min(F.when(fin, F.col("updated"))).over(so_far))
    return v.groupBy("ticket_id").agg(
        F.min("_finished").alias("first_finished_at"),
        F.min(F.when(~fin & F.col("_finished").isNotNull(), F.col("updated"))).alias("reopened_at"),
        _count_if(~fin & prev_fin).alias("reopen_count"),
    ).where(F.col("reopen_count") > 0)


def ticket_backlog_by_day(raw_tickets: DataFrame, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """Tickets in each status at the end of every day from ``start`` to ``end``.

    Each change of a ticket's end-of-day state adds one to the new status and
    removes one from the old; a running sum over days per status gives the
    backlog. Work grows with the number of versions, not tickets times days.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    v = ticket_versions(raw_tickets).withColumn("day", F.to_date("updated"))
    # The state at the end of a day is the day's last version.
    daily = v.groupBy("ticket_id", "day").agg(F.max(F.struct("updated", "status")).alias("_last"))
    daily = daily.select("ticket_id", "day", F.col("_last.status").alias("status")).where(F.col("day") <= e)
    w = Window.partitionBy("ticket_id").orderBy("day")
    daily = daily.withColumn("prev", F.lag("status").over(w)).withColumn("_d", F.greatest("day", s))
    plus = daily.select(F.col("_d").alias("day"), "status", F.lit(1).alias("delta"))
    minus = daily.where(F.col("prev").isNotNull()).select(F.col("_d").alias("day"), F.col("prev").alias("status"), F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).groupBy("status", "day").agg(F.sum("delta").alias("delta"))
    spine = deltas.select("status").distinct().select("status", F.explode(F.sequence(s, e)).alias("day"))
    filled = spine.join(deltas, ["status", "day"], "left").fillna(0, ["delta"])
    running = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.withColumn("tickets", F.sum("delta").over(running).cast("long"))
    return out.where(F.col("tickets") > 0).select("day", "status", "tickets")
