"""Churn risk: learn from past CRM snapshots which current customers are likely to leave.

A customer churns when the next snapshot no longer shows it as a customer. Each snapshot is described by what was known
on its day: the account's own record, and the helpdesk tickets that had been loaded by then. The model is tested on the
newest change between snapshots after learning from the older ones, then learns from all of them.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import name_key, normalize_id, null_sentinels, number_or_zero, parse_day, parse_instant, parse_load_stamp
from supportlake.plans.escalation import risk_pipeline
from supportlake.plans.revenue import snapshot_accounts, snapshots
from supportlake.session import ensure_checkpoint_dir

CATEGORICAL = ("band", "stage_detail")
NUMERIC = ("revenue_k", "risk", "owned", "days_to_renewal", "years_won", "tickets", "escalated")

#: Days before a snapshot whose tickets describe it.
RECENT = 90


def recent_tickets(raw_tickets: DataFrame, days: DataFrame) -> DataFrame:
    """``company_id``, ``snapshot``, ``tickets``, ``escalated``: tickets of the last 90 days that were loaded by each snapshot."""
    escalated = F.col("is_escalated").isin("1", "true")
    rows = raw_tickets.select(normalize_id("id").alias("ticket_id"), normalize_id("company_id").alias("company_id"), escalated.alias("is_escalated"),
                              F.to_date(parse_instant("created_at")).alias("created"), F.to_date(parse_load_stamp("inserted_time")).alias("loaded"))
    tickets = rows.where("ticket_id is not null and company_id is not null").groupBy("ticket_id", "company_id").agg(
        F.min("created").alias("created"), F.min("loaded").alias("loaded"), F.min(F.when(F.col("is_escalated"), F.col("loaded"))).alias("escalated"))
    listed = days.agg(F.collect_list(F.struct("snapshot", "snapshot_date"))).scalar()  # one entry per day with a load
    tickets = tickets.withColumn("days", listed)
    seen = F.filter("days", lambda d: d["snapshot_date"].between(F.greatest("created", "loaded"), F.date_add("created", RECENT)))
    return tickets.select("company_id", "escalated", F.explode(seen).alias("d")).groupBy("company_id", F.col("d.snapshot").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("escalated") <= F.col("d.snapshot_date")).alias("escalated"))


def customer_snapshots(managed: DataFrame, unmanaged: DataFrame, raw_tickets: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per customer and snapshot with its features and ``label``: 1 if it is gone in the next one, NULL in the last."""
    days = snapshots(managed, unmanaged)
    rows = snapshot_accounts(managed, unmanaged).where(F.col("account_stage__c") == "Customer").join(days, "snapshot_date")
    named = companies.select("company_id", name_key("company_name").alias("_name"))
    load = recent_tickets(raw_tickets, days).join(named, "company_id").groupBy("_name", "snapshot").agg(
        F.sum("tickets").alias("tickets"), F.sum("escalated").alias("escalated"))
    rows = rows.withColumn("_name", name_key("name")).join(load, ["_name", "snapshot"], "left")
    stays = rows.select("account_id", (F.col("snapshot") - 1).alias("snapshot"), F.lit(0.0).alias("stays"))
    rows = rows.join(stays, ["account_id", "snapshot"], "left")
    last = days.agg(F.max("snapshot")).scalar()

    def days_from(column: str):
        return F.coalesce(F.datediff(parse_day(null_sentinels(column)), "snapshot_date"), F.lit(0)).cast("double")

    return rows.select(
        "account_id", "snapshot", F.when(F.col("snapshot") < last, F.coalesce("stays", F.lit(1.0))).alias("label"),
        F.coalesce(null_sentinels("band__c"), F.lit("none")).alias("band"),
        F.coalesce(null_sentinels("account_stage_detail__c"), F.lit("none")).alias("stage_detail"),
        (F.col("revenue").cast("double") / 1000).alias("revenue_k"),
        F.coalesce(number_or_zero("risk_rating__c", "double"), F.lit(0.0)).alias("risk"),
        F.col("_managed").cast("double").alias("owned"),
        F.greatest(F.least(days_from("global_renewal_date__c"), F.lit(730.0)), F.lit(-730.0)).alias("days_to_renewal"),
        (-days_from("customer_won_date__c") / 365).alias("years_won"),
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("tickets", "escalated")],
    )


def score_customers(managed: DataFrame, unmanaged: DataFrame, raw_tickets: DataFrame, companies: DataFrame) -> DataFrame:
    """``account_id``, ``churn_probability`` and ``model_auc`` for every customer of the newest snapshot.

    ``model_auc`` is the accuracy on the newest change between snapshots, by a model that did not see it; NULL if there
    are fewer than three snapshots or nobody churned. Without an earlier snapshot to learn from, probabilities are NULL.
    """
    ensure_checkpoint_dir(managed.sparkSession)
    rows = customer_snapshots(managed, unmanaged, raw_tickets, companies).checkpoint()
    known, current = rows.where("label is not null"), rows.where("label is null")
    newest = known.agg(F.max("snapshot")).first()[0]
    if newest is None:
        none = F.lit(None).cast("double")
        return current.select("account_id", none.alias("churn_probability"), none.alias("model_auc"))
    pipeline, auc = risk_pipeline(CATEGORICAL, NUMERIC), None
    past, test = known.where(F.col("snapshot") < newest), known.where(F.col("snapshot") == newest)
    if not past.isEmpty() and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(pipeline.fit(past).transform(test))
    scored = pipeline.fit(known).transform(current)
    return scored.select("account_id", vector_to_array("probability")[1].alias("churn_probability"), F.lit(auc).cast("double").alias("model_auc"))
