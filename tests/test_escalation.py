"""The escalation-risk model: held-out accuracy on built tickets, and one score per open ticket."""

import random

from pyspark.sql import functions as F

from supportlake.plans import jobs
from supportlake.plans.escalation import features, score_open_tickets, train

TICKETS = (
    "ticket_id string, ticket_company_id string, ticket_is_escalated boolean, ticket_status string, "
    "ticket_type string, ticket_platform string, ticket_account_type string, ticket_assigned_team string, "
    "ticket_priority string, ticket_associated_count int, ticket_tags array<string>, ticket_clickup_task_id string"
)
COMPANIES = "company_id string, company_arr double, company_risk_rating string, company_band string"


def _built(spark, n=800, seed=3):
    # Made-up tickets for the test: urgent and high-risk tickets escalate far more often.
    rnd = random.Random(seed)
    companies = [(f"c{i}", rnd.choice([None, 5000.0, 80000.0]), rnd.choice([None, "1", "3", "5"]), rnd.choice([None, "A", "B"]))
                 for i in range(20)]
    risk = {c[0]: int(c[2] or 0) for c in companies}
    rows = []
    for i in range(n):
        company = rnd.choice(companies)[0]
        priority = rnd.choice(["1", "2", "3", "4"])
        p = 0.05 + 0.2 * (int(priority) - 1) + 0.04 * risk[company]
        escalated = rnd.random() < min(p, 0.95)
        status = rnd.choice(["4", "5", "4", "5", "2", None])
        rows.append((
            f"t{i:04d}", company, escalated, status, rnd.choice([None, "Bug", "Question"]),
            rnd.choice(["web", "mobile"]), rnd.choice(["managed", None]), None, priority,
            rnd.choice([None, 0, 2]), rnd.choice([None, [], ["a"], ["a", "b"]]), rnd.choice([None, "task"]),
        ))
    return spark.createDataFrame(rows, TICKETS), spark.createDataFrame(companies, COMPANIES)


def test_held_out_auc_beats_chance_clearly(spark):
    tickets, companies = _built(spark)
    _, auc = train(features(tickets, companies))
    assert auc is not None and auc > 0.75


def test_every_open_ticket_is_scored_once(spark):
    tickets, companies = _built(spark)
    scored = score_open_tickets(tickets, companies)
    finished = F.coalesce(F.col("ticket_status").isin("4", "5"), F.lit(False))
    open_ids = {r.ticket_id for r in tickets.where(~finished).collect()}
    got = [r.ticket_id for r in scored.collect()]
    assert sorted(got) == sorted(open_ids)
    bad = scored.where((F.col("escalation_probability") < 0) | (F.col("escalation_probability") > 1))
    assert bad.count() == 0
    by_priority = {
        r.ticket_priority: r.p
        for r in scored.join(tickets, "ticket_id").groupBy("ticket_priority").agg(F.avg("escalation_probability").alias("p")).collect()
    }
    assert by_priority["4"] > by_priority["1"]


def test_model_scores_the_open_tickets_of_the_odd_tables(spark, data_root):
    data = f"{data_root}/odd"
    scored = jobs.escalation_risk_model(spark, data)
    current = jobs.tickets_current(spark, data)
    open_count = current.where(F.coalesce(~F.col("ticket_status").isin("4", "5"), F.lit(True))).count()
    assert scored.count() == scored.select("ticket_id").distinct().count() == open_count
