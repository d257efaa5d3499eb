"""Escalation risk: learn from finished tickets which open tickets are likely to escalate.

Features come from the current ticket and its company: priority code, type,
platform, account type, assigned team, linked tickets, tag count, whether a
task is linked, and the company's ARR, band and risk: all known when the
ticket is raised, so finished and open tickets are described alike. A logistic regression (``pyspark.ml``) is trained on
resolved and closed tickets, with a deterministic hash split holding out a
share of them to measure accuracy, and scores every open ticket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.plans.ticket_view import DEFAULT_AS_OF

CATEGORICAL = ("ticket_type", "ticket_platform", "ticket_account_type", "ticket_assigned_team", "company_band")
NUMERIC = ("priority_code", "linked", "tag_count", "has_task", "company_arr_k", "company_risk")


def features(tickets: DataFrame, companies: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One feature row per current ticket, with ``label`` (escalated) and ``finished``."""
    comp = companies.select(
        F.col("company_id").alias("ticket_company_id"), "company_arr", "company_risk_rating", "company_band"
    )
    t = tickets.join(comp, "ticket_company_id", "left")
    return t.select(
        "ticket_id",
        "ticket_company_id",
        F.col("ticket_is_escalated").cast("double").alias("label"),
        # A ticket without a status is not finished: it is scored, not learned from.
        F.coalesce(F.col("ticket_status").isin("4", "5"), F.lit(False)).alias("finished"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("ticket_priority").try_cast("double"), F.lit(0.0)).alias("priority_code"),
        F.coalesce(F.col("ticket_associated_count").cast("double"), F.lit(0.0)).alias("linked"),
        F.coalesce(F.size("ticket_tags"), F.lit(0)).cast("double").alias("tag_count"),
        F.col("ticket_clickup_task_id").isNotNull().cast("double").alias("has_task"),
        F.coalesce(F.col("company_arr").cast("double") / 1000.0, F.lit(0.0)).alias("company_arr_k"),
        F.coalesce(F.col("company_risk_rating").cast("double"), F.lit(0.0)).alias("company_risk"),
    )


def risk_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """A logistic regression of ``label`` on one-hot coded and plain columns."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + list(numeric), outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.1, standardization=True)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def held_out(df: DataFrame, share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic ``(train, test)`` split by a hash of the ticket id."""
    bucket = F.abs(F.xxhash64("ticket_id")) % 100
    return df.where(bucket >= share), df.where(bucket < share)


def train(feats: DataFrame):
    """Fit the pipeline on finished tickets; returns ``(model, held-out AUC or None)``."""
    done = feats.where(F.col("finished"))
    fit_on, test = held_out(done)
    model = risk_pipeline(CATEGORICAL, NUMERIC).fit(fit_on)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def score_open_tickets(tickets: DataFrame, companies: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(ticket_id, company_id, escalation_probability, predicted, model_auc)`` for every open ticket."""
    feats = features(tickets, companies, as_of).cache()
    model, auc = train(feats)
    scored = model.transform(feats.where(~F.col("finished")))
    return scored.select(
        "ticket_id",
        F.col("ticket_company_id").alias("company_id"),
        vector_to_array("probability")[1].alias("escalation_probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
        F.lit(auc).cast("double").alias("model_auc"),
    )
