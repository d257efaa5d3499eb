"""Plan checks: models stay on built-in expressions, avoid cartesian products and prune scans."""

import pytest

from supportlake.plans.model_set import ModelSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("model", ["tickets", "companies", "accounts", "ticket_details", "company_domains", "company_sync"])
def test_no_python_and_no_cartesian(spark, data_root, model):
    plan = _plan(getattr(ModelSet(spark, f"{data_root}/sf0.001"), model))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_latest_row_limits_before_the_shuffle(spark, data_root):
    plan = _plan(ModelSet(spark, f"{data_root}/sf0.001").tickets)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    from supportlake.plans import reports

    m = ModelSet(spark, f"{data_root}/sf0.001")
    plan = _plan(reports.distinct_requesters_per_company(m.raw("fd_tickets_raw")))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "company_id" in read_schema and "requester_id" in read_schema and "subject" not in read_schema


def test_name_pieces_are_not_gathered_in_the_driver(spark):
    from supportlake.plans.matching import near_names

    left, right = spark.createDataFrame([("acme inc",)], "a string"), spark.createDataFrame([("acme inc.",)], "b string")
    assert "Broadcast" not in _plan(near_names(left, right, 2))


def test_copies_are_counted_without_moving_whole_rows(spark, data_root):
    from supportlake.plans.quality import duplicate_profile

    plan = _plan(duplicate_profile(ModelSet(spark, f"{data_root}/sf0.001").raw("fd_tickets_raw"), "fd_tickets_raw"))
    assert not [line for line in plan.split("\n") if "hashpartitioning" in line and "subject" in line]


def test_loads_are_replayed_without_moving_nested_columns(spark, data_root):
    from supportlake.plans import loads

    plan = _plan(loads.history_day_rows(ModelSet(spark, f"{data_root}/sf0.001").raw("fd_tickets_raw")))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "status#" in scan and "custom_fields#" not in scan and "stats#" not in scan


def test_json_text_is_rid_of_its_strings_once(spark):
    from supportlake.functions import is_json_object

    texts = spark.range(1).selectExpr("cast(id as string) as text")
    assert _plan(texts.select(is_json_object("text").alias("valid"))).count("regexp_replace(") == 1
