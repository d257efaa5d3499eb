"""The scheduled run writes every table once, with the same rows as the standalone jobs."""

from supportlake.plans import jobs
from supportlake.plans.model_set import ModelSet
from supportlake.plans.refresh import run_transforms

STEP_ONE = {
    "fd_agents", "fd_companies", "fd_contacts", "fd_groups", "fd_ticket_fields", "fd_tickets",
    "sf_managed_customers", "sf_unmanaged_customers", "sf_prospects", "sf_contacts",
}


def test_refresh_reports_each_table_once(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    report = run_transforms(spark, ModelSet(spark, data), f"{scratch}/tables").collect()
    by_name = {r.table_name: (r.step, r.rows) for r in report}
    assert len(by_name) == len(report)
    assert {n for n, (step, _) in by_name.items() if step == 1} == STEP_ONE
    assert by_name["sf_accounts"][0] == 2 and by_name["fd_tickets_history"][0] == 3
    assert by_name["fd_tickets"][1] == jobs.tickets_current(spark, data).count()
    assert by_name["sf_accounts"][1] == jobs.accounts(spark, data).count()
    assert by_name["fd_company_webhook"][1] == jobs.company_sync(spark, data).count()
    assert by_name["fd_tickets_history"][1] == jobs.ticket_history(spark, data).count()
