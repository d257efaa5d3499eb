"""Every job with reference SQL returns exactly the rows the SQL states.

Run over the ``odd`` tables (NULLs, null texts, repeated rows and keys) and the
smallest scale.
"""

import pytest

from compare import assert_same_rows, duckdb_for
from supportlake.plans import jobs
from supportlake.plans.oracles import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables_match_reference_sql(spark, data_root, name):
    data = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, data), duckdb_for(data), SQL[name])


@pytest.mark.parametrize("name", ["ticket_details", "company_sync", "accounts", "ticket_history_days", "company_domains"])
def test_small_scale_matches_reference_sql(spark, data_root, name):
    data = f"{data_root}/sf0.001"
    assert_same_rows(getattr(jobs, name)(spark, data), duckdb_for(data), SQL[name])
