"""Every job that ships a DuckDB statement agrees with it on the sf0.01 tables."""

import os

import pytest

from chainlens.plans import jobs
from chainlens.plans.oracles import oracle_queries
from tests.oracle_compare import compare

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_statement(spark, data_dir, name, folder):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, f"{name}_job")(spark, tables_dir)
    problem = compare(df, tables_dir, SQL[name])
    assert problem == "", problem
