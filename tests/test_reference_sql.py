"""Every job that has a DuckDB statement returns the same rows as that statement.

The statements live beside the jobs as ``<job name>.sql``; DuckDB runs them over
the same Parquet files, so this compares two independent engines.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from supportlens import jobs
from supportlens.reference_sql import job_names_with_sql, reference_sql

NAMES = job_names_with_sql()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_scale(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(result, sf001, reference_sql(name)) > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert_same_rows(result, odd, reference_sql(name))
