"""Every job with a reference statement returns exactly the statement's rows."""

import os
import re

import pytest

from arrearskit.plans.duckdb_sql import reference_queries
from conftest import data_root
from oracle_check import compare, duckdb_result
from registry import QUERY_FUNCTIONS

NAMES = sorted(n for n in reference_queries() if n in QUERY_FUNCTIONS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, name):
    expected = duckdb_result(small_dir, reference_queries()[name])
    in_order = re.search(r"ORDER BY[^()]*$", reference_queries()[name]) is not None
    problems = compare(QUERY_FUNCTIONS[name](spark, small_dir), expected, ordered=in_order)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["experiment_results", "observed_arm_summary", "sql_pareto_top10",
                                  "contact_log_ingest", "daily_contact_funnel", "duplicate_applications_report"])
def test_matches_reference_sql_medium(spark, medium_dir, name):
    expected = duckdb_result(medium_dir, reference_queries()[name])
    problems = compare(QUERY_FUNCTIONS[name](spark, medium_dir), expected)
    assert not problems, "\n".join(problems)


ODD_DIR = os.path.join(data_root(), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no table copy with nulls and repeated keys")
@pytest.mark.parametrize("name", ["streaming_observed_readout", "contact_log_ingest", "observed_outcomes"])
def test_matches_reference_sql_with_repeated_deliveries(spark, name):
    expected = duckdb_result(ODD_DIR, reference_queries()[name])
    problems = compare(QUERY_FUNCTIONS[name](spark, ODD_DIR), expected)
    assert not problems, "\n".join(problems)
