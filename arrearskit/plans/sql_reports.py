"""The SQL readouts, run by Spark SQL against a results table.

Each report lives in ``sql/<name>.sql`` and reads the relation ``{ab}``,
bound to a results DataFrame at call time, so no temporary view or load step
is needed and Catalyst plans the text like any other query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

SQL_DIR = Path(__file__).with_name("sql")

SQL_REPORTS = (
    "sql_arm_summary",
    "sql_lift",
    "sql_recovery_by_dpd",
    "sql_channel_performance",
    "sql_offer_effectiveness",
    "sql_pareto_top10",
    "sql_timing_effectiveness",
    "sql_risk_tier_breakdown",
)


@cache
def report_text(name: str) -> str:
    if name not in SQL_REPORTS:
        raise KeyError(f"unknown SQL report {name!r}")
    return (SQL_DIR / f"{name}.sql").read_text()


def run_report(name: str, results: DataFrame) -> DataFrame:
    """Run one SQL report over ``results``."""
    return results.sparkSession.sql(report_text(name), ab=results)
