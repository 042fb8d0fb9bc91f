"""Report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from sql_results import check_against_sql
from delaykit.plans import report_jobs, report_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports(spark, request, which):
    d = request.getfixturevalue(which)
    check_against_sql(report_jobs.carrier_disruption_rates(spark, d), d, report_sql.CARRIER_DISRUPTION_RATES_SQL)
    check_against_sql(report_jobs.origin_hub_load(spark, d), d, report_sql.ORIGIN_HUB_LOAD_SQL)
    check_against_sql(report_jobs.delay_cause_breakdown(spark, d), d, report_sql.DELAY_CAUSE_BREAKDOWN_SQL)
