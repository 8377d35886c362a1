"""Quarantine reasons on made-up lines, and reports that must not move peak text between tasks."""

from __future__ import annotations

import pytest

from scanfold.operators.spectra import quarantine
from scanfold.plans import psm_queries, reports


def test_each_quarantine_reason(spark):
    lines = [(1, None, None, "1"), (2, "5", None, "1"), (3, "5", "1,2", None), (4, "five", "1,2", "3,4"), (5, "5", "1,x", "3,4"),
             (6, "5", "1,2", "3"), (7, "5", "1,2", "3,4"), (6, "5", "1,2", "3")]
    raw = spark.createDataFrame([("r", *x) for x in lines],
                                "run_id string, line_no long, scan string, mz_array string, intensity_array string")
    assert sorted((r.line_no, r.reason) for r in quarantine(raw).collect()) == [
        (1, "no_scan"), (2, "no_mz"), (3, "no_intensity"), (4, "bad_scan"), (5, "bad_peak"), (6, "length_mismatch")]


@pytest.mark.parametrize("report", [reports.run_summary, reports.peak_count_quantiles, psm_queries.raw_quarantine])
def test_no_peak_text_is_grouped(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("_array" in line for line in grouped)
