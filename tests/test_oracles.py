"""Each query with a SQL statement of its result equals DuckDB's answer."""

from __future__ import annotations

import pytest
from scanfold.plans import  reports
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, scale):
    folder = data_dir(scale)
    got = dict(rows_of_spark(reports.approx_distinct_peptides(spark, folder)))
    want = dict(rows_of_duck(duck(folder), reports.APPROX_DISTINCT_PEPTIDES_SQL))
    assert got.keys() == want.keys()
    for run, n in want.items():
        assert abs(got[run] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_peak_quartiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.platform: r for r in reports.peak_count_quantiles(spark, folder).collect()}
    con = duck(folder)
    counts = con.execute(
        "SELECT c.platform, CASE WHEN trim(mz_array) = '' THEN 0 ELSE len(string_split(mz_array, ',')) END "
        "FROM (SELECT DISTINCT run_id, line_no, scan, mz_array, intensity_array FROM raw_spectra) r "
        "JOIN run_configs c USING (run_id) "
        "WHERE scan IS NOT NULL AND mz_array IS NOT NULL AND intensity_array IS NOT NULL").fetchall()
    by_platform: dict = {}
    for p, n in counts:
        by_platform.setdefault(p, []).append(n)
    assert got.keys() == by_platform.keys()
    for p, values in by_platform.items():
        values.sort()
        n = len(values)
        assert got[p]["max"] == values[-1]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            # the value's rank range must come within 1% of n of the exact rank
            v = got[p][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
