"""Per-scan tables kept current while lines land in files; runs are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from scanfold.plans.jobs import SAGE
from scanfold.session import fresh_folder
from scanfold.sinks.runs import markers
from scanfold.streaming.scan_tables import catch_up, current_tables, flush
from tests.handmade import line, psm, run, tables


def test_a_backlog_converts_each_quiet_run_once(spark):
    root = fresh_folder(spark, "scan-stream-test")
    scans = range(1, 5)
    t = tables(spark, run_configs=[run("A"), run("B")], raw_spectra=[line(r, i, str(i)) for r in "AB" for i in scans])
    schema = t.sage_psms.schema

    def land(run_id, scan, day):
        row = psm(run_id, scan, scan, loaded_at=datetime(2024, 1, day))
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")

    def seen():
        return ([r.run_id for r in markers(spark, f"{root}/out").filter(f"job = '{SAGE}'").orderBy("attempt", "run_id").collect()],
                sorted((r.run_id, r.scan) for r in current_tables(spark, f"{root}/out").collect()))

    def load():
        catch_up(spark, t, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", schema, files_per_batch=1)

    land("B", 1, 3)
    for scan in scans[:3]:
        land("A", scan, 1)
    load()
    assert seen() == (["A"], [("A", 1), ("A", 2), ("A", 3)])
    land("A", 4, 1)  # a late line renews its run
    load()
    assert seen() == (["A", "A"], [("A", i) for i in scans])
    flush(spark, t, f"{root}/out")
    assert seen() == (["A", "A", "B"], [*(("A", i) for i in scans), ("B", 1)])
