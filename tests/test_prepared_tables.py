"""Prepared tables build on each other instead of parsing the feeds again."""

import tempfile

from riskloom.operators import stats
from riskloom.plans import prepare


def test_monthly_statistics_come_from_the_written_readings(spark, sf0001, monkeypatch):
    out, files = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def recording(readings, variables):
        files.extend(readings.inputFiles())
        return stats.monthly_wide(readings, variables)

    monkeypatch.setattr(prepare, "monthly_wide", recording)
    assert prepare.prepare_tables(spark, sf0001, out).count() > 0
    assert files and all(f"{out}/readings/" in name for name in files)
