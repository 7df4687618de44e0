"""Upserts are idempotent and independent of how the input is split into batches."""

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from compare import spark_rows

from riskloom.config import READING_TABLES, REGION
from riskloom.sources.feeds import INCIDENT_SCHEMA, READING_SCHEMA
from riskloom.streaming import feeds
from riskloom.streaming.tables import KeyedTable


def test_reading_upsert_batches_and_reruns_agree(spark, sf0001):
    one = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    many = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = spark_rows(feeds.reading_upsert(spark, sf0001, one))[1]
    b = spark_rows(feeds.reading_upsert(spark, sf0001, many, batches=3))[1]
    again = spark_rows(feeds.reading_upsert(spark, sf0001, one))[1]
    assert a == b == again
    assert os.path.isdir(os.path.join(one, "quarantine"))


def test_a_stop_between_delete_and_rename_loses_no_row(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    table = KeyedTable(spark, path, ["k"], ["v"], ["p"])
    table.upsert(spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2)], "k int, v int, p int"))

    def stopped(self, redo):
        shutil.rmtree(f"{path}/p=1")  # the old partition is gone, the new one not yet in place
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_swap", stopped)
        with pytest.raises(RuntimeError):
            table.upsert(spark.createDataFrame([(2, 5, 1)], "k int, v int, p int"))
    for _ in range(2):
        assert sorted((r.k, r.v) for r in KeyedTable(spark, path, ["k"], ["v"], ["p"]).read().collect()) == [(1, 1), (2, 5), (3, 1)]


def test_incident_upsert_rerun_is_idempotent(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = spark_rows(feeds.incident_upsert(spark, sf0001, out))[1]
    b = spark_rows(feeds.incident_upsert(spark, sf0001, out))[1]
    assert a == b
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))


def test_stream_restart_does_not_double_count(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark_rows(feeds.reading_stream_monthly(spark, sf0001, out))[1]
    second = spark_rows(feeds.reading_stream_monthly(spark, sf0001, out))[1]
    assert first == second


def _reading(entity, value, day, arrived, station="0000000001"):
    """A made-up reading row of one station."""
    return (station, "0001", f"2022-03-{day:02d}T10:00:00.000", value, "mm", "STATION", REGION, entity, "7.1", "-73.1",
            datetime(2022, 4, arrived))


def _feed_folder(spark, reading_files, incident_files=()):
    """Feeds of several files each; the two other reading feeds are empty."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in READING_TABLES.values():
        for rows in reading_files if name == "rainfall_obs" else [[]]:
            spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for rows in incident_files:
        spark.createDataFrame(rows, INCIDENT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/incident_reports.parquet")
    return folder


def _moving_readings(spark):
    return _feed_folder(spark, [
        [_reading("GIRON", "1", 1, 1), _reading("GIRON", "3", 2, 1), _reading("LEBRIJA", "5", 3, 1), _reading("GIRON", "ND", 9, 1)],
        [_reading("LEBRIJA", "7", 1, 2)],  # moves the first reading to another entity
        [_reading("GIRON", "9", 4, 20), _reading(None, "5", 3, 3)],  # a late row, and a reading that loses its entity
    ])


def test_streamed_statistics_follow_corrections_and_a_stop_between_writes(spark, monkeypatch):
    data, out = _moving_readings(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert, calls = KeyedTable.upsert, []

    def stopping(self, rows):
        if self.path.endswith("monthly_stats"):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped after the merge")
        upsert(self, rows)

    monkeypatch.setattr(KeyedTable, "upsert", stopping)
    with pytest.raises(Exception, match="stopped after the merge"):
        feeds.reading_stream_monthly(spark, data, out)
    got = {r.entity: (r.mean, r.min, r.max, r.n) for r in feeds.reading_stream_monthly(spark, data, out).collect()}
    assert got == {"GIRON": (6.0, 3.0, 9.0, 2), "LEBRIJA": (7.0, 7.0, 7.0, 1)}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_streamed_flags_have_one_row_for_a_reading_that_moved(spark):
    data, out = _moving_readings(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sorted((r.ts.day, r.value, r.entity) for r in feeds.stream_anomaly_flags(spark, data, out).collect())
    assert got == [(1, 7.0, "LEBRIJA"), (2, 3.0, "GIRON"), (3, 5.0, None), (4, 9.0, "GIRON")]


def test_streamed_incident_counts_retract_superseded_versions(spark):
    def report(number, entity, day, version, authority="CAS"):
        """A made-up report version."""
        row = dict.fromkeys(INCIDENT_SCHEMA.fieldNames())
        row.update(report_id=number, authority=authority, occurred_at=day, entity=entity, incident_type="INUNDACION",
                   updated_at=datetime(2022, 5, version))
        return tuple(row.values())

    data = _feed_folder(spark, [[]], [
        [report(1, "GIRON", "2022-03-01", 1), report(2, "GIRON", "2022-03-05", 1), report(3, "LEBRIJA", "2022-03-05", 1)],
        [report(1, "LEBRIJA", "2022-04-01", 2)],
        [report(3, "LEBRIJA", "2022-03-05", 3, "OTHER")],
    ])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        got = sorted((r.entity, str(r.period), r.n_incidents) for r in feeds.incident_stream_counts(spark, data, out).collect())
        assert got == [("GIRON", "2022-03-01", 1), ("LEBRIJA", "2022-04-01", 1)]


def test_quarantine_holds_a_bad_row_once_after_two_runs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sizes = []
    for _ in range(2):
        feeds.reading_upsert(spark, sf0001, out)
        sizes.append(spark.read.parquet(f"{out}/quarantine").count())
    assert sizes[0] == sizes[1] > 0


@pytest.mark.parametrize("job", [feeds.reading_stream_monthly, feeds.stream_anomaly_flags])
def test_waiting_files_are_merged_in_two_batches_however_many_they_are(spark, job):
    data = _feed_folder(spark, [[_reading("GIRON", str(day), day, 1)] for day in range(1, 8)])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert job(spark, data, out).count() == (1 if job is feeds.reading_stream_monthly else 7)
    progress, = (name for name in os.listdir(out) if name.startswith("_progress"))
    assert len([name for name in os.listdir(f"{out}/{progress}/commits") if name.isdigit()]) == 2
