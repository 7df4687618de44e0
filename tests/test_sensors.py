"""Laws of the point-in-time panel, the yearly slices and the stored monthly statistics."""

from datetime import datetime

import pytest

from riskloom.operators import sensors
from riskloom.plans.inputs import Feeds
from riskloom.sources.feeds import READING_SCHEMA, union_slices


def _versions(spark, rows):
    """Made-up clean reading versions: (time, value, entity, arrival) of one rain gauge."""
    return spark.createDataFrame(
        [("prec", "1", "1", ts, float(value), entity, None, None, arrived) for ts, value, entity, arrived in rows],
        "variable string, station_code string, sensor_code string, ts timestamp, value double, entity string, "
        "lat double, lon double, ingested_at timestamp")


def test_later_deliveries_never_change_known_figures(spark):
    early = [(datetime(2022, 3, 1, 6), 2, "GIRON", datetime(2022, 3, 2)), (datetime(2022, 3, 5), 4, "GIRON", datetime(2022, 3, 6))]
    late = [(datetime(2022, 3, 1, 6), 9, "LEBRIJA", datetime(2022, 4, 1)), (datetime(2022, 3, 7), 1, "GIRON", datetime(2022, 5, 1))]

    def figures(rows):
        found = sensors.conditions_as_known(_versions(spark, rows)).collect()
        return ({r.entity: (r.prec_mean_known, r.prec_n_known) for r in found if r.prec_n_known},
                {r.entity: (r.prec_mean_final, r.prec_n_final) for r in found if r.prec_n_final})

    assert figures(early) == ({"GIRON": (3.0, 2)}, {"GIRON": (3.0, 2)})
    assert figures(early + late + late) == ({"GIRON": (3.0, 2)}, {"GIRON": (2.5, 2), "LEBRIJA": (9.0, 1)})


def test_slices_are_matched_by_name_and_lack_only_optional_columns(spark):
    full = spark.createDataFrame([], READING_SCHEMA).columns
    row = {c: c for c in full if c not in ("lat", "lon", "ingested_at")} | {"ingested_at": datetime(2021, 1, 1), "variable": "hum", "year": 2021}
    short = spark.createDataFrame([tuple(reversed(row.values()))] * 2, list(reversed(row)))
    got = union_slices([short, short.limit(0), short.select(*sorted(short.columns))]).collect()
    assert len(got) == 4 and len(set(got)) == 1
    assert (got[0].value, got[0].station_code, got[0].lat, got[0].year) == ("value", "station_code", None, 2021)
    with pytest.raises(ValueError, match="value"):
        union_slices([short.drop("value")])


def test_a_panel_reads_each_feed_once(spark, sf0001, monkeypatch):
    stored = []
    checkpoint = type(spark.range(1)).checkpoint

    def noted(self, eager=True):
        stored.append(self._jdf.queryExecution().optimizedPlan().toString())
        return checkpoint(self, eager)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    panel = Feeds(spark, sf0001).panel_features
    plans = stored + [panel._jdf.queryExecution().optimizedPlan().toString()]
    assert sum(p.count("observed_at") > 0 for p in plans) == 1
    assert sum(p.count("Relation [station_code") for p in plans) == 3
