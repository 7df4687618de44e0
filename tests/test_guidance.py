"""New station sites against a plain greedy search, and laws of drift, neighbours and rain limits."""

import math
import random
from datetime import date, datetime

from riskloom.operators import guidance


def _km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_sites_match_a_plain_greedy_search(spark):
    rng = random.Random(4)
    places = {f"P{i:02d}": (rng.uniform(5, 8), rng.uniform(-75, -72)) for i in range(14)}
    counts = {name: rng.randrange(1, 9) for name in places} | {"UNPLACED": 3, "ALSO UNPLACED": 3}
    measured = {"M1": (5.5, -74.5), "M2": (7.5, -72.5)}
    gap = {name: min([100.0] + [_km(places[name], m) for m in measured.values()] if name in places else [100.0]) for name in counts}
    want = []
    for rank in range(1, 6):
        def after(site):
            return {n: 0.0 if n == site else min(g, _km(places[n], places[site])) if n in places and site in places else g for n, g in gap.items()}
        saved = {s: sum(counts[n] * (gap[n] - g) for n, g in after(s).items()) for s in counts if s not in [w[1] for w in want]}
        site = min(saved, key=lambda s: (-round(saved[s], 3), s))
        want.append((rank, site, counts[site], round(saved[site], 6)))
        gap = after(site)
    spots = "entity string, lat double, lon double"
    found = guidance.station_siting(
        spark.createDataFrame(list(counts.items()), "entity string, n_incidents bigint"),
        spark.createDataFrame([(n, *p) for n, p in places.items()], spots), spark.createDataFrame([(n, *p) for n, p in measured.items()], spots), sites=5)
    assert [(r.rank, r.entity, r.n_incidents, round(r.km_saved, 6)) for r in found.orderBy("rank").collect()] == want


def test_drift_is_zero_for_equal_and_one_for_separate_values(spark):
    rows = [(date(2021, 3, 1), float(i), float(i), None) for i in range(8)] + [(date(2021, 4, 1), 50.0, 50.0, 1.0)]
    rows += [(date(2022, 3, 1), float(i), i + 100.0, 1.0) for i in range(8)] + [(date(2022, 5, 1), 1.0, None, 1.0)]
    found = guidance.feature_drift(spark.createDataFrame(rows, "period date, same double, apart double, late double"),
                                   date(2022, 1, 1), ["same", "apart", "late"]).collect()
    march = {r.feature: (r.missing_train, r.missing_now, r.ks) for r in found if r.period.month == 3}
    assert march == {"same": (0.0, 0.0, 0.0), "apart": (0.0, 0.0, 1.0), "late": (1.0, 0.0, None)}
    assert {(r.feature, r.missing_train, r.missing_now, r.ks) for r in found if r.period.month == 5} == {
        ("same", None, 0.0, None), ("apart", None, 1.0, None), ("late", None, 0.0, None)}


def test_a_station_that_jumps_is_suspect(spark):
    rows = []
    for month in range(24):
        at = datetime(2021 + month // 12, month % 12 + 1, 5)
        for code, offset in (("1", 0.0), ("2", 4.0), ("3", 0.5)):
            jump = 9.0 if code == "2" and month == 20 else 0.0
            rows.append(("temp", code, at, 20 + month % 3 + offset + jump + 0.01 * (month % 2), 6.0 + int(code) / 100, -73.0))
    rows.append(("temp", "far", datetime(2021, 1, 5), 20.0, 60.0, 10.0))
    found = guidance.neighbour_check(spark.createDataFrame(
        rows, "variable string, station_code string, ts timestamp, value double, lat double, lon double")).collect()
    assert {r.station_code for r in found if r.suspect} >= {"2"} and all(r.period == date(2022, 9, 1) for r in found if r.suspect)
    assert [(r.n_neighbours, r.z, r.suspect) for r in found if r.station_code == "far"] == [(0, None, False)]


def test_the_rain_limit_separates_incident_days(spark):
    rain = [("prec", "1", "1", datetime(2022, 3, d, 9), float(mm), "GIRON") for d, mm in ((1, 2), (2, 60), (3, 1), (4, 80), (5, 0))]
    readings = spark.createDataFrame(rain, "variable string, station_code string, sensor_code string, ts timestamp, value double, entity string")
    incidents = spark.createDataFrame([("GIRON", "FLOOD", date(2022, 3, d)) for d in (3, 3, 5, 20)], "entity string, incident_type string, occurred date")
    found = guidance.rain_triggers(incidents, readings, windows=(1,)).collect()
    assert [tuple(r) for r in found] == [(1, "FLOOD", 60.0, 5, 2, 0, 0, 1.0)]
