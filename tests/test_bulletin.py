"""Calibrated probabilities against the min-max formula, and the monthly bulletin on a small example."""

import random
from datetime import date

import pytest

from riskloom.operators import bulletin


def test_calibration_matches_the_min_max_formula(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(25) / 25, int(rng.random() < 0.4), "train") for i in range(150)]
    rows += [(1000 + i, i / 40 - 0.1, 1, "test") for i in range(50)]
    found = {r.id: r.calibrated for r in bulletin.calibrate(spark.createDataFrame(rows, "id int, posterior double, label int, split string")).collect()}
    train = [r for r in rows if r[3] == "train"]
    xs = sorted({r[1] for r in train})

    def mean(low, high):
        labels = [r[2] for r in train if low <= r[1] <= high]
        return sum(labels) / len(labels)

    fitted = {x: max(min(mean(a, b) for b in xs if b >= x) for a in xs if a <= x) for x in xs}

    def value(x):
        left, right = max([a for a in xs if a <= x], default=xs[0]), min([a for a in xs if a >= x], default=xs[-1])
        if x <= xs[0] or x >= xs[-1] or left == right:
            return fitted[min(max(x, xs[0]), xs[-1])]
        return fitted[left] + (fitted[right] - fitted[left]) * (x - left) / (right - left)

    assert found == pytest.approx({i: value(x) for i, x, _, _ in rows})
    none = spark.createDataFrame(rows[150:], "id int, posterior double, label int, split string")
    assert {r.calibrated for r in bulletin.calibrate(none).collect()} == {None}


def test_bulletin_of_the_latest_month(spark):
    levels = {"A": ["red", "none", "yellow", "orange"], "B": ["yellow", None, "red", "yellow"], "C": ["red", "red", None, "red"],
              "D": ["none", "none", "orange", "none"], "E": [None, None, None, "none"]}
    months = [date(2021, 11, 1), date(2021, 12, 1), date(2022, 1, 1), date(2022, 2, 1)]
    alerts = [(e, m, level, 0.5) for e, own in levels.items() for m, level in zip(months, own) if level]
    rows = [(e, m, int(level == "red" and e != "C"), 3 if e != "E" else None, None, 2 if e == "A" else None) for e, m, level, _ in alerts]
    found = bulletin.alert_bulletin(
        spark.createDataFrame(alerts, "entity string, period date, level string, alert_score double"),
        spark.createDataFrame(rows, "entity string, period date, label int, temp_n bigint, prec_n bigint, hum_n bigint")).collect()
    assert {r.entity: tuple(r)[4:] for r in found} == {
        "A": ("yellow", "raised", 2, ["temp", "hum"], 5, 0.0), "B": ("red", "lowered", 2, ["temp"], 3, 0.0),
        "C": (None, "new", 1, ["temp"], 3, 0.5), "D": ("orange", "lowered", 0, ["temp"], 3, 0.0), "E": (None, "new", 0, [], 0, 0.0)}
