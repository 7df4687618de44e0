"""Monthly statistics of a few made-up readings, and how often their values are aggregated."""

import datetime as dt

import pytest

from riskloom.operators.stats import monthly_wide


def test_each_value_is_aggregated_once(spark):
    day = dt.datetime(2021, 3, 5)
    rows = [("temp", "A", day, 1.0), ("temp", "A", day, 3.0), ("prec", "A", day, 5.0), ("prec", None, day, 7.0), ("other", "B", day, 9.0)]
    wide = monthly_wide(spark.createDataFrame(rows, "variable string, entity string, ts timestamp, value double"), ("temp", "prec"))
    a, nobody = sorted(wide.collect(), key=lambda r: r.entity is None)
    assert (a.entity, a.period, a.temp_mean, a.temp_min, a.temp_max, a.temp_n, a.temp_m2) == ("A", dt.date(2021, 3, 1), 2, 1, 3, 2, 2)
    assert a.temp_std == pytest.approx(2 ** 0.5) and (a.prec_mean, a.prec_std, a.prec_n, a.prec_m2) == (5, None, 1, 0)
    assert (nobody.entity, nobody.temp_mean, nobody.temp_n, nobody.temp_m2, nobody.prec_n) == (None, None, 0, None, 1)
    plan = wide._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_avg(") == 1
