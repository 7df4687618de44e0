"""Scores from stored models, and the backtest, with small models on the smallest folder."""

import datetime as dt
import tempfile

import pytest

from riskloom.plans import inputs, learning, prepare, warning
from riskloom.session import work_dir

SIZES = {"rf": {"num_trees": 3}, "gbt": {"rounds": 2}, "lr": {"max_iter": 10}}


@pytest.fixture(scope="module")
def run(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return out, warning.early_warning(spark, sf0001, out, SIZES).collect()


def test_stored_parts_give_the_dashboard_again(spark, sf0001, run):
    out, dashboard = run
    rows = warning.score_month(spark, sf0001, dashboard[0].period, out).collect()
    assert dashboard and {r.entity: (r.posterior, r.state, r.p_high_next, r.alert_score, r.level) for r in rows} == {
        r.entity: (r.posterior, r.state, r.p_high_next, r.alert_score, r.level) for r in dashboard}


def test_a_scored_month_follows_the_stated_rules(spark, sf0001, run):
    rows = warning.score_month(spark, sf0001, dt.date(2022, 5, 1), run[0]).collect()
    assert rows and {r.period for r in rows} == {dt.date(2022, 5, 1)}
    for r in rows:
        odds = r.p / (1 - r.p + 1e-8) * (1 + 0.15 * max(0, r.rarity or 0)) * (1 + 0.10 * max(0, r.prec_z or 0))
        assert r.posterior == pytest.approx(odds / (1 + odds), abs=1e-9)
        assert r.alert_score == pytest.approx(0.7 * r.posterior + 0.3 * r.p_high_next, abs=1e-9)
        level = next(name for name, least in (("red", 0.5), ("orange", 0.25), ("yellow", 0.1), ("none", -1)) if r.alert_score >= least)
        assert r.level == level
    assert len({(r.state, r.p_high_next) for r in rows}) == len({r.state for r in rows})


def test_a_month_without_rows_gives_none(spark, sf0001, run):
    assert warning.score_month(spark, sf0001, dt.date(1999, 1, 1), run[0]).count() == 0


def test_backtest_folds_grow_and_cover_the_test_rows(spark, sf0001):
    rows = sorted(learning.rolling_backtest(spark, sf0001, SIZES).collect(), key=lambda r: r.fold)
    tests = learning.Learning(spark, sf0001).split.filter("split = 'test'").count()
    forests = [r for r in rows if r.model == "rf"]
    assert len(rows) == 3 * len(forests) and sum(r.n_test for r in forests) == tests
    sizes = [r.n_train for r in forests]
    assert sizes == sorted(set(sizes))
    for r in rows:
        figures = (r.threshold, r.f1, r.ap, r.auc)
        assert all(v is None for v in figures) if r.skipped else all(0 <= v <= 1 for v in figures)


def test_training_starts_from_the_prepared_statistics(spark, sf0001, monkeypatch):
    """The full run aggregates the readings once, for the prepared tables, and the panel is the same."""
    class Reached(Exception):
        pass

    def stop(*_):
        raise Reached

    def again(*_):
        raise AssertionError("the readings are aggregated again")

    expected = {(r.entity, r.period): r for r in prepare.panel_features(spark, sf0001).collect()}
    monkeypatch.setattr(inputs, "monthly_wide", again)
    monkeypatch.setattr(warning, "_forecasts", stop)
    out = work_dir(spark, "prepared_statistics")
    with pytest.raises(Reached):
        warning.early_warning(spark, sf0001, out)
    rows = spark.read.parquet(f"{out}/features").collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert list(r) == [pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in expected[r.entity, r.period]]


def test_a_month_scored_right_after_training_uses_its_panel(spark, sf0001, run, monkeypatch):
    """The readings are aggregated once for both, and the rows are those of a later scoring."""
    calls, aggregate = [], inputs.monthly_wide

    def counted(*args):
        calls.append(args)
        return aggregate(*args)

    def trained(spark, data_dir, folder):
        lrn = learning.Learning(spark, data_dir, SIZES)
        lrn.panel_features.count()
        monkeypatch.setattr(warning, "score", lambda given, _, month: score(given, run[0], month))
        return lrn

    month, score = dt.date(2022, 5, 1), warning.score
    later = warning.score_month(spark, sf0001, month, run[0]).collect()
    monkeypatch.setattr(inputs, "monthly_wide", counted)
    monkeypatch.setattr(warning, "_last_run", {})
    monkeypatch.setattr(warning, "train", trained)
    rows = warning.score_month(spark, sf0001, month).collect()
    assert len(calls) == 1
    assert sorted((r.entity, r.level) for r in rows) == sorted((r.entity, r.level) for r in later) != []
