"""Evaluation of scores against 0/1 labels, for any number of models at once.

Every function takes a DataFrame with a label and a score column and optional
group columns (for example a model name), so several models are evaluated in
one pass.  Curves are built from per-score or per-grid-point counts: the rows
are aggregated first and only the aggregate is ordered, with distributed
running totals, so no step sorts or collects the scored rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import GRID_HI, GRID_LO, GRID_POINTS
from riskloom.operators.prefix import running_total


def _g(group) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


ALL = "_all"


def _grouped(fn):
    """Run ``fn`` with a constant group column when the caller gives no groups."""
    @functools.wraps(fn)
    def run(df, *args, group=(), **kw):
        group = _g(group)
        if group:
            return fn(df, *args, group=group, **kw)
        out = fn(df.withColumn(ALL, F.lit(0)), *args, group=[ALL], **kw)
        return out.drop(ALL)
    return run


def grid_value(i, points: int = GRID_POINTS, lo: float = GRID_LO, hi: float = GRID_HI):
    """Threshold i of ``points`` evenly spaced values on [lo, hi]: lo + i*(hi-lo)/(points-1), last pinned to hi."""
    i = F.col(i) if isinstance(i, str) else i
    return F.when(i == points - 1, F.lit(hi)).otherwise(F.lit(lo) + i * F.lit(hi - lo) / F.lit(points - 1))


def grid_index(score, points: int = GRID_POINTS, lo: float = GRID_LO, hi: float = GRID_HI):
    """Largest i with threshold_i <= score (-1 when none), exact at the grid points."""
    s = F.col(score) if isinstance(score, str) else score
    j0 = F.floor((s - F.lit(lo)) * F.lit(points - 1) / F.lit(hi - lo)).cast("int")
    j0 = F.least(F.greatest(j0, F.lit(-1)), F.lit(points - 1))
    up = F.when((j0 + 1 <= points - 1) & (grid_value(j0 + 1, points, lo, hi) <= s), j0 + 1).otherwise(j0)
    return F.when((up >= 0) & (grid_value(up, points, lo, hi) > s), up - 1).otherwise(up)


@_grouped
def f1_curve(scored: DataFrame, score: str = "score", label: str = "label", group=(), points: int = GRID_POINTS,
             lo: float = GRID_LO, hi: float = GRID_HI) -> DataFrame:
    """tp, fp, fn and F1 of ``score >= t_i`` at every grid threshold; F1 is 0 when undefined."""
    group = _g(group)
    j = grid_index(score, points, lo, hi)
    counts = (scored.groupBy(*group, j.alias("j"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    grid = counts.select(*group).distinct()
    grid = grid.select(*group, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"))
    per = grid.join(counts.withColumnRenamed("j", "i"), [*group, "i"], "left").fillna(0, ["pos", "neg"])
    # The grid has `points` rows per group, so this window is bounded.
    w = Window.partitionBy(*group).orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    cur = per.select(*group, "i", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    cur = cur.join(totals, group)
    fn = F.coalesce(F.col("P"), F.lit(0)) - F.col("tp")
    den = 2 * F.col("tp") + F.col("fp") + fn
    f1 = F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0))
    return cur.select(*group, F.col("i").cast("int"), grid_value("i", points, lo, hi).alias("threshold"),
                      F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), fn.cast("bigint").alias("fn"),
                      f1.alias("f1"))


@_grouped
def best_threshold(curve: DataFrame, group=()) -> DataFrame:
    """The lowest threshold reaching the highest F1 (the first grid point when all are 0)."""
    group = _g(group)
    best = F.min(F.struct(-F.col("f1"), F.col("threshold"))).alias("b")
    g = curve.groupBy(*group).agg(best)
    return g.select(*group, F.col("b.threshold").alias("threshold"), (-F.col("b.col1")).alias("f1"))


@_grouped
def confusion_matrix(scored: DataFrame, threshold, score: str = "score", label: str = "label",
                     group=()) -> DataFrame:
    """Counts of (actual, predicted = score >= threshold), all four cells present."""
    group = _g(group)
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold)
    pred = F.coalesce((F.col(score) >= thr).cast("int"), F.lit(0))
    counts = scored.groupBy(*group, F.col(label).cast("int").alias("actual"), pred.alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in (0, 1) for p in (0, 1)])).alias("c")
    grid = scored.select(*group).distinct().select(*group, cells).select(*group, "c.actual", "c.predicted")
    return (grid.join(counts, [*group, "actual", "predicted"], "left")
            .select(*group, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _ratio(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


@_grouped
def class_report(confusion: DataFrame, group=()) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    group = _g(group)

    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0))
    c = confusion.groupBy(*group).agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")

    def stats(tp, fp, fn):
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        return prec, rec, _ratio(2 * prec * rec, prec + rec)
    p1, r1, f1 = stats(F.col("tp"), F.col("fp"), F.col("fn"))
    p0, r0, f0 = stats(F.col("tn"), F.col("fn"), F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    acc = _ratio(F.col("tp") + F.col("tn"), total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, total)
    rows = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, total),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                   row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total))
    return c.select(*group, F.explode(rows).alias("r")).select(*group, "r.*")


def score_groups(scored: DataFrame, score: str = "score", label: str = "label", group=()) -> DataFrame:
    """Positives and negatives per distinct score."""
    return (scored.filter(F.col(score).isNotNull()).groupBy(*_g(group), F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


@_grouped
def pr_curve(scored: DataFrame, score: str = "score", label: str = "label", group=()) -> DataFrame:
    """Precision and recall of ``score >= v`` at every distinct score v, with prevalence as baseline."""
    group = _g(group)
    sg = score_groups(scored, score, label, group)
    cum = running_total(sg, "score", ["pos", "neg"], "c", descending=True, group=group)
    tot = sg.groupBy(*group).agg(F.sum("pos").alias("P"), (F.sum("pos") + F.sum("neg")).alias("T"))
    j = cum.join(tot, group)
    tp, fp = F.col("c_pos"), F.col("c_neg")
    return j.select(*group, "score", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                    (tp / (tp + fp)).alias("precision"), F.when(F.col("P") > 0, tp / F.col("P")).alias("recall"),
                    (F.col("P") / F.col("T")).alias("baseline"), "pos")


@_grouped
def average_precision(pr: DataFrame, group=()) -> DataFrame:
    """Step-wise average precision: sum over scores of (recall step) x precision; 0 without positives.

    The recall step at a score is its positives / P, so no ordering is needed here.
    """
    group = _g(group)
    agg = [F.sum(F.col("pos") * F.col("precision")).alias("_s"), F.sum("pos").alias("n_pos"),
           F.max(F.col("tp") + F.col("fp")).alias("n")]
    g = pr.groupBy(*group).agg(*agg)
    return g.select(*group, F.col("n").cast("bigint"), F.col("n_pos").cast("bigint"),
                    F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).otherwise(F.lit(0.0)).alias("ap"))


@_grouped
def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", group=()) -> DataFrame:
    """Area under the ROC curve with ties counted half; 0 when a class is missing."""
    group = _g(group)
    sg = score_groups(scored, score, label, group)
    below = running_total(sg, "score", "neg", "neg_below", inclusive=False, group=group)
    agg = [F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_a"),
           F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")]
    g = below.groupBy(*group).agg(*agg)
    pn = F.col("n_pos") * F.col("n_neg")
    return g.select(*group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                    F.when(pn > 0, F.col("_a") / pn).otherwise(F.lit(0.0)).alias("auc"))


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       group=("target",)) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSE/SST per group; with SST = 0, R^2 is 1 if SSE = 0 else 0."""
    group = _g(group)
    err = F.col(actual) - F.col(predicted)
    g = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"), (F.var_pop(actual) * F.count(actual)).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return g.select(*group, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


@_grouped
def evaluate_at_threshold(scored: DataFrame, threshold: DataFrame, score: str = "score", label: str = "label",
                          group=()) -> DataFrame:
    """F1, precision and recall of class 1 at a per-group threshold, with AP and AUC of the score."""
    thr = threshold if set(group) <= set(threshold.columns) else threshold.withColumn(ALL, F.lit(0))
    j = scored.join(thr.select(*group, "threshold"), group)
    pred = F.col(score) >= F.col("threshold")
    agg = [F.first("threshold").alias("threshold"),
           F.count_if(pred & (F.col(label) == 1)).alias("tp"), F.count_if(pred & (F.col(label) == 0)).alias("fp"),
           F.count_if(~pred & (F.col(label) == 1)).alias("fn")]
    c = j.groupBy(*group).agg(*agg)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    c = c.select(*group, "threshold", _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                 _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"))
    ap = average_precision(pr_curve(scored, score, label, group=group), group=group).select(*group, "ap")
    auc = roc_auc(scored, score, label, group=group).select(*group, "auc")
    return c.join(ap, group, "left").join(auc, group, "left")
