"""Bayesian evidence fusion, three-state Markov risk chains and tiered alerts.

Probabilities travel as columns on their keyed rows.  Chain parameters (two
cut points and a 3 x 3 matrix per group) are tiny: matrix powers and the
stationary distribution are computed per group with NumPy inside
``applyInPandas``, and applied back to rows through a join on (group, state),
whose right side has at most three rows per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import (ALERT_LEVELS, ALERT_WEIGHT_MARKOV, ALERT_WEIGHT_POSTERIOR, ODDS_EPS,
                             PREC_ANOMALY_WEIGHT, RARITY_WEIGHT, STATE_NAMES, STATE_QUANTILES)
from riskloom.operators.orderstats import percentiles
from riskloom.operators.spatial import TIERS

N_STATES = len(STATE_NAMES)


def _num(c):
    """A probability or evidence column with NaN turned into NULL (NaN compares as largest in Spark)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def posterior(p, evidence=(("rarity", RARITY_WEIGHT), ("prec_z", PREC_ANOMALY_WEIGHT)), eps: float = ODDS_EPS):
    """odds = p/(1 - p + eps) * prod(1 + w * max(0, e)); posterior = odds/(1 + odds), in [0, 1].

    Missing evidence counts as 0.  The prior cancels out of the update, so it is
    not a parameter; the reduced form stays defined at any prior.
    """
    pc = _num(p)
    odds = pc / (F.lit(1.0) - pc + F.lit(eps))
    for col, w in evidence:
        e = F.coalesce(_num(col), F.lit(0.0))
        odds = odds * (F.lit(1.0) + F.lit(w) * F.greatest(F.lit(0.0), e))
    post = odds / (F.lit(1.0) + odds)
    return F.when(post.isNotNull(), F.least(F.greatest(post, F.lit(0.0)), F.lit(1.0)))


def state_thresholds(df: DataFrame, p: str = "p", quantiles=STATE_QUANTILES, group=()) -> DataFrame:
    """Exact interpolated percentiles of ``p`` (default 33rd and 66th) as lo and hi, with n."""
    g = percentiles(df, _num(p), quantiles, group)
    return g.select(*group, "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))


def approx_state_thresholds(df: DataFrame, p: str = "p", quantiles=STATE_QUANTILES, accuracy: int = 10000,
                            group=()) -> DataFrame:
    """Cut points from a bounded quantile sketch (rank error 1/accuracy); n is exact."""
    q = F.percentile_approx(_num(p), [float(x) for x in quantiles], accuracy)
    g = df.groupBy(*group).agg(F.count(_num(p)).alias("n"), q.alias("_q"))
    return g.select(*group, "n", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def state_of(p, lo, hi):
    """2 (high) if p >= hi, 0 (low) if p < lo, else 1; a null or NaN p is medium."""
    pc = _num(p)
    lo = F.col(lo) if isinstance(lo, str) else F.lit(lo)
    hi = F.col(hi) if isinstance(hi, str) else F.lit(hi)
    return F.when(pc >= hi, F.lit(2)).when(pc < lo, F.lit(0)).otherwise(F.lit(1))


def state_name(state):
    s = F.col(state) if isinstance(state, str) else state
    return F.element_at(F.array(*[F.lit(n) for n in STATE_NAMES]), s + 1)


def transition_counts(states: DataFrame, state: str = "state", entity: str = "entity", order: str = "period",
                      group=()) -> DataFrame:
    """Counts of consecutive (from, to) state pairs within each entity; all nine cells per group."""
    w = Window.partitionBy(*group, entity).orderBy(order)
    pairs = states.select(*group, F.col(state).alias("from_state"), F.lead(state).over(w).alias("to_state"))
    ok = F.col("from_state").between(0, N_STATES - 1) & F.col("to_state").between(0, N_STATES - 1)
    counts = pairs.filter(ok).groupBy(*group, "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("from_state"), F.lit(b).alias("to_state"))
                                for a in range(N_STATES) for b in range(N_STATES)])).alias("c")
    base = states.select(*group).distinct() if group else states.sparkSession.range(1).select()
    grid = base.select(*group, cells).select(*group, "c.from_state", "c.to_state")
    return (grid.join(counts, [*group, "from_state", "to_state"], "left")
            .select(*group, "from_state", "to_state", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def transition_matrix(states: DataFrame, state: str = "state", entity: str = "entity", order: str = "period",
                      group=()) -> DataFrame:
    """Row-normalised transition probabilities; a state never left has a uniform row."""
    c = transition_counts(states, state, entity, order, group)
    row = F.sum("n").over(Window.partitionBy(*group, "from_state"))
    p = F.when(row > 0, F.col("n") / row).otherwise(F.lit(1.0 / N_STATES))
    return c.select(*group, F.col("from_state").cast("int"), F.col("to_state").cast("int"), "n", p.alias("p"))


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    m = np.zeros((N_STATES, N_STATES))
    for f, t, p in zip(pdf["from_state"], pdf["to_state"], pdf["p"]):
        m[int(f), int(t)] = p
    return m


def stationary_vector(m: np.ndarray, squarings: int = 40) -> np.ndarray:
    """Limit from the uniform start of the lazy chain (I + P)/2, by repeated renormalised squaring.

    The lazy chain is aperiodic, so the limit exists; with several closed
    classes it is the one reached from the uniform start.
    """
    a = (np.eye(len(m)) + m) / 2.0
    for _ in range(squarings):
        a = a @ a
        a = a / a.sum(axis=1, keepdims=True)
    v = np.full(len(m), 1.0 / len(m)) @ a
    return v / v.sum()


def stationary_distribution(matrix: DataFrame, group=()) -> DataFrame:
    """Long-run share of each state, per group."""
    group = list(group)
    schema = ", ".join([f"{g} {matrix.schema[g].dataType.simpleString()}" for g in group]
                       + ["state int", "share double"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        v = stationary_vector(_matrix(pdf))
        out = pd.DataFrame({"state": np.arange(N_STATES, dtype="int32"), "share": v})
        for g in group:
            out.insert(0, g, pdf[g].iloc[0])
        return out
    keyed = matrix if group else matrix.withColumn("_all", F.lit(0))
    return keyed.groupBy(*(group or ["_all"])).applyInPandas(solve, schema)


def matrix_power(matrix: DataFrame, steps: int = 1, group=()) -> DataFrame:
    """Rows of P^steps as (group..., from_state, p_low, p_medium, p_high)."""
    group = list(group)
    names = [f"p_{n}" for n in STATE_NAMES]
    schema = ", ".join([f"{g} {matrix.schema[g].dataType.simpleString()}" for g in group]
                       + ["from_state int"] + [f"{n} double" for n in names])

    def power(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.linalg.matrix_power(_matrix(pdf), steps)
        out = pd.DataFrame(m, columns=names)
        out.insert(0, "from_state", np.arange(N_STATES, dtype="int32"))
        for g in group:
            out.insert(0, g, pdf[g].iloc[0])
        return out
    keyed = matrix if group else matrix.withColumn("_all", F.lit(0))
    return keyed.groupBy(*(group or ["_all"])).applyInPandas(power, schema)


def state_forecast(states: DataFrame, matrix: DataFrame, steps: int = 1, state: str = "state",
                   group=()) -> DataFrame:
    """Each row's distribution over states ``steps`` ahead: row ``state`` of P^steps."""
    pw = matrix_power(matrix, steps, group).withColumnRenamed("from_state", state)
    # P^steps has three rows per group.
    return states.join(F.broadcast(pw), [*group, state], "left")


def alert_score(post, p_high_next, w_post: float = ALERT_WEIGHT_POSTERIOR, w_next: float = ALERT_WEIGHT_MARKOV):
    post = F.col(post) if isinstance(post, str) else post
    nxt = F.col(p_high_next) if isinstance(p_high_next, str) else p_high_next
    return F.lit(w_post) * post + F.lit(w_next) * nxt


def alert_level(score, levels=ALERT_LEVELS):
    """First level whose threshold the score meets, in list order; null or NaN gives the last level."""
    s = _num(score)
    expr = None
    for name, thr in levels[:-1]:
        expr = (F.when(s >= thr, F.lit(name)) if expr is None else expr.when(s >= thr, F.lit(name)))
    return expr.otherwise(F.lit(levels[-1][0]))


def fit_state_chain(train: DataFrame, p: str = "p", entity: str = "entity", order: str = "period",
                    quantiles=STATE_QUANTILES):
    """Fit the chain on ``train`` probabilities.

    Returns (lo, hi, matrix, stationary): the two cut points as numbers and the
    transition and stationary tables.
    """
    lo, hi = state_thresholds(train, p, quantiles).select("lo", "hi").first()
    lo = float(lo) if lo is not None else None
    hi = float(hi) if hi is not None else None
    states = train.select(entity, order, state_of(p, lo, hi).alias("state"))
    matrix = transition_matrix(states, "state", entity, order)
    return lo, hi, matrix, stationary_distribution(matrix)


def chain_table(lo: float, hi: float, matrix: DataFrame, stationary: DataFrame) -> DataFrame:
    """One row per state: name, cut points, its row of P and its long-run share."""
    rows = matrix.groupBy(F.col("from_state").alias("state")).agg(
        *[F.sum(F.when(F.col("to_state") == i, F.col("p"))).alias(f"to_{n}") for i, n in enumerate(STATE_NAMES)])
    return (rows.join(stationary, "state")
            .select(F.col("state").cast("int"), state_name(F.col("state")).alias("state_name"),
                    F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"),
                    *[f"to_{n}" for n in STATE_NAMES], "share"))


def risk_snapshot(rows: DataFrame, lo: float, hi: float, matrix: DataFrame, p: str = "p",
                  evidence=(("rarity", RARITY_WEIGHT), ("prec_z", PREC_ANOMALY_WEIGHT)),
                  key: str = "entity") -> DataFrame:
    """Score rows: posterior, its risk state, chance of high risk next step, alert score and level.

    ``rank`` orders by alert score descending, then ``key``.
    """
    step = matrix_power(matrix, 1).select(F.col("from_state").alias("_state"),
                                          F.col(f"p_{STATE_NAMES[-1]}").alias("p_high_next"))
    scored = rows.withColumn("posterior", posterior(p, evidence)).withColumn(
        "_state", state_of("posterior", lo, hi))
    # The one-step table has three rows.
    j = scored.join(F.broadcast(step), "_state", "left")
    j = j.withColumn("alert_score", alert_score("posterior", "p_high_next"))
    order = Window.orderBy(F.desc_nulls_last("alert_score"), F.asc(key))
    return j.select("*", state_name(F.col("_state")).alias("state"), alert_level("alert_score").alias("level"),
                    F.row_number().over(order).cast("int").alias("rank")).drop("_state")


def alert_outcomes(rows: DataFrame, tiers=TIERS, levels=ALERT_LEVELS) -> DataFrame:
    """Rows and incidents per data tier and alert level, every pair present; quotients by 0 are null.

    ``rows`` has tier, level and label.  Level 'none' shows the incidents that no alert announced.
    """
    counts = rows.groupBy("tier", "level").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_incidents"))
    pairs = rows.sparkSession.createDataFrame([(t, name) for t in tiers for name, _ in levels], "tier string, level string")
    every = pairs.join(counts, ["tier", "level"], "left").fillna(0, ["n", "n_incidents"])
    total = F.sum("n_incidents").over(Window.partitionBy("tier"))
    return every.select("tier", "level", "n", "n_incidents", F.when(F.col("n") > 0, F.col("n_incidents") / F.col("n")).alias("hit_rate"),
                        F.when(total > 0, F.col("n_incidents") / total).alias("incident_share"))


def alert_summary(dashboard: DataFrame, level: str = "level", levels=ALERT_LEVELS) -> DataFrame:
    """Entities per alert level in threshold order, zero counts included."""
    counts = dashboard.groupBy(F.col(level).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    grid = dashboard.sparkSession.createDataFrame([(i + 1, name) for i, (name, _) in enumerate(levels)],
                                                  "ord int, level string")
    return (grid.join(counts, "level", "left")
            .select("ord", "level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
