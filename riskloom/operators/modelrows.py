"""Model rows, chronological splits, class balance, per-type labels, profiles and forecast targets.

Splits are decided by small driver-side values (the cutoff period, a row
count) and applied as column expressions, so no split reshuffles the panel.
Global orderings are computed with a distributed prefix sum, never with a
window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import NON_FEATURES, TRAIN_RATIO, VALIDATION_RATIO, VARIABLES
from riskloom.functions.parse import month_start
from riskloom.operators.prefix import running_total

KEYS = ("entity", "period")


def feature_columns(features: DataFrame, exclude=NON_FEATURES) -> list[str]:
    """Every panel column except the identifiers and the target, in panel order."""
    return [c for c in features.columns if c not in exclude]


def model_rows(features: DataFrame, anchor: str = "temp_mean") -> DataFrame:
    """Panel rows that have the anchor value; windows were computed before this filter."""
    return features.filter(F.col(anchor).isNotNull())


def feature_matrix(features: DataFrame, anchor: str = "temp_mean", keep=()) -> DataFrame:
    """(entity, period, label, features) with the feature values as an array, nulls as 0."""
    cols = feature_columns(features)
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return model_rows(features, anchor).select(*KEYS, "label", arr.alias("features"), *keep)


def split_cutoff(rows: DataFrame, ratio: float = TRAIN_RATIO):
    """The period at 0-based index floor(n * ratio) of the sorted distinct periods.

    Periods are at most one per month, so the sorted list is a small value.
    """
    if not 0 < ratio < 1:
        raise ValueError(f"ratio must lie strictly between 0 and 1, got {ratio}")
    periods = rows.agg(F.sort_array(F.collect_set("period")).alias("p")).first()["p"]
    if not periods:
        raise ValueError("no model rows to split")
    return periods[int(len(periods) * ratio)]


def temporal_split(rows: DataFrame, ratio: float = TRAIN_RATIO, cutoff=None) -> DataFrame:
    """Label rows 'train' (period < cutoff) or 'test', with the cutoff beside them."""
    cut = cutoff if cutoff is not None else split_cutoff(rows, ratio)
    split = F.when(F.col("period") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    return rows.select(*KEYS, split.alias("split"), F.lit(cut).alias("cutoff"))


def validation_split(split: DataFrame, share: float = VALIDATION_RATIO, by: str = "entity") -> DataFrame:
    """Hold out the last max(floor(share * n), 1) train rows in (entity, period) order.

    ``by='period'`` orders by (period, entity) instead, holding out the latest months.
    The position of a row is the number of train rows of earlier entities (a
    prefix sum over per-entity counts) plus its rank inside its entity.
    """
    order = ("entity", "period") if by == "entity" else ("period", "entity")
    lead, inner = order
    train = split.filter(F.col("split") == "train")
    n = train.count()
    hold = max(int(share * n), 1) if n else 0
    counts = train.groupBy(lead).agg(F.count(F.lit(1)).alias("_k"))
    before = running_total(counts, lead, "_k", "_before", inclusive=False)
    pos = (F.col("_before") + F.row_number().over(Window.partitionBy(lead).orderBy(inner)))
    ranked = train.join(before.select(lead, "_before"), lead).select(*KEYS, pos.alias("_pos"))
    part = F.when(F.col("_pos") > F.lit(n - hold), F.lit("validation")).otherwise(F.lit("fit"))
    labelled = ranked.select(*KEYS, part.alias("part"))
    test = split.filter(F.col("split") != "train").select(*KEYS, F.lit("test").alias("part"))
    return labelled.unionByName(test)


def class_balance(scoped: DataFrame, scope_col: str = "scope") -> DataFrame:
    """Positives, negatives, prevalence and n_neg / max(n_pos, 1) per scope."""
    g = scoped.groupBy(scope_col).agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                                      F.count_if(F.col("label") == 0).alias("n_neg"))
    return g.select(scope_col, "n_pos", "n_neg", (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).alias(
        "prevalence"), (F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))).alias("ratio"))


def type_labels(rows: DataFrame, incidents: DataFrame, types: list[str]) -> DataFrame:
    """One 0/1 label per (type, model row): did the entity have an incident of that type that month."""
    exploded = rows.select(*KEYS, F.explode(F.array(*[F.lit(t) for t in types])).alias("incident_type"))
    hits = (incidents.filter(F.col("entity").isNotNull() & F.col("occurred").isNotNull()
                             & F.col("incident_type").isin(*types))
            .select("incident_type", "entity", month_start("occurred").alias("period")).distinct()
            .withColumn("_hit", F.lit(1)))
    j = exploded.join(hits, ["incident_type", *KEYS], "left")
    return j.select("incident_type", *KEYS, F.coalesce("_hit", F.lit(0)).cast("int").alias("label"))


PROFILE_COLUMNS = tuple(f"{v}_mean" for v in VARIABLES) + tuple(f"{v}_std" for v in VARIABLES)


def entity_profiles(rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Per entity: the mean of each profile column (nulls skipped); incomplete profiles dropped."""
    return rows.groupBy("entity").agg(*[F.avg(c).alias(c) for c in columns]).dropna(subset=list(columns))


def lead_targets(rows: DataFrame, targets) -> DataFrame:
    """(target, entity, period, current, future) with future the value h model rows later."""
    w = Window.partitionBy("entity").orderBy("period")
    leads = rows.select(*KEYS, *[F.col(x).alias(f"_c{i}") for i, (_, x, _) in enumerate(targets)],
                        *[F.lead(x, h).over(w).alias(f"_f{i}") for i, (_, x, h) in enumerate(targets)])
    structs = [F.struct(F.lit(name).alias("target"), F.col(f"_c{i}").alias("current"),
                        F.col(f"_f{i}").alias("future")) for i, (name, _, _) in enumerate(targets)]
    out = leads.select(*KEYS, F.explode(F.array(*structs)).alias("t")).select("t.target", *KEYS, "t.current",
                                                                              "t.future")
    return out.filter(F.col("current").isNotNull() & F.col("future").isNotNull())
