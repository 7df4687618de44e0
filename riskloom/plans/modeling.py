"""Jobs of the model-preparation stage: model rows, splits, balance, labels, profiles, targets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FORECAST_TARGETS, TOP_TYPES, TRAIN_RATIO
from riskloom.operators import modelrows as mr
from riskloom.operators.profiling import top_type_list
from riskloom.plans.inputs import Feeds
from riskloom.session import checkpoint_dir


class ModelInputs(Feeds):
    """Feeds plus the model rows, the chronological cutoff and the row splits."""

    ratio = TRAIN_RATIO

    @cached_property
    def panel_features(self) -> DataFrame:
        """The feature panel, checkpointed once: model jobs run many actions over it."""
        checkpoint_dir(self.spark)
        return Feeds.panel_features.func(self).checkpoint()

    @cached_property
    def model_rows(self) -> DataFrame:
        return mr.model_rows(self.panel_features)

    @cached_property
    def feature_names(self) -> list[str]:
        return mr.feature_columns(self.panel_features)

    @cached_property
    def matrix(self) -> DataFrame:
        return mr.feature_matrix(self.panel_features)

    @cached_property
    def cutoff(self):
        return mr.split_cutoff(self.model_rows.select("period"), self.ratio)

    @cached_property
    def split(self) -> DataFrame:
        return mr.temporal_split(self.model_rows.select("entity", "period"), cutoff=self.cutoff)

    @cached_property
    def parts(self) -> DataFrame:
        return mr.validation_split(self.split)

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.model_rows.filter(F.col("period") < F.lit(self.cutoff))


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelInputs(spark, data_dir).matrix


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelInputs(spark, data_dir).split


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelInputs(spark, data_dir).parts


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir)
    labels = m.model_rows.select("entity", "period", "label")
    scoped = (m.panel_base.select(F.lit("panel").alias("scope"), "label")
              .unionByName(labels.select(F.lit("model").alias("scope"), "label"))
              .unionByName(labels.join(m.split, ["entity", "period"]).select(F.col("split").alias("scope"), "label"))
              .unionByName(labels.join(m.parts.filter(F.col("part") != "test"), ["entity", "period"])
                           .select(F.col("part").alias("scope"), "label")))
    return mr.class_balance(scoped)


def type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir)
    types = top_type_list(m.incidents, TOP_TYPES)
    return mr.type_labels(m.model_rows.select("entity", "period"), m.incidents, types)


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir)
    train = mr.entity_profiles(m.train_rows).select(F.lit("train").alias("scope"), "*")
    every = mr.entity_profiles(m.model_rows).select(F.lit("all").alias("scope"), "*")
    return train.unionByName(every)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mr.lead_targets(ModelInputs(spark, data_dir).model_rows, FORECAST_TARGETS)
