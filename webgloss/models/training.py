"""Shared model utilities: the train/test split, and training and persisting a classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webgloss.session import materialise

NUM_HASHED_FEATURES = 2**12
_MAX_FEATURE_VALUE = 1e12


def is_held_out() -> Column:
    """Return whether a host is in the test set (3/16 of hosts), based only on a hash of its key."""
    return F.substring(F.md5("surt_host_name"), 1, 1).isin("0", "1", "2")


def usable(name: str) -> Column:
    """Cast a column to double, replacing NaN and extreme values that break training with null."""
    return F.when(
        F.abs(F.col(name).cast("double")) < _MAX_FEATURE_VALUE,
        F.col(name).cast("double"),
    )


def round_to_step(value: Column, step: float) -> Column:
    """Round a value to a multiple of ``step``, so that similar hosts get identical features."""
    return F.rint(value / step) * step


def train_classifier(
    hosts: DataFrame, features: Sequence[str], path: str
) -> PipelineModel | None:
    """Train a classifier for the class index ``target`` on labelled hosts that are not held out.

    Hosts with identical features are aggregated into one weighted example, so the optimiser's
    iterations cost about the same for a billion hosts as for a million. String features are treated
    as categorical, and null features as missing.

    The model is saved to ``path`` and reloaded from there, so hosts are scored with the published
    model. Returns ``None`` if there are fewer than two classes.
    """
    train_df = hosts.filter(~F.col("held_out") & F.col("target").isNotNull())
    examples = materialise(train_df.groupBy("target", *features).count(), "examples")
    min_target, max_target = examples.agg(F.min("target"), F.max("target")).first()
    if min_target == max_target:
        return None
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        labelCol="target", weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    Pipeline(stages=[hasher, classifier]).fit(examples).save(path)
    return PipelineModel.load(path)
