"""Predict a risk score for every crawled host, using the abuse feeds as training labels."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.abuse import listed_hosts
from webgloss.functions.keys import tld_from_host_key
from webgloss.models.training import (
    round_to_step,
    is_held_out,
    train_classifier,
    usable,
)
from webgloss.session import materialise
from webgloss.sources.catalog import DEGREE_COLUMNS, HOST_KEY
from webgloss.workspace import Workspace, job

DEFAULT_RISK = 0.5
# Ranks and log link degrees are rounded to multiples of this step.
FEATURE_STEP = 0.5


def build_host_features(host_index: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one row per crawled host with its hostname, rank and link degree features."""
    host_key = F.col("surt_host_name")
    mean_rank = round_to_step(F.avg(usable("hcrank10")), FEATURE_STEP).alias(
        "mean_rank"
    )
    rank_features = host_index.groupBy(host_key).agg(
        mean_rank, F.floor(F.log2(F.count("*"))).alias("longevity")
    )
    log_degrees = (
        round_to_step(F.avg(F.log1p(usable(name))), FEATURE_STEP).alias(name)
        for name in DEGREE_COLUMNS
    )
    link_features = degrees.groupBy(host_key).agg(*log_degrees)
    is_ip_address = host_key.rlike(r"^[0-9,:]+\z")
    return rank_features.join(link_features, list(HOST_KEY), "left").withColumns(
        {
            "unranked": F.col("mean_rank").isNull(),
            "unlinked": F.col("webgraph_indegree").isNull(),
            "tld": F.when(is_ip_address, "address").otherwise(
                tld_from_host_key(host_key)
            ),
            "labels": F.size(F.split(host_key, ",")),
            "has_digit": host_key.rlike("[0-9]"),
            "has_hyphen": host_key.contains("-"),
        }
    )


def predict_abuse_risk(
    features: DataFrame, listed: DataFrame, model_path: str
) -> DataFrame:
    """Predict each host's ``risk``, from 0 to 1, of being listed in an abuse feed."""
    labelled = features.join(listed, list(HOST_KEY), "left").withColumns(
        {
            "target": F.col("abuse_listed").isNotNull().cast("int"),
            "held_out": is_held_out(),
        }
    )
    hosts = materialise(labelled, "abuse-features")
    model = train_classifier(hosts, features.drop(*HOST_KEY).columns, model_path)
    if model is None:
        scored = hosts.withColumn("risk", F.lit(DEFAULT_RISK))
    else:
        risk = F.round(vector_to_array("probability")[1], 6)
        scored = model.transform(hosts).withColumn("risk", risk)
    return scored.select(
        *HOST_KEY, (F.col("target") == 1).alias("listed"), "held_out", "risk"
    )


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the held-out hosts, or None unless both classes are present."""
    held_out = predictions.filter("held_out").select(
        "risk", F.col("listed").cast("double")
    )
    if held_out.select("listed").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="listed"
    )
    return evaluator.evaluate(held_out)


@job
def predict_abusive_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an abuse risk for every crawled host, with the model and its held-out AUC."""
    workspace = Workspace(spark, data_dir, output)
    features = build_host_features(
        workspace.table("host_index"), workspace.table("link_degrees")
    )
    listed = listed_hosts(workspace.table("list_lines"))
    return workspace.publish_annotation(
        "abuse_risk",
        predict_abuse_risk(features, listed, workspace.path("abuse_risk.model")),
        describe=lambda predictions: {"held_out_auc": held_out_auc(predictions)},
    )
