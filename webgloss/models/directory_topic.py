"""Predict a directory topic for every scored host, using directory listings as training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.directory import (
    INTERNATIONAL_ROOT_TOPIC,
    extract_host_listings,
    aggregate_host_topics,
)
from webgloss.models.training import (
    round_to_step,
    is_held_out,
    train_classifier,
    usable,
)
from webgloss.session import materialise
from webgloss.sources.catalog import HOST_KEY, TOPIC_SCORE_COLUMNS
from webgloss.workspace import Workspace, job

# The directory topics that the four topic scores can distinguish, plus a catch-all class.
OTHER = "Other"
LABELS = ("Computers", "Science", "Education", "Health", OTHER)
SCORE_STEP = 0.05


def build_topic_labels(listings: DataFrame) -> DataFrame:
    """Return a ``label`` for each host that the directory lists under exactly one subject."""
    subjects = F.array_remove("topics", INTERNATIONAL_ROOT_TOPIC)
    subject = F.get(subjects, 0)
    label = F.when(subject.isin(*LABELS), subject).otherwise(OTHER)
    return (
        aggregate_host_topics(listings)
        .filter(F.size(subjects) == 1)
        .select(*HOST_KEY, label.alias("label"))
    )


def predict_topics(scores: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Return each scored host's ``predicted`` label, based on its mean scores across all crawls."""
    feature_columns = [*TOPIC_SCORE_COLUMNS, "in_corpus"]
    classes = F.lit(list(LABELS))
    mean_scores = (
        round_to_step(F.avg(usable(name)), SCORE_STEP).alias(name)
        for name in feature_columns
    )
    host_features = scores.dropna(subset=HOST_KEY).groupBy(*HOST_KEY).agg(*mean_scores)
    labelled = host_features.join(labels, list(HOST_KEY), "left").withColumns(
        {
            "target": F.array_position(classes, F.col("label")) - 1,
            "held_out": is_held_out(),
        }
    )
    hosts = materialise(labelled, "topic-features")
    model = train_classifier(hosts, feature_columns, model_path)
    if model is None:
        scored = hosts.withColumn("predicted", F.lit(OTHER))
    else:
        predicted = F.get(classes, F.col("prediction").cast("int"))
        scored = model.transform(hosts).withColumn("predicted", predicted)
    return scored.select(*HOST_KEY, "label", "held_out", "predicted")


@job
def predict_directory_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a predicted directory topic for every scored host, with the model and its accuracy."""
    workspace = Workspace(spark, data_dir, output)
    labels = build_topic_labels(
        extract_host_listings(workspace.table("directory_lines"))
    )
    is_correct = F.when(
        F.col("held_out"), (F.col("predicted") == F.col("label")).cast("double")
    )
    return workspace.publish_annotation(
        "directory_topic",
        predict_topics(
            workspace.table("topic_scores"),
            labels,
            workspace.path("directory_topic.model"),
        ),
        counts={"held_out_accuracy": F.avg(is_correct)},
    )
