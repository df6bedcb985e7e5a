"""Tests for model quality on held-out hosts and for holdout label leakage."""

import hashlib
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import assert_rows_equal, report, run_sql
from webgloss.models import abuse_risk, directory_topic
from webgloss.statements import build_statement


def is_held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "012"


def test_abuse_risk_meets_auc_threshold_on_held_out_hosts(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    rows = abuse_risk.predict_abusive_hosts(spark, data_dir, str(tmp_path)).collect()
    listed_sql = f"SELECT surt_host_name FROM ({build_statement('build_abuse_flags')})"
    _, hosts = run_sql(
        data_dir,
        f"SELECT DISTINCT surt_host_name, surt_host_name IN ({listed_sql}) FROM host_index",
    )
    assert_rows_equal(
        [row[:3] for row in rows], [(*host, is_held_out(host[0])) for host in hosts]
    )

    positives = [row.risk for row in rows if row.held_out and row.listed]
    negatives = sorted(row.risk for row in rows if row.held_out and not row.listed)
    u_statistic = sum(
        (bisect_left(negatives, risk) + bisect_right(negatives, risk)) / 2
        for risk in positives
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc >= 0.75
    assert report(tmp_path, "abuse_risk")["held_out_auc"] == pytest.approx(
        auc, abs=0.005
    )
    assert (tmp_path / "abuse_risk.model").is_dir()


def test_directory_topic_beats_majority_class_baseline(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    rows = directory_topic.predict_directory_topic(
        spark, data_dir, str(tmp_path)
    ).collect()
    _, host_count_rows = run_sql(
        data_dir, "SELECT count(DISTINCT surt_host_name) FROM topic_scores"
    )
    assert [(len(rows),)] == host_count_rows

    test_rows = [row for row in rows if row.held_out and row.label]
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    baseline_accuracy = max(Counter(row.label for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert report(tmp_path, "directory_topic")["held_out_accuracy"] == pytest.approx(
        accuracy
    )


def test_abuse_risk_ignores_held_out_labels_and_handles_invalid_rows(frame, tmp_path):
    rng = random.Random(10)
    ranks = {f"test,host{n}": rng.uniform(0, 10) for n in range(200)}
    index_rows = [(key, "test", None, None, rank, "a") for key, rank in ranks.items()]
    index_rows += [
        ("", None, None, None, None, "a"),
        ("7,0,0,10", None, None, math.nan, math.nan, "a"),
    ]
    degree_rows = [
        ("", -5, 2**62, "a"),
        (None, 1, 1, "a"),
        ("test,host1", None, None, "a"),
    ]
    features_df = abuse_risk.build_host_features(
        frame(index_rows, "host_index"), frame(degree_rows, "link_degrees")
    )

    def predict_risks(run_name, listed_hosts):
        labels_df = frame(
            [(key, True) for key in listed_hosts],
            "surt_host_name string, abuse_listed boolean",
        )
        scored_df = abuse_risk.predict_abuse_risk(
            features_df, labels_df, str(tmp_path / run_name)
        )
        return dict(scored_df.select("surt_host_name", "risk").collect())

    baseline_risks = predict_risks(
        "honest", [key for key, rank in ranks.items() if rank < 3]
    )
    flipped_risks = predict_risks(
        "flipped",
        [key for key, rank in ranks.items() if (rank < 3) != is_held_out(key)],
    )
    assert len(baseline_risks) == len(index_rows) and all(
        0 <= risk <= 1 for risk in baseline_risks.values()
    )
    assert flipped_risks == baseline_risks
    assert (
        len(set(predict_risks("one-class", filter(is_held_out, ranks)).values())) == 1
    )


def test_only_hosts_with_single_topic_are_labelled(frame):
    entries = [
        ("one", "Science/Physics"),
        ("one", "Science"),
        ("one", "World/Velmic"),
        ("two", "Science"),
        ("two", "Arts"),
        ("minor", "Arts/Music"),
        ("abroad", "World/Velmic"),
    ]
    labels_df = directory_topic.build_topic_labels(
        frame(entries, "surt_host_name string, category string")
    )
    assert_rows_equal(labels_df, [("one", "Science"), ("minor", "Other")])


def test_directory_topic_ignores_held_out_labels_and_handles_invalid_rows(
    frame, tmp_path
):
    true_labels = {f"test,host{n}": ("Science", "Health")[n % 2] for n in range(100)}
    scores = [
        (key, 0.1, float(label == "Science"), 0.1, float(label == "Health"), True, "a")
        for key, label in true_labels.items()
    ]
    scores += [
        ("blank", None, math.nan, None, None, None, "a"),
        (None, 1.0, 1.0, 1.0, 1.0, True, "a"),
    ]

    def predict_labels(run_name, labels):
        labels_df = frame(labels.items(), "surt_host_name string, label string")
        topics_df = directory_topic.predict_topics(
            frame(scores, "topic_scores"), labels_df, str(tmp_path / run_name)
        )
        return dict(topics_df.select("surt_host_name", "predicted").collect())

    corrupted_labels = {
        key: "Computers" if is_held_out(key) else label
        for key, label in true_labels.items()
    }
    predicted = predict_labels("misleading", corrupted_labels)
    assert predicted.pop("blank") in directory_topic.LABELS and predicted == true_labels
    assert set(predict_labels("unlabelled", {}).values()) == {"Other"}
