"""Tests for licence detection against brute-force containment of each template in each document."""

import random
import re

import pytest

from tests.llm.support import random_words, load_texts
from tests.support import assert_rows_equal, get_executed_plan
from webgloss.llm import licenses, queries
from webgloss.llm.license_notices import NOTICES

# Licence notices that appear in the sample documents, mapped to their identifiers.
SAMPLE_LINES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def shingles(text):
    parts = (re.findall(r"[^\W_]+", part.lower()) for part in text.split("..."))
    return {tuple(words[i : i + 3]) for words in parts for i in range(len(words) - 2)}


def by_every_template(text):
    doc_shingles = shingles(text)
    better_matches = []
    detected = []
    matches = [
        (name, shingles(notice) & doc_shingles, len(shingles(notice)))
        for name, notice in NOTICES
    ]
    for name, overlap, size in sorted(
        matches, key=lambda m: (-len(m[1]) / m[2], -m[2], m[0])
    ):
        if len(overlap) / size >= 0.8:
            if not any(
                name == other or overlap <= covered for other, covered in better_matches
            ):
                detected.append((name, len(overlap) / size))
            better_matches.append((name, overlap))
    return detected


def test_sample_data_matches_reference_without_python_udfs(spark, corpus):
    result = queries.stated_licenses(spark, corpus)
    texts = load_texts(corpus)
    actual = {row.doc_id: row.licenses for row in result.collect()}
    assert actual == {
        doc_id: [name for name, _ in by_every_template(texts[doc_id])]
        for doc_id in texts
    }
    for line, name in SAMPLE_LINES.items():
        matching_ids = [doc_id for doc_id, text in texts.items() if line in text]
        assert matching_ids and all(name in actual[doc_id] for doc_id in matching_ids)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_detects_exact_and_reworded_notices_at_any_position(documents):
    rng, texts = random.Random(14), []
    for _, notice in NOTICES * 6:
        words = notice.replace("...", "the name of the holder").split()
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "reworded"
        prefix, suffix = (
            random_words(rng, rng.choice([0, 1, rng.randrange(300)])) for _ in "12"
        )
        texts.append(rng.choice([" ", "\n * "]).join(prefix + words + suffix).upper())
    actual = licenses.find_licenses(documents(texts)).collect()
    expected = dict(enumerate(map(by_every_template, texts)))
    assert {row.doc_id: list(map(tuple, row.licenses)) for row in actual} == expected
    assert any(
        0.8 <= containment < 1
        for matches in expected.values()
        for _, containment in matches
    )


def test_edge_case_rows_and_conflicting_columns(cluttered):
    templates = [("Own", "free for all frogs")]
    long_text = "word " * 300_000 + "Free for all frogs!"
    rows = [
        (1, None),
        (2, ""),
        (3, "free for"),
        (4, long_text),
        (None, "free for all frogs"),
    ]
    rows += [(5, "free for all frogs")] * 2
    actual = licenses.find_licenses(cluttered(rows), templates).select(
        "doc_id", "licenses.license"
    )
    assert_rows_equal(actual, [(1, []), (2, []), (3, []), (4, ["Own"]), (5, ["Own"])])
    assert licenses.find_licenses(cluttered([]), templates).collect() == []


@pytest.mark.parametrize(
    "banding", [licenses.LshConfig(), licenses.LshConfig(4, 2, 2, 0.99)]
)
def test_lsh_bands_meet_target_recall_at_minimum_similarity(banding):
    assert banding.collision_probability(1 / banding.window) >= banding.recall
    assert banding.stride < banding.window
