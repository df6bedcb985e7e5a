"""Tests for substring deduplication against a reference that tracks all word n-grams in a set."""

import random

import pytest

from tests.llm.support import random_words
from tests.support import assert_matches_sql, assert_rows_equal, get_executed_plan
from webgloss.llm import queries, substring_dedup


def reference_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(
        (row_id, (text or "").encode()) for row_id, text in rows if row_id is not None
    ):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_words,
            )
        )
    return results


def normalize_results(df):
    return [
        (
            *(row.doc_id, row.n_words, row.n_removed),
            [position for span in row.removed for position in range(*span)],
            (row.text or "").encode().split(),
        )
        for row in df.collect()
    ]


def test_sample_data_matches_reference_sql_and_reuses_text_shuffle(spark, tiny):
    actual = queries.repeated_passages(spark, tiny)
    assert_matches_sql(actual, tiny, queries.REPEATED_PASSAGES_SQL)
    assert get_executed_plan(actual).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    ("window", "crowded_windows"), [(20, 10_000), (20, 30), (5, 200), (1, 50)]
)
def test_shared_overlapping_and_periodic_passages(documents, window, crowded_windows):
    rng = random.Random(window)
    passages = [random_words(rng, length) for length in (13, 19, 20, 21, 60, 200)]

    def random_segment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(len(passage)) :],
                random_words(rng, rng.randrange(200)),
                random_words(rng, 40, vocabulary=2),
                random_words(rng, rng.randint(1, 15)) * rng.randint(1, 23),
                [
                    f"same-head-{word}-same-tail"
                    for word in random_words(rng, 25, vocabulary=9)
                ],
            ]
        )

    texts = (
        rng.choice(" \n\t").join(random_segment() + random_segment() + random_segment())
        for _ in range(400)
    )
    rows = list(zip(rng.sample(range(-1000, 1000), 400), texts))
    actual = substring_dedup.find_repeated_passages(
        documents(rows), window=window, crowded_windows=crowded_windows
    )
    assert_rows_equal(
        normalize_results(actual), reference_substring_dedup(rows, window)
    )


def test_edge_case_rows_and_conflicting_columns(cluttered):
    long_text = " ".join(random_words(random.Random(4), 150_000) * 2)
    rows = [
        (1, "a  b\tc"),
        (2, " x\na b c  y\n"),
        (3, None),
        (4, ""),
        (5, "é f g"),
        (5, "é f g"),
    ]
    rows += [(6, "A b c"), (7, long_text), (None, "A b c"), (8, "z" * 3_000_000)]
    docs = cluttered(rows)
    actual = substring_dedup.find_repeated_passages(docs, window=3)
    assert_rows_equal(normalize_results(actual), reference_substring_dedup(rows, 3))

    deduped_docs = substring_dedup.remove_repeated_passages(
        docs.filter("doc_id < 7"), window=3
    )
    assert deduped_docs.columns == docs.columns
    expected = [*rows[:1], (2, " x\ny\n"), *rows[2:5], (5, ""), (6, "A b c")]
    assert_rows_equal(
        [row[:3] for row in deduped_docs.collect()],
        [(*row, "salt") for row in expected],
    )


def test_empty_input(documents):
    assert substring_dedup.find_repeated_passages(documents([])).collect() == []
