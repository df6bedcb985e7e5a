"""Tests for expanding blocklist regexes and guessing domains for open-ended patterns."""

import itertools
import random
import re
import string

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_parquet_column
from webgloss.builders import spam


def list_lines(frame, **lines_by_list):
    rows = [
        (list_name, line)
        for list_name, lines in lines_by_list.items()
        for line in lines
    ]
    return frame(
        [
            (i, list_name, "file", i + 2, line)
            for i, (list_name, line) in enumerate(rows)
        ],
        "list_lines",
    )


def test_expansion_equals_regex_matches(frame):
    rng = random.Random(4)
    fragments = ["a", "b?", r"\-", r"\-?", "(a|b)", "(?:|ab)", "(?:a|b-)?", "()"]
    patterns = {
        "".join(rng.choices(fragments, k=rng.randint(1, 3))) + r"x\.test"
        for _ in range(300)
    }
    domains = [
        "".join(chars) + "x.test"
        for n in range(7)
        for chars in itertools.product("ab-", repeat=n)
    ]
    expanded_df = spam.expanded_patterns(list_lines(frame, spam_patterns=patterns))
    expected = [
        (pattern, sorted(filter(re.compile(pattern).fullmatch, domains)))
        for pattern in patterns
    ]
    assert_rows_equal(expanded_df.select("pattern", "domains"), expected)


def test_rejects_open_ended_and_malformed_patterns(frame):
    patterns = [
        r"a.*\.test",
        r"a[0-9]+\.test",
        r"((a|b)|c)\.test",
        r"a\.(test",
        r"a|b\.test",
        "kalo",
    ]
    expanded_df = spam.expanded_patterns(list_lines(frame, spam_patterns=patterns))
    assert_rows_equal(
        expanded_df.select("pattern", "domains", "rejected"),
        [(pattern, [], True) for pattern in patterns],
    )


def test_guesses_domains_for_rejected_patterns(frame):
    expected = {
        r"\bwild.*\.test": {"wild.test"},
        r"(?<=//|\.)behind\.test\b": {"behind.test"},
        r"\b(?:nest(?:a|b)|x)\.xa": {"nesta.xa", "nestb.xa", "x.xa"},
        r"open\.(?:test|xa": {"open.test", "open.xa"},
        r"^path.test/spam$": {"path.test"},
        r"count\d+\.test": {f"count{n}.test" for n in (*range(10), 247)},
        r"\bbare\b": {"bare.test", "bare.xa", "bare.co.zz"},
        r"\w+\.test": set(),
        r".*\.test": set(),
        r"a)b[": set(),
    }
    lines_df = list_lines(
        frame,
        spam_patterns=[r"exact\.(test|xa)", *expected],
        popularity=["1,count247.test", "2,Bare.co.zz", "3,barely.test", "4,wild.test"],
    )
    guesses = spam.guessed_domains(lines_df).collect()
    assert {
        pattern: {row.domain for row in guesses if row.pattern == pattern}
        for pattern in expected
    } == expected
    assert {row.domain for row in guesses if row.known} == {
        "count247.test",
        "bare.co.zz",
        "wild.test",
    }

    flagged_domains = {
        row.domain for row in spam.spam_flags(lines_df, with_guesses=True).collect()
    }
    assert flagged_domains == {"exact.test", "exact.xa"}.union(*expected.values())


def test_guesses_domains_for_character_classes_ranges_and_quantifiers(frame):
    expected = {
        r"casino\d{3}\.test": {"casino000.test", "casino777.test"},
        r"(?:ab){2}\.test": {"abab.test"},
        r"buy[abc]\.test": {"buya.test", "buyb.test", "buyc.test"},
        r"pills[a-z]\.test": {
            f"pills{letter}.test" for letter in string.ascii_lowercase
        },
        r"loan[1-5]\.test": {f"loan{digit}.test" for digit in "12345"},
        r"cheap[-_.]?meds\.test": {
            f"cheap{separator}meds.test" for separator in ("", "-", "_", ".")
        },
        r"shop\w+\.test": {
            f"shop{suffix}.test"
            for suffix in (*string.ascii_lowercase, *range(10), "_", "ping")
        },
        r"kalo\.[a-z]{2,3}": {"kalo.aa", "kalo.xa", "kalo.qm", "kalo.test"},
        r"\bmira(?:-(?:x{2}|24))+\.xb$": {"mira-xx.xb", "mira-24.xb"},
        r"\bNULI.{0,12}\.zz/spam\d*": {"nuli.zz", "nulifata.zz"},
        r"broken[a-z\.qm": set(),
    }
    known_domains = "casino777.test casino77.test cheap.meds.test shopping.test kalo.qm nulifata.zz".split()
    lines_df = list_lines(
        frame,
        spam_patterns=[r"exact\.(test|xa)", *expected],
        popularity=[
            f"{rank},{domain}" for rank, domain in enumerate(known_domains, start=1)
        ],
    )
    guesses = spam.guessed_domains(lines_df).collect()
    assert {
        pattern: {row.domain for row in guesses if row.pattern == pattern}
        for pattern in expected
    } == expected


def test_large_pattern_expansion_is_split_across_partitions(frame):
    lines_df = list_lines(frame, spam_patterns=["(a|b)" * 17 + r"\.test", "a.*"])
    domains_df = spam.pattern_domains(lines_df)
    partition_counts = (
        domains_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("domain"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == 2**17
        > 1.5 * max(row[1] for row in partition_counts)
    )
    assert domains_df.filter("pattern = 'a.*' AND domain IS NULL").count() == 1


def test_guesses_on_sample_data_match_their_patterns(runs):
    run = runs["guess_open_pattern_domains"]
    guesses = run.rows
    unguessed_ids = read_parquet_column(
        run.output / "unguessed_patterns.parquet", "line_id"
    )
    rejected_ids = {
        row.line_id for row in runs["expand_blocklist_patterns"].rows if row.rejected
    }
    assert sorted([*{row.line_id for row in guesses}, *unguessed_ids]) == sorted(
        rejected_ids
    )
    assert len(unguessed_ids) < 0.2 * len(rejected_ids)
    for row in guesses:
        balanced_pattern = row.pattern + ")" * (
            row.pattern.count("(") - row.pattern.count(")")
        )
        pattern = balanced_pattern.replace(r"(?<=//|\.)", "")
        assert row.line_id in rejected_ids and re.search(
            pattern, row.domain, re.IGNORECASE
        ), row
