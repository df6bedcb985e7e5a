"""Extract plain text and domain mentions from wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import UNICODE_FLAGS, Text, all_matches

# (pattern, replacement) pairs for stripping wiki markup. The order matters.
#
# A pattern that fails on a missing closing delimiter would be retried, and fail again, at every
# opening delimiter up to that point. The second alternative consumes that span and leaves it
# unchanged, which keeps matching linear.
MARKUP_REWRITES = (
    (r"'''?", ""),  # bold and italics
    (
        r"\[\[(?:[^|\]]*\|)?([^\]]*)\]\]|(\[\[[^\]]*)",
        "$1$2",
    ),  # wiki links (keep the label)
    (
        r"\[https?://\S+\s*([^\]]*)\]|(\[https?://[^\]]*+\z)",
        "$1$2",
    ),  # external links (keep the label)
    (r"(?s)<ref[^>]*>.*?</ref>|(<ref.*)", "$1"),  # footnotes
    (r"<ref[^/]*/>|(<ref[^/]*)", "$1"),  # reused footnotes (self-closing)
    (r"<[^>]+>|(<[^>]+)", "$1"),  # other tags
    (r"\{\{[^}]*\}\}|(\{\{[^}]*)", "$1"),  # templates
    (r"\s+", " "),
)

# Domain patterns for free text: short matches two or three labels, long matches two or more.
# Suffixes are not validated, so "index.html" also counts as a mention.
SHORT_DOMAIN_PATTERN = (
    r"(?:https?://)?(?:www\.)?([a-z0-9][-a-z0-9]*+\.[a-z]{2,}(?:\.[a-z]{2,})?)"
)
LONG_DOMAIN_PATTERN = (
    r"(?:https?://)?(?:www\.)?([a-z0-9][-a-z0-9]*+(?:\.[a-z0-9][-a-z0-9]*+)++)"
)
MIN_LONG_DOMAIN_LENGTH = 5

# A match that fails at the start of a word also fails inside it. Skipping those attempts keeps
# the search linear in the length of the word.
_AT_WORD_START = r"(?i)(?:\G|(?<![-a-z0-9]))-*+"


def plain_text(markup: Text) -> Column:
    """Convert wiki markup to a single trimmed line of plain text, keeping link labels."""
    for pattern, replacement in MARKUP_REWRITES:
        markup = F.regexp_replace(markup, UNICODE_FLAGS + pattern, replacement)
    return F.trim(markup)


def extract_short_domains(text: Text) -> Column:
    """Extract distinct domains of two or three labels, case preserved, in order of appearance."""
    return F.array_distinct(all_matches(text, _AT_WORD_START + SHORT_DOMAIN_PATTERN))


def extract_long_domains(text: Text) -> Column:
    """Extract distinct domains of two or more labels, lowercased, in order of appearance."""
    matches = all_matches(text, _AT_WORD_START + LONG_DOMAIN_PATTERN)
    mentions = F.filter(
        matches, lambda mention: F.length(mention) >= MIN_LONG_DOMAIN_LENGTH
    )
    return F.array_distinct(F.transform(mentions, lambda mention: F.lower(mention)))
