"""Lexicon term matching, with each match weighted by its surrounding context."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from webgloss.llm.fuzzy_lexicon import FuzzyLexicon
from webgloss.llm.vocabularies import WordCache, build_word_boundaries

# Context cues in English, German, French and Spanish. Second-person words direct a nearby term at
# the reader, while reporting words mark it as reported speech or a mere mention.
SECOND_PERSON_WORDS = frozenset("""you your yours yourself yourselves
    bist dich dir dein deine euch toi tu vous eres usted""".split())
REPORTING_WORDS = frozenset(
    """said says wrote writes called calling quoted word term insult slur
    sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra""".split()
)

# Weight of a match in each context, relative to a match with no context cues.
ADDRESSED, REPORTED, QUOTED = 2.0, 0.4, 0.1
CUE_WINDOW = 5
QUOTE_WINDOW = 25

# A stem is STEM_LETTERS letters followed by STEM_MARK, and matches every word with that prefix.
STEM_LETTERS, STEM_MARK = 5, "-"

_CACHE_BYTES = 32 * 2**20
_OPENING, _CLOSING = "«", "»"
_OPENING_QUOTE = re.compile(r"""["'“„‘‚»](?<![^\s(\[:].)(?=\w)""")
_CLOSING_QUOTE = re.compile(r"""["'”“’‘«](?<=\S.)(?!\w)""")
# Allow symbols inside a word, since they may be obfuscated letters.
_WORD = re.compile(r"\w+(?:[@$!*]+\w+)*")
_WORD_OR_QUOTE = re.compile(f"{_WORD.pattern}|[{_OPENING}{_CLOSING}]")

# Each word and quotation mark is encoded as one integer. Match codes start at _FIRST_MATCH.
_OPENS, _CLOSES, _PLAIN, _ADDRESSES, _REPORTS, _FIRST_MATCH = range(6)
_TOKEN_CODES = {
    _OPENING: _OPENS,
    _CLOSING: _CLOSES,
    **dict.fromkeys(SECOND_PERSON_WORDS, _ADDRESSES),
    **dict.fromkeys(REPORTING_WORDS, _REPORTS),
}


class TermHits(NamedTuple):
    """Term matches for a batch of texts.

    ``n_words`` has one value per text. The other fields have one per distinct (text, edits, term).
    ``strength`` is the Euclidean norm of the context scores, so repeats have diminishing weight.
    """

    n_words: np.ndarray
    text: np.ndarray
    edits: np.ndarray
    term: np.ndarray
    strength: np.ndarray


def extract_candidate_terms(text: bytes) -> list[str]:
    """Return the text's distinct words and any stems shared by more than one of them."""
    words = set(_WORD.findall(text.decode(errors="replace").lower()))
    stem_counts = Counter([word[:STEM_LETTERS] for word in words])
    return [
        *words,
        *(stem + STEM_MARK for stem, count in stem_counts.items() if count > 1),
    ]


class TermFinder:
    """Matches terms and their misspellings, falling back to stems. Lookups are cached per word."""

    def __init__(self, terms: Sequence[str]):
        self._terms = len(terms)
        self._stems = {
            term[:-1]: i for i, term in enumerate(terms) if term.endswith(STEM_MARK)
        }
        self._words = [
            i for i, term in enumerate(terms) if not term.endswith(STEM_MARK)
        ]
        self._lexicon = FuzzyLexicon([terms[i] for i in self._words])
        self._cache = WordCache(
            partial(map, self._codes_of), build_word_boundaries(".,;:?"), _CACHE_BYTES
        )

    def find(self, texts: Sequence[bytes]) -> TermHits:
        packed = self._cache.encode([text.lower() for text in texts])
        codes_per_text = [np.frombuffer(buffer, np.int32) for buffer in packed]
        codes = np.concatenate(codes_per_text)
        offsets = np.cumsum([0, *map(len, codes_per_text)])
        positions = np.flatnonzero(codes >= _FIRST_MATCH)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        scores = _compute_context_scores(
            codes, positions, offsets[text_indices], offsets[text_indices + 1]
        )

        matches = np.column_stack(
            [text_indices, *np.divmod(codes[positions] - _FIRST_MATCH, self._terms)]
        )
        unique_matches, group_ids = np.unique(matches, axis=0, return_inverse=True)
        n_words = np.array(
            [np.count_nonzero(text_codes >= _PLAIN) for text_codes in codes_per_text]
        )
        return TermHits(
            n_words,
            *unique_matches.T,
            np.sqrt(np.bincount(group_ids.ravel(), scores**2)),
        )

    def _codes_of(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace").lower().lstrip()
        if text.isalnum():
            return array("i", [self._code_of(text)]).tobytes()
        normalised = _CLOSING_QUOTE.sub(_CLOSING, _OPENING_QUOTE.sub(_OPENING, text))
        return array(
            "i", map(self._code_of, _WORD_OR_QUOTE.findall(normalised))
        ).tobytes()

    def _code_of(self, token: str) -> int:
        if token in _TOKEN_CODES:
            return _TOKEN_CODES[token]
        if match := self._lexicon.match(token):
            return _FIRST_MATCH + match.edits * self._terms + self._words[match.term]
        stem_index = self._stems.get(token[:STEM_LETTERS])
        return _PLAIN if stem_index is None else _FIRST_MATCH + stem_index


def _compute_context_scores(
    codes: np.ndarray,
    positions: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return the context-based toxicity weight of the match at each position."""

    def distances_to(code: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the previous and next ``code`` in the same text, or infinity."""
        code_positions = np.concatenate(
            [[-1], np.flatnonzero(codes == code), [len(codes)]]
        )
        next_indices = np.searchsorted(code_positions, positions)
        prev_positions = code_positions[next_indices - 1]
        next_positions = code_positions[next_indices]
        prev_distances = np.where(
            prev_positions >= text_starts, positions - prev_positions, np.inf
        )
        return prev_distances, np.where(
            next_positions < text_ends, next_positions - positions, np.inf
        )

    def is_near(code: int) -> np.ndarray:
        return np.minimum(*distances_to(code)) <= CUE_WINDOW

    (prev_open, next_open), (prev_close, next_close) = distances_to(
        _OPENS
    ), distances_to(_CLOSES)
    is_quoted = (
        (prev_open < prev_close)
        & (next_close < next_open)
        & (np.maximum(prev_open, next_close) <= QUOTE_WINDOW)
    )
    cue_weights = np.where(is_near(_ADDRESSES), ADDRESSED, 1) * np.where(
        is_near(_REPORTS), REPORTED, 1
    )
    return np.where(is_quoted, QUOTED, cue_weights)
