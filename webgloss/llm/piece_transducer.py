"""A SentencePiece model as a weighted finite-state transducer from text to token ids.

The transducer is the lazy composition of three components:

- The normaliser deterministically rewrites characters and replaces spaces with a marker.
- The lexicon is a trie of the pieces. Each final state emits an id and returns to the root. An
  out-of-vocabulary character takes a fallback arc that emits its UTF-8 bytes or the unknown id.
- The grammar defines which pieces may be adjacent.

In a unigram model, a piece's weight is its negated score and any pieces may be adjacent. BPE scores
are merge ranks, so summing them is meaningless. Instead, a sequence is the BPE encoding if and only
if no merge would have joined any adjacent pair (Berglund et al., "Constructing a BPE Tokenization
DFA", 2024). The BPE grammar gives valid pairs weight 0 and all others infinite weight. In both
cases, the shortest path in the tropical semiring yields the same ids as SentencePiece.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import cache, lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from webgloss.llm.piece_models import PieceModel, PieceType
from webgloss.llm.vocabularies import concat_segments

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 2**18
# The initial grammar state, also used after any token that never merges.
_NO_PIECE = ""


class Normaliser:
    """Applies longest-match rewrite rules, then normalises whitespace."""

    def __init__(self, model: PieceModel):
        self._model = model
        user_symbols = [
            piece.text for piece in model.pieces if piece.type == PieceType.USER_DEFINED
        ]
        self._rules = model.rewrites and model.rewrites | {
            symbol: symbol for symbol in user_symbols
        }
        self._longest = max(map(len, self._rules), default=0)
        # Match the character runs that a rule could apply to; all other text is copied unchanged.
        single_chars = "".join(source for source in self._rules if len(source) == 1)
        continuation_chars = "".join(
            {char for source in self._rules for char in source[1:]}
        )
        patterns = (
            continuation_chars and f".?[{re.escape(continuation_chars)}]+",
            single_chars and f"[{re.escape(single_chars)}]",
        )
        self._run = re.compile("|".join(filter(None, patterns)), re.DOTALL)

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._rules:
            text = self._run.sub(lambda match: self._rewritten(match[0]), text)
        if self._model.squeezes_spaces:
            text = re.sub("  +", " ", text.lstrip(" "))
        text = (" " * self._model.adds_leading_space + text).replace(" ", SPACE_MARK)
        return text.rstrip(SPACE_MARK) if self._model.squeezes_spaces else text

    def _rewritten(self, run: str) -> str:
        parts, start = [], 0
        while start < len(run):
            prefixes = (
                run[start : start + length] for length in range(self._longest, 0, -1)
            )
            source = next(
                (prefix for prefix in prefixes if prefix in self._rules), run[start]
            )
            parts.append(self._rules.get(source, source))
            start += len(source)
        return "".join(parts)


class _Arc(NamedTuple):
    """A transition back to the lexicon root, with its output ids, weight and next grammar state."""

    ids: tuple[int, ...]
    weight: float
    state: str


@dataclass(slots=True)
class _LexiconState:
    following: dict[str, _LexiconState] = field(default_factory=dict)
    arc: _Arc | None = None


class _MergeStage(NamedTuple):
    """One step in a piece's BPE merges: its first and last symbols, and the next merge's score."""

    first: str
    last: str
    next_score: float


class MergeGrammar:
    """Allows two BPE pieces to be adjacent if no merge crosses their boundary at any stage."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._stages = cache(self._stages_of)
        self.allows = lru_cache(_PAIR_CACHE_SIZE)(self._allows)

    def _stages_of(self, piece: str) -> list[_MergeStage] | None:
        """Return the merge stages that build the piece, or ``None`` if BPE cannot produce it."""
        symbols, stages = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                return None
            stages.append(_MergeStage(symbols[0], symbols[-1], scores[best_idx]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*stages, _MergeStage(piece, piece, -math.inf)]

    def _allows(self, left: str, right: str) -> bool:
        if self._stages(right) is None:
            return False
        if _NO_PIECE in (left, right):
            return True
        left_stages = iter(self._stages(left))
        right_stages = iter(self._stages(right))
        left_stage = next(left_stages)
        right_stage = next(right_stages)
        while left_stage and right_stage:
            # When scores are tied, the leftmost merge is applied first.
            boundary_score = self._scores.get(
                left_stage.last + right_stage.first, -math.inf
            )
            if (
                boundary_score > left_stage.next_score
                and boundary_score >= right_stage.next_score
            ):
                return False
            if left_stage.next_score >= right_stage.next_score:
                left_stage = next(left_stages, None)
            else:
                right_stage = next(right_stages, None)
        return True


class PieceTransducer:
    """Encodes normalised text by shortest-path search, and decodes by mapping ids back to text."""

    def __init__(self, model: PieceModel):
        self.normalise = Normaliser(model)
        self._model = model
        ids_by_type = {piece_type: {} for piece_type in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_type[piece.type][piece.text] = piece_id
        if model.is_bpe and (
            ids_by_type[PieceType.UNUSED] or ids_by_type[PieceType.USER_DEFINED]
        ):
            raise ValueError(
                "BPE models with unused or user-defined pieces are not supported"
            )
        (self.unknown_id,) = ids_by_type[PieceType.UNKNOWN].values()
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for text, piece_id in ids_by_type[PieceType.BYTE].items()
        }

        scores = {
            text: model.pieces[piece_id].score
            for text, piece_id in ids_by_type[PieceType.NORMAL].items()
        }
        self._root = _LexiconState()
        self._allows = MergeGrammar(scores).allows
        self._fallback_weight = (
            0 if model.is_bpe else _UNKNOWN_PENALTY - min(scores.values())
        )
        for text, piece_id in (
            ids_by_type[PieceType.NORMAL] | ids_by_type[PieceType.USER_DEFINED]
        ).items():
            weight, state = (
                (0, text) if model.is_bpe else (-scores.get(text, 0), _NO_PIECE)
            )
            self._add(text, _Arc((piece_id,), weight, state))

        surfaces = [self._surface(piece.text, piece.type) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(
            [piece.type == PieceType.CONTROL for piece in model.pieces]
        )

    def input_of(self, text: str) -> bytes:
        """Return the normalised text as UTF-8, with space markers replaced by plain spaces."""
        return self.normalise(text).replace(SPACE_MARK, " ").encode()

    def borders(self) -> np.ndarray:
        """Return a mask of the byte pairs that always have a token boundary between them."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for surface in self._surfaces.to_pylist():
            for pair in zip(surface, surface[1:]):
                is_boundary[pair] = False
        return is_boundary

    def shortest_path(self, segment: bytes) -> list[int]:
        """Compose an input segment with the transducer and return the ids on the shortest path.

        Runs Dijkstra's algorithm over the composed states, each a pair of text position and grammar
        state. Among paths of equal weight, the one furthest into the text is expanded first.
        """
        text = segment.decode().replace(" ", SPACE_MARK)
        allows = self._allows
        visited = {}
        # Heap entries are (path weight, remaining characters, predecessor state, last arc).
        heap = [(0, len(text), None, _Arc((), 0, _NO_PIECE))]
        while True:
            weight, remaining, predecessor, arc = heappop(heap)
            current = len(text) - remaining, arc.state
            if current in visited or (
                predecessor and not allows(predecessor[1], arc.state)
            ):
                continue
            visited[current] = predecessor, arc
            if not remaining:
                break
            for end, arc in self._arcs_at(text, current[0]):
                heappush(heap, (weight + arc.weight, len(text) - end, current, arc))

        reversed_ids = []
        while current:
            current, arc = visited[current]
            reversed_ids += arc.ids[::-1]
        return reversed_ids[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing invalid UTF-8 bytes with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        control_positions = np.flatnonzero(self._is_control[ids])
        segments = concat_segments(
            self._surfaces.take(ids), [0, *control_positions, len(ids)]
        )
        text = "".join(map(_decode_utf8, segments))
        first_piece = next(
            (
                self._model.pieces[piece_id].text
                for piece_id in ids
                if not self._is_control[piece_id]
            ),
            "",
        )
        strip_leading_space = (
            self._model.adds_leading_space or self._model.squeezes_spaces
        )
        return (
            text[1:]
            if strip_leading_space and first_piece.startswith(SPACE_MARK)
            else text
        )

    def _add(self, text: str, arc: _Arc) -> None:
        state = self._root
        for char in text:
            state = state.following.setdefault(char, _LexiconState())
        state.arc = arc

    def _arcs_at(self, text: str, start: int) -> list[tuple[int, _Arc]]:
        arcs, state = [], self._root
        for end in range(start, len(text)):
            if not (state := state.following.get(text[end])):
                break
            if state.arc:
                arcs.append((end + 1, state.arc))
        if not arcs or arcs[0][0] > start + 1:
            byte_ids = (
                [self._byte_ids[byte] for byte in text[start].encode()]
                if self._byte_ids
                else None
            )
            ids = tuple(byte_ids or [self.unknown_id])
            arcs.append((start + 1, _Arc(ids, self._fallback_weight, _NO_PIECE)))
        return arcs

    def _surface(self, text: str, piece_type: PieceType) -> bytes:
        if piece_type == PieceType.BYTE:
            return bytes([int(text[1:-1], 16)])
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self._model.unknown_surface,
        }
        return special_surfaces.get(piece_type, text.replace(SPACE_MARK, " ")).encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )
