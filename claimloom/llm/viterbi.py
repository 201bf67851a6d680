"""Single-pass subword segmentation using a Viterbi search driven by an Aho-Corasick automaton.

After each byte, the automaton's output links list the pieces that end there, longest first. Each
relaxes the best score at that position. Unigram scores are log probabilities. BPE scores are merge
ranks, which are not additive. However, the BPE output is the only sequence in which BPE would leave every
adjacent pair unchanged (Berglund and van der Merwe, 2023). For BPE, a transition therefore scores zero if
the new piece may follow the previous one, and is disallowed otherwise.
"""

from __future__ import annotations

from collections import deque
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import build_list_array
from claimloom.llm.piece_model import BYTE, NORMAL, PieceModel

NO_PIECE = -1
UNKNOWN_PENALTY = 10.0
# The search is vectorized across spans. The few spans longer than this are searched individually.
LONG_SPAN_BYTES = 256
PAIR_CACHE_SLOTS = 2_097_143


class Automaton:
    """Aho-Corasick automaton over a model's pieces.

    ``moves[state, byte]`` is the next state, ``longest[state]`` the longest piece that ends there,
    and ``shorter[piece]`` the output link to the next. Each chain ends with the piece of the last byte.
    """

    def __init__(self, model: PieceModel):
        normal_ids = model.ids_by_surface(NORMAL)
        byte_ids = model.ids_by_surface(BYTE)
        children: list[dict[int, int]] = [{}]
        piece_by_state = {}
        for surface in [*byte_ids, *normal_ids]:
            state = 0
            for byte in surface:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            if surface in normal_ids:
                piece_by_state[state] = normal_ids[surface]

        self.moves = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        self.longest = np.full(len(children), NO_PIECE)
        self.shorter = np.full(len(model.surfaces), NO_PIECE)
        queue = deque([(0, 0)])
        while queue:
            state, failure = queue.popleft()
            self.moves[state] = self.moves[failure]
            for byte, child in children[state].items():
                suffix = self.moves.item(state, byte)
                self.moves[state, byte] = child
                self.longest[child] = (
                    self.longest[suffix] if state else byte_ids[bytes([byte])]
                )
                if child in piece_by_state:
                    self.shorter[piece_by_state[child]] = self.longest[child]
                    self.longest[child] = piece_by_state[child]
                queue.append((child, suffix))


class MergeRules:
    """Checks whether two pieces can be adjacent in BPE output. Results are kept in a fixed-size cache."""

    def __init__(self, model: PieceModel):
        pieces = zip(model.surfaces, model.kinds)
        self._texts = [
            surface.decode() if kind == NORMAL else "" for surface, kind in pieces
        ]
        self._ranks = {
            text: -score for text, score in zip(self._texts, model.scores) if text
        }

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache with entries encoded as ``2 * pair_id + is_allowed``."""
        return np.full(PAIR_CACHE_SLOTS, -1)

    def allows(self, left: int, right: int) -> bool:
        pair_id = left * len(self._texts) + right
        slot = pair_id % PAIR_CACHE_SLOTS
        if self._verdicts.item(slot) >> 1 != pair_id:
            parts = [text for text in (self._texts[left], self._texts[right]) if text]
            self._verdicts[slot] = 2 * pair_id + (self._merge("".join(parts)) == parts)
        return bool(self._verdicts.item(slot) & 1)

    def allow_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_ids = left * len(self._texts) + right
        cached = self._verdicts[pair_ids % PAIR_CACHE_SLOTS]
        allowed = (cached & 1).astype(bool)
        misses = np.flatnonzero(cached >> 1 != pair_ids)
        allowed[misses] = list(
            map(self.allows, left[misses].tolist(), right[misses].tolist())
        )
        return allowed

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, np.inf) for left, right in pairwise(parts)
            ]
            index = ranks.index(min(ranks))
            if ranks[index] == np.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


class Lattice(NamedTuple):
    """Viterbi lattice with a start cell for each span of text and one cell after each of its bytes."""

    byte: np.ndarray
    best_score: np.ndarray
    last_piece: np.ndarray
    on_path: np.ndarray


class Segmenter:
    """Finds the best sequence of pieces for each text."""

    def __init__(self, model: PieceModel):
        self._automaton = Automaton(model)
        self._rules = MergeRules(model) if model.is_bpe else None
        self._sizes = np.array([len(surface) for surface in model.surfaces])
        self._scores = (
            np.zeros(len(self._sizes)) if model.is_bpe else _unigram_scores(model)
        )
        # Byte pieces never merge, so one can serve as the start sentinel.
        self._opening = model.kinds.index(BYTE)
        self._is_seam = np.ones(1 << 16, bool)
        surfaces = model.ids_by_surface(NORMAL)
        self._is_seam[
            [low | high << 8 for surface in surfaces for low, high in pairwise(surface)]
        ] = False

    def segment(self, texts: list[bytes]) -> pa.ListArray:
        """Return the piece ids of each text.

        A byte pair that occurs in no piece is always a piece boundary. Texts are split at these
        boundaries into roughly word-sized spans, and each distinct span is searched once.
        """
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = self._is_seam[
            np.ndarray(len(data) + 1, "<u2", b"\0" + data + b"\0", strides=(1,)).copy()
        ]
        is_boundary[text_bounds] = True
        span_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(span_bounds), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(span_bounds) - 1, buffers
        ).dictionary_encode()
        paths = self._best_paths(spans.dictionary).take(spans.indices)
        return build_list_array(
            paths.values,
            paths.offsets.to_numpy()[span_bounds.searchsorted(text_bounds)],
        )

    def _best_paths(self, spans: pa.LargeBinaryArray) -> pa.ListArray:
        _, offsets, content = spans.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(spans) + 1)
        data = np.insert(np.frombuffer(content, np.uint8, bounds[-1]), bounds[:-1], 0)
        starts = bounds[:-1] + np.arange(len(spans))
        lengths = np.diff(bounds)
        lattice = Lattice(
            data,
            *(
                np.full(len(data), fill_value)
                for fill_value in (-np.inf, self._opening, False)
            ),
        )
        lattice.best_score[starts] = 0
        is_long = lengths > LONG_SPAN_BYTES
        self._search_together(lattice, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._search_alone(lattice, int(start), int(length))
        piece_ends = np.flatnonzero(lattice.on_path)
        path_bounds = np.append(piece_ends.searchsorted(starts), len(piece_ends))
        return build_list_array(
            lattice.last_piece[piece_ends].astype(np.int32), path_bounds
        )

    def _search_together(
        self, lattice: Lattice, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        data, best_score, last_piece, on_path = lattice
        automaton, rules = self._automaton, self._rules
        by_length = np.argsort(lengths.astype(np.uint16), kind="stable")
        starts = starts[by_length]
        lengths = lengths[by_length]
        states = np.zeros(len(starts), np.int64)
        for position in range(1, lengths.max(initial=0) + 1):
            active = slice(lengths.searchsorted(position), None)
            cells = starts[active] + position
            states[active] = automaton.moves.take(states[active] * 256 + data[cells])
            pieces = automaton.longest[states[active]]
            while len(cells):
                prev_cells = cells - self._sizes[pieces]
                scores = best_score[prev_cells] + self._scores[pieces]
                is_better = (
                    rules.allow_each(last_piece[prev_cells], pieces)
                    if rules
                    else scores > best_score[cells]
                )
                improved = np.flatnonzero(is_better)
                best_score[cells[improved]], last_piece[cells[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = automaton.shorter[pieces]
                if rules:
                    pieces[improved] = NO_PIECE
                remaining = np.flatnonzero(pieces != NO_PIECE)
                cells = cells[remaining]
                pieces = pieces[remaining]
        cells = starts + lengths
        while len(cells):
            on_path[cells] = True
            cells = cells - self._sizes[last_piece[cells]]
            cells, starts = cells[cells > starts], starts[cells > starts]

    def _search_alone(self, lattice: Lattice, start: int, length: int) -> None:
        data, best_score, last_piece, on_path = map(memoryview, lattice)
        automaton, rules = self._automaton, self._rules
        tables = (
            automaton.moves,
            automaton.longest,
            automaton.shorter,
            self._sizes,
            self._scores,
        )
        transitions, longest_match, output_links, sizes, scores = map(
            memoryview, tables
        )
        state = 0
        for cell in range(start + 1, start + length + 1):
            state = transitions[state, data[cell]]
            piece = longest_match[state]
            while piece != NO_PIECE:
                prev_cell = cell - sizes[piece]
                score = best_score[prev_cell] + scores[piece]
                if score > best_score[cell] and (
                    not rules or rules.allows(last_piece[prev_cell], piece)
                ):
                    best_score[cell], last_piece[cell] = score, piece
                piece = output_links[piece]
        cell = start + length
        while cell > start:
            on_path[cell] = True
            cell -= sizes[last_piece[cell]]


def _unigram_scores(model: PieceModel) -> np.ndarray:
    """Return piece scores in which an out-of-vocabulary character scores below any normal piece.

    The penalty is assigned to the character's leading UTF-8 byte; continuation bytes score zero.
    """
    scores = np.array(model.scores)
    unknown_score = (
        scores[list(model.ids_by_surface(NORMAL).values())].min(initial=0)
        - UNKNOWN_PENALTY
    )
    for (byte,), piece in model.ids_by_surface(BYTE).items():
        scores[piece] = 0 if byte >> 6 == 0b10 else unknown_score
    return scores
