"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

An obfuscated word is modeled as a lattice in which each character can be kept, replaced by a letter
it resembles, or deleted. Viterbi decoding finds the path that minimizes the channel cost plus the
character language model cost. All costs are in nats.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from millrace.llm.char_model import (
    BOUNDARY_SYMBOL,
    NUM_CONTEXTS,
    ORDER,
    NUM_SYMBOLS,
    to_code_points,
    encode_ngrams,
    build_symbol_table,
)

# The letters that each leetspeak character commonly replaces. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
SUBSTITUTION_COST = 1.5
SEPARATOR_COST = 1.0
# A gap such as " - " is a single obfuscation, so separators after the first are cheap to delete.
WIDER_GAP_COST = 0.1
_MAX_GAP_CHARS = 3
# Double letters are usually correct spelling; three in a row rarely are.
DOUBLE_COLLAPSE_COST = 5.0
RUN_COLLAPSE_COST = 0.5
# Decode a double letter if its cost plus that of the next character exceeds this threshold.
_UNUSUAL_DOUBLE_COST = 12.0
# No decoding keeps more than eight characters of a run, so longer runs only enlarge the lattice.
_LONG_RUN_PATTERN = re.compile(r"((.)\2{7})\2+")
_MAX_CACHED_CHARS = 64
_OTHER, _SPACER, _LETTER, _LOOKALIKE = range(4)
_TEXT_END = "\0"
_PADDING = _TEXT_END * ORDER


class Deobfuscator:
    """Deobfuscates text using the costs from ``fit_character_costs``. Create one per task."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._symbols = build_symbol_table()
        self._kinds = np.where(
            self._symbols == BOUNDARY_SYMBOL, _OTHER, _LETTER
        ).astype(np.uint8)
        self._kinds[to_code_points(SEPARATORS)] = _SPACER
        self._kinds[to_code_points("".join(HOMOGLYPHS))] = _LOOKALIKE
        self._decoded = lru_cache(maxsize=1 << 16)(self.decode)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every span that looks obfuscated."""
        terminated = (
            text.replace(_TEXT_END, " ") + _TEXT_END for text in texts.to_pylist()
        )
        joined = "".join([_PADDING, *terminated, _PADDING]).lower()
        parts, cursor = [], len(_PADDING)
        for start, stop in self._suspect_stretches(to_code_points(joined)):
            decode = self._decoded if stop - start <= _MAX_CACHED_CHARS else self.decode
            parts += joined[cursor:start], decode(joined[start:stop])
            cursor = stop
        parts.append(joined[cursor:])
        return pa.array("".join(parts).split(_TEXT_END)[: len(texts)], pa.string())

    def decode(self, span: str) -> str:
        """Return the most likely original of a lowercase span aligned to word boundaries."""
        # Maps each language model context to its best path's cost and backpointer chain.
        paths = {BOUNDARY_SYMBOL: (0.0, None)}
        for candidates in [
            *build_lattice(_LONG_RUN_PATTERN.sub(r"\1", span)),
            [(" ", 0.0)],
        ]:
            next_paths = {}
            for output, channel_cost in candidates:
                for context, (cost, backpointer) in paths.items():
                    next_context, lm_cost = self._step(context, output)
                    total_cost = cost + channel_cost + lm_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (output, backpointer)
            paths = next_paths
        outputs = []
        backpointer = paths[BOUNDARY_SYMBOL][1][1]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))

    def _step(self, context: int, output: str) -> tuple[int, float]:
        if not output:
            return context, 0.0
        symbol = self._symbols.item(min(ord(output), len(self._symbols) - 1))
        ngram = context * NUM_SYMBOLS + symbol
        return (
            BOUNDARY_SYMBOL if symbol == BOUNDARY_SYMBOL else ngram % NUM_CONTEXTS
        ), self._costs.item(ngram)

    def _suspect_stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the (start, stop) spans of words and spaced-out letters that may be obfuscated."""
        char_types = self._kinds.take(codes, mode="clip")
        is_letter = char_types == _LETTER
        is_glyph = char_types >= _LETTER
        is_separator = char_types == _SPACER
        is_gap = (
            is_separator
            & _previous_values(is_glyph)
            & _next_values(is_glyph)
            & (codes != ord(" "))
        )
        is_gap[_find_spaced_word_gaps(is_glyph, is_separator)] = True
        # After a word, treat "!", "*" and any tripled character as emphasis rather than letters.
        trailing = np.flatnonzero(
            (char_types == _LOOKALIKE) & _previous_values(is_letter)
        )
        is_punctuation = np.isin(codes[trailing], to_code_points("!*"))
        is_emphasis = is_punctuation | _is_triple_repeat(codes, trailing + 1)
        flagged_positions = [
            np.flatnonzero(
                is_gap | (char_types == _LOOKALIKE) & _next_values(is_letter)
            ),
            trailing[~is_emphasis],
            self._odd_repeats(codes, is_letter),
        ]
        boundaries = np.flatnonzero(~(is_glyph | is_gap))
        ends = np.unique(np.searchsorted(boundaries, np.concatenate(flagged_positions)))
        spans = zip(
            (boundaries[ends - 1] + 1).tolist(), boundaries[ends].tolist(), strict=True
        )
        return ((start, stop) for start, stop in spans if is_letter[start:stop].any())

    def _odd_repeats(self, codes: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
        repeats = np.flatnonzero(is_letter & (codes == _previous_values(codes)))
        window = [
            self._symbols.take(codes[repeats - k], mode="clip")
            for k in range(-1, ORDER)
        ]
        cost = (
            self._costs[encode_ngrams(window[:-1])]
            + self._costs[encode_ngrams(window[1:])]
        )
        return repeats[
            _is_triple_repeat(codes, repeats) | (cost > _UNUSUAL_DOUBLE_COST)
        ]


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate (output, channel cost) pairs for each character."""
    for index, character in enumerate(span):
        letters = HOMOGLYPHS.get(character, "")
        candidates = [(character, 0.0)]
        candidates += [
            (letter, SUBSTITUTION_COST + math.log(len(letters))) for letter in letters
        ]
        if character in SEPARATORS or character == "*":
            widens_gap = (
                character != "*" and index > 0 and span[index - 1] in SEPARATORS
            )
            candidates.append(("", WIDER_GAP_COST if widens_gap else SEPARATOR_COST))
        elif index and character == span[index - 1]:
            in_long_run = character * 3 in span[max(index - 2, 0) : index + 2]
            candidates.append(
                ("", RUN_COLLAPSE_COST if in_long_run else DOUBLE_COLLAPSE_COST)
            )
        yield candidates


def _find_spaced_word_gaps(
    is_glyph: np.ndarray, is_separator: np.ndarray
) -> np.ndarray:
    """Return the positions of separators within runs of three or more isolated glyphs."""
    isolated = np.flatnonzero(
        is_glyph & ~_previous_values(is_glyph) & ~_next_values(is_glyph)
    )
    widths = np.diff(isolated) - 1
    # One row per gap. Narrow gaps are padded by repeating their last position.
    positions = isolated[:-1, None] + np.minimum(
        np.arange(1, _MAX_GAP_CHARS + 1), widths[:, None]
    )
    is_gap = np.pad((widths <= _MAX_GAP_CHARS) & is_separator[positions].all(axis=1), 1)
    return positions[is_gap[1:-1] & (is_gap[:-2] | is_gap[2:])].ravel()


def _previous_values(values: np.ndarray) -> np.ndarray:
    return np.roll(values, 1)


def _next_values(values: np.ndarray) -> np.ndarray:
    return np.roll(values, -1)


def _is_triple_repeat(codes: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (codes[centers - 1] == codes[centers]) & (
        codes[centers + 1] == codes[centers]
    )
