"""Lazily computed text metrics for distinguishing prose from low-quality content."""

from collections import Counter
from functools import cached_property
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

REPEAT_WINDOW_WORDS = 8
# Characters that indicate markup, list items, truncated text and sentence endings.
_SYMBOLS = b"#*$%&|<>"
_BULLET_MARKS = tuple(mark.encode() for mark in "-*•‣◦")
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?。！？।")
# Every byte of a non-ASCII character is treated as alphabetic.
_ASCII_NON_ALPHA_NON_SPACE = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalpha() and chr(byte) not in whitespace
)


class TextProfile:
    """Counts and ratios for a UTF-8 text. A ratio is 0 when its denominator is 0."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    def _count(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    def _per_word(self, count: int) -> float:
        return count / max(self.n_words, 1)

    def _per_line(self, count: int) -> float:
        return count / max(len(self.lines), 1)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def word_counts(self) -> Counter:
        """The number of occurrences of each word."""
        return Counter(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.data.decode()) - self._count(whitespace.encode())

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are typical of markup and spam."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated 8-gram, including its first occurrence."""
        ngrams = list(
            zip(*(self.words[k:] for k in range(REPEAT_WINDOW_WORDS)), strict=False)
        )
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        repeat_starts = np.flatnonzero(
            np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64) > 1
        )
        return (
            int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW_WORDS).sum())
            + REPEAT_WINDOW_WORDS
        )

    @property
    def mean_word_length(self) -> float:
        """Code points per word."""
        return self._per_word(self.word_chars)

    @property
    def words_per_line(self) -> float:
        """Words per non-blank line."""
        return self._per_line(self.n_words)

    @property
    def symbols_per_word(self) -> float:
        """Markup and spam characters per word."""
        return self._per_word(self.n_symbols)

    @property
    def digits_per_word(self) -> float:
        """Digits per word."""
        return self._per_word(self._count(digits.encode()))

    @property
    def sentence_ends_per_word(self) -> float:
        """Full stops, question marks and exclamation marks per word."""
        return self._per_word(sum(map(self.data.count, _SENTENCE_TERMINATORS)))

    @property
    def capital_share(self) -> float:
        """The fraction of ASCII letters that are uppercase."""
        n_uppercase = self._count(ascii_uppercase.encode())
        return n_uppercase / max(n_uppercase + self._count(ascii_lowercase.encode()), 1)

    @property
    def letterless_word_share(self) -> float:
        """The fraction of words with no alphabetic character."""
        alpha_words = self.data.translate(None, _ASCII_NON_ALPHA_NON_SPACE).split()
        return self._per_word(self.n_words - len(alpha_words))

    @property
    def repeat_word_share(self) -> float:
        """The fraction of words covered by a repeated 8-gram."""
        return self._per_word(self.n_repeat_words)

    @property
    def stutter_share(self) -> float:
        """The fraction of words that repeat the previous word."""
        return self._per_word(sum(map(eq, self.words, self.words[1:])))

    @property
    def top_word_share(self) -> float:
        """The relative frequency of the most common word."""
        return self._per_word(max(self.word_counts.values(), default=0))

    @property
    def distinct_word_share(self) -> float:
        """The ratio of distinct words to total words (type-token ratio)."""
        return self._per_word(len(self.word_counts))

    @property
    def dup_line_share(self) -> float:
        """The fraction of lines that duplicate an earlier line."""
        return self._per_line(self.n_dup_lines)

    @property
    def bullet_line_share(self) -> float:
        """The fraction of lines that start with a bullet."""
        return self._per_line(
            sum(line.lstrip().startswith(_BULLET_MARKS) for line in self.lines)
        )

    @property
    def ellipsis_line_share(self) -> float:
        """The fraction of lines that end with an ellipsis."""
        return self._per_line(
            sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)
        )
