"""Encode text as token IDs using a Hugging Face ``tokenizers`` vocabulary file."""

import os
import re
import struct
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64
# Latin and Russian letters that are unchanged by NFC normalization and lowercase to one character.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЁА-яё"
_TRAILING_PUNCTUATION = r'.,;:!?#$%&*)"'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")
_PROBE_TEXT = (
    " Two  WORDS,\n\tit's x2.5 (Été)!! Naïve: unpronounceable;#\r\n中文 e.g. ".encode()
)


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so the file only needs to exist on the driver.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"give the tokenizer's folder or set {TOKENIZER_DIR_ENV_VAR}")
    return (Path(folder) / filename).read_text(encoding="utf-8")


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder(dict):
    """Caching encoder that returns exactly the tokenizer's IDs, without adding special tokens.

    Create one instance per worker. Most words in a corpus are repeats, so if the tokenizer
    lowercases and splits on whitespace and punctuation, each distinct word is encoded once and
    cached. A probe text detects whether this holds; other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = (
            filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x80, 0x500)))
            if pre_tokenizer
            else ()
        )
        self._spellings = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0] for char in letters
        }
        self._tokenize = self._tokenizer.model.tokenize
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_in_word_tokens = any(
            _PLAIN_WORD_PATTERN.fullmatch(f"a{token.content}") for token in added_tokens
        )
        self.by_word = not has_in_word_tokens and self._encode_words(
            _PROBE_TEXT
        ) == self._encode_whole(_PROBE_TEXT)

    def encode(self, data: bytes) -> bytes:
        """Encode UTF-8 text as packed token IDs."""
        return self._encode_words(data) if self.by_word else self._encode_whole(data)

    def _encode_whole(self, data: bytes) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(data.decode(), add_special_tokens=False).ids
        )

    def _encode_words(self, data: bytes) -> bytes:
        # Evict the newest entries: common words are cached first, so these are the least likely to recur.
        if len(self) > _MAX_CACHED_WORDS:
            for _ in range(len(self) // 4):
                self.popitem()
        return b"".join(map(self.__getitem__, data.split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode a word on a cache miss. Words of plain letters go directly to the tokenizer's model."""
        text = word.decode()
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(text)
        if not plain_match:
            ids = self._encode_whole(word)
        elif (letters := plain_match[1].lower()) != text:
            ids = self[letters.encode()] + self[plain_match[2].encode()]
        else:
            pre_tokenized = text if text.isascii() else text.translate(self._spellings)
            ids = pack_token_ids([token.id for token in self._tokenize(pre_tokenized)])
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
