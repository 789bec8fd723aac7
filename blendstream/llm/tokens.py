"""Encode texts with a ``tokenizers`` vocabulary file, each distinct word once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# In a byte-level vocabulary a single space between two other characters always
# starts a new token, and a run of letters always ends one.  Cut there, a text
# has the same ids.
ADJACENT_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")
LATIN_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
# Distinct pieces a worker remembers before it starts afresh.
MAX_REMEMBERED = 1_000_000


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Pieces(dict):
    """The ids of pieces of text that follow ``before``; a piece is encoded when first asked for."""

    def __init__(self, tokenizer, before: str, dtype: np.dtype, ends: Pieces | None = None) -> None:
        self.tokenizer, self.before, self.dtype, self.ends = tokenizer, before, dtype, ends

    def __missing__(self, piece: str) -> bytes:
        word = LATIN_LETTERS.match(piece) if self.ends is not None else None
        cut = word.end() if word else len(piece)
        if cut < len(piece) and not piece[cut].isalpha():
            ids = self[piece[:cut]] + self.ends[piece[cut:]]
        else:
            found = self.tokenizer.encode(self.before + piece, add_special_tokens=False)
            ids = np.array(found.ids, self.dtype).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Gives the ids of whole texts as little-endian integers, without special tokens.

    The ids equal those of encoding each text in one call.  Most of a corpus is
    repeated words, so its pieces are encoded once and kept.  Special-token
    strings inside a text are ordinary text.
    """

    def __init__(self, vocabulary: str, dtype: str = "<u4", remembered: int = MAX_REMEMBERED) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.encode_special_tokens = True
        kind = np.dtype(dtype)
        if tokenizer.get_vocab_size() > np.iinfo(kind).max + 1:
            raise ValueError(f"ids of {vocabulary} do not fit {dtype}")
        self.remembered = remembered
        self.plain = Pieces(tokenizer, "", kind)
        self.spaced = Pieces(tokenizer, " ", kind, self.plain)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes of ``dtype``; a null text has none."""
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        if len(self.plain) + len(self.spaced) > self.remembered:
            self.plain.clear()
            self.spaced.clear()
        first, *rest = LONE_SPACE.split(text) if ADJACENT_SPACES.search(text) else text.split(" ")
        return self.plain[first] + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(vocabulary: str, dtype: str = "<u4") -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(vocabulary, dtype)
