"""Token ids of whole texts with a byte-level BPE tokenizer file.

The tokenizer splits text before every space that is followed by a visible
character, so a text's ids are those of its space-separated words in turn.  Each
worker therefore keeps the ids of words it has met: the library runs once per
distinct word, not once per occurrence.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np

#: A space before white space or the end: such texts are encoded in one piece.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
#: Characters of words whose ids a worker keeps; at about 20 bytes of memory each.
MAX_CACHED_CHARS = 6_000_000


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.starts_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.words: dict[str, bytes] = {}
        self.cached_chars = 0

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode unknown words as one text; each begins with the only token that starts with a space."""
        if self.cached_chars > MAX_CACHED_CHARS:
            self.words.clear()
            self.cached_chars = 0
        new = list(words)
        ids = self._encode(" " + " ".join(new))
        starts = [*(4 * np.flatnonzero(self.starts_word[ids])).tolist(), 4 * len(ids)]
        joined = ids.tobytes()
        self.words.update(zip(new, (joined[a:b] for a, b in pairwise(starts)), strict=True))
        self.cached_chars += sum(map(len, new))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a missing text counts as empty."""
        if not text:
            return b""
        if LOOSE_SPACE.search(text) or any(token in text for token in self.special):
            return self._encode(text).tobytes()
        first, *rest = text.split(" ")
        if new := set(rest).difference(self.words):
            self._learn(new if self.cached_chars <= MAX_CACHED_CHARS else set(rest))
        head = self._encode(first).tobytes() if first else b""
        return head + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> list[str]:
    """The token texts by id, as the tokenizer file writes them."""
    tokenizer = load_tokenizer(path).tokenizer
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
