"""Path resolution for tokenizer vocabulary files, and a cache of per-word tokenizer results."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

MAX_CACHE_ENTRIES = 650_000
MAX_CACHE_KEY_LENGTH = 40


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve a file on the submitting machine, given an absolute path or a name relative to ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class WordCache(dict):
    """A bounded cache where ``cache[word]`` returns ``compute(word)``. Only short words are cached.

    When full, it evicts the newer half: frequent words tend to appear early, so older entries get more hits.
    """

    def __init__(
        self, compute: Callable[[str], object], entries: int = MAX_CACHE_ENTRIES
    ) -> None:
        self._compute, self._entries = compute, entries

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        if len(word) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._entries:
                for _ in range(self._entries // 2):
                    self.popitem()
            self[word] = value
        return value
