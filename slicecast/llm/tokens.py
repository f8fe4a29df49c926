"""Worker-side caches and splitting rules for encoding texts word by word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

CACHE_WORDS = 200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache(dict):
    """Remembers ``make(word)`` for the words used lately, at most twice ``size`` of them.

    When the newer half is full it becomes the older half; words still in use move over.
    """

    def __init__(self, make: Callable, size: int = CACHE_WORDS) -> None:
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def special_splitter(tokens: dict[str, int]) -> Callable[[str], Iterator[tuple[str, int | None]]]:
    """Cut texts at special tokens: yields ordinary stretches with None, special ones with their id."""
    pattern = re.compile("(" + "|".join(map(re.escape, tokens)) + ")")

    def cut(text: str) -> Iterator[tuple[str, int | None]]:
        for part in pattern.split(text):
            if part:
                yield part, tokens.get(part)
    return cut
