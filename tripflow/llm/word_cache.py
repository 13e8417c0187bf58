"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import islice

# Longer words are encoded anew each time, so the memory for words is bounded in bytes too.
LONGEST = 64
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_WORD_SPACE = re.compile(r" (?=\S)")


def blank_words(text: str) -> list[str]:
    """``text`` cut before each blank that a visible character follows.

    Byte-level tokenizers always open a new word there, so the ids of a text are those of
    these words in turn.
    """
    parts = _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
    return [parts[0], *(" " + p for p in parts[1:])]


class WordCache:
    """Remembers what words encode to.

    The first ``limit`` distinct words of up to LONGEST characters stay, which are nearly all
    the frequent ones. Other words are encoded once per call. Inside a broadcast value, the
    memory lasts as long as the Python worker, over all tasks it runs.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int):
        self.encode = encode
        self.limit = limit
        self.known: dict = {}

    def __call__(self, texts: list[list]) -> list[bytes]:
        """The joined codes of each text's words."""
        known = self.known
        new = set().union(*texts).difference(known)
        passing = new.difference(islice((w for w in new if len(w) <= LONGEST), max(0, self.limit - len(known))))
        words = list(new)
        known.update(zip(words, self.encode(words)))
        out = [b"".join(map(known.__getitem__, words)) for words in texts]
        for word in passing:
            del known[word]
        return out
