"""Numbers that depend on a word alone, computed once for each distinct word that a Python worker meets."""
from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np

_kept: dict[Any, Any] = {}


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """The object built for `key`. A worker keeps the latest one, so that the next task finds it filled."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


class _Numbering(dict):
    """Gives each new word the next number and remembers it as new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordRows:
    """A growing table with one row of numbers per distinct word.

    `compute` gets a list of words and returns their rows. Beyond `most` words the
    table starts anew, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = 400_000, batch: int = 200_000) -> None:
        self.compute, self.most, self.batch = compute, most, batch
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbering()
        self.rows = self.compute([])

    def _fill(self) -> None:
        if new := self.numbers.new:
            have, need = len(self.numbers) - len(new), len(self.numbers)
            if need > len(self.rows):
                grown = np.zeros((max(need, 2 * len(self.rows)), *self.rows.shape[1:]), self.rows.dtype)
                grown[:have] = self.rows[:have]
                self.rows = grown
            self.rows[have:need] = self.compute(new)
            self.numbers.new = []

    def texts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text, the numbers of its white-space separated words; `rows` then holds their rows."""
        waiting, size = [], 0
        for text in texts:
            words = (text or "").split()
            waiting.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= self.batch:
                yield from self._done(waiting)
                waiting, size = [], 0
        yield from self._done(waiting)

    def _done(self, waiting: list[np.ndarray]) -> Iterator[np.ndarray]:
        self._fill()
        yield from waiting
        if len(self.numbers) > self.most:
            self._clear()


def joined(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words with a space before and after each, then each word's start and size there."""
    codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return codes, np.cumsum(sizes) - sizes, sizes


def rolling_hashes(codes: np.ndarray, longest: int):
    """For n from 1 to `longest`, n and the hashes of all n neighbouring codes."""
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(1, min(longest, len(codes)) + 1):
        hashes = hashes[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
        yield n, hashes
