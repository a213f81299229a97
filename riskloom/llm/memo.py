"""Bounded caches that persist across tasks in an executor's Python worker.

Caching only affects performance: a new worker recomputes the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import islice
from typing import Any, Generic, TypeVar

Value = TypeVar("Value")

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48

_process_cache: dict[Hashable, Any] = {}


def get_or_create_per_process(key: Hashable, factory: Callable[[], Value]) -> Value:
    """Get or create a per-process object. Only the latest key is cached, to bound memory use."""
    if key not in _process_cache:
        _process_cache.clear()
        _process_cache[key] = factory()
    return _process_cache[key]


class WordCache(Generic[Value]):
    """Memoises a batch function over words in a bounded cache. Long words are not cached."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable[Value]]):
        self._compute = compute
        self._known: dict[bytes, Value] = {}

    def __call__(self, words: list[bytes]) -> list[Value]:
        values = list(map(self._known.get, words))
        if miss_indices := [
            index for index, value in enumerate(values) if value is None
        ]:
            uncached = [words[index] for index in miss_indices]
            for index, word, value in zip(
                miss_indices, uncached, self._compute(uncached), strict=True
            ):
                values[index] = value
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = value
        if len(self._known) > _MAX_CACHE_ENTRIES:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MAX_CACHE_ENTRIES // 2))
        return values
