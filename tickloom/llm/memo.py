"""A bounded cache for memoizing expensive, frequently reused results."""

from collections.abc import Callable, Hashable


def evict_if_full(cache: dict, capacity: int) -> None:
    """Evict the newest quarter of a full cache, since the earliest keys tend to be the hottest."""
    if len(cache) >= capacity:
        for _ in range(len(cache) - 3 * capacity // 4):
            cache.popitem()


class BoundedCache(dict):
    """A dict that computes values on a cache miss and holds at most ``capacity`` entries."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        evict_if_full(self, self._capacity)
        self[key] = value
        return value
