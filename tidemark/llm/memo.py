"""Remember results for the keys met lately, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class Memo:
    """Results of ``work`` by key, in two generations of up to half of ``limit`` keys.

    Keys that are met again move to the younger generation.  When that is full, the older one is
    forgotten, so common keys stay however many rare ones pass by.
    """

    def __init__(self, work: Callable[[list], Iterable], limit: int):
        self.work, self.limit = work, limit
        self.recent: dict[Any, Any] = {}
        self.older: dict[Any, Any] = {}

    def look_up(self, keys: Iterable) -> dict:
        """A table with the results for at least ``keys``; new ones are worked out together."""
        recent, older = self.recent, self.older
        missing = []
        for key in keys:
            if key not in recent:
                if key in older:
                    recent[key] = older[key]
                else:
                    missing.append(key)
        recent.update(zip(missing, self.work(missing), strict=True))
        if len(recent) > self.limit // 2:
            self.older, self.recent = recent, {}
        return recent
