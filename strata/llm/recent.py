"""A bounded memory of what was made of words met before."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Recent(dict):
    """Makes a value for each key that is looked up, and remembers those of recent keys.

    When ``size`` keys are held they become the older ones, of which only those that are
    looked up again stay.  So frequent words are made once, rare ones are forgotten, and
    never more than twice ``size`` are held.
    """

    def __init__(self, make: Callable[[Any], Any], size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value
