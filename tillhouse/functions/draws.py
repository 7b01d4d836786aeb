"""Deterministic pseudorandom values derived from a hash of a seed, a row key and a salt.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.functions.sql import quoted

_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class RandomSampler:
    """Builds SQL for per-row random values based on the ``key`` column. Different salts give independent values."""

    key: str
    seed: int

    def ticket(self, salt: str) -> str:
        """Return SQL for a uniformly distributed 64-bit hash."""
        return f"xxhash64({self.seed:d}L, {quoted(salt)}, {self.key})"

    def between(self, salt: str, low: int, high: int) -> str:
        """Return SQL for a uniformly distributed integer from ``low`` to ``high``, inclusive."""
        return f"({low:d} + pmod({self.ticket(salt)}, {high - low + 1:d}))"

    def chance(self, salt: str, probability: float) -> str:
        """Return a SQL predicate that is true with the given probability."""
        return f"({self.between(salt, 1, _RESOLUTION)} <= {round(probability * _RESOLUTION)})"
