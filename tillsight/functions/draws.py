"""Deterministic pseudorandom values derived from a row's key.

``rand(seed)`` depends on partitioning, and a retried task may produce different values. Hashing
the seed, a purpose label and the key gives the same value on any cluster and any task attempt.
"""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class KeyedRandom:
    """Hash-based random generator for rows identified by ``keys``. Each ``purpose`` gives independent values."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def bits(self, purpose: str) -> Column:
        """Return 64 pseudorandom bits."""
        return F.xxhash64(*self._keys, F.xxhash64(F.lit(f"{self._seed}:{purpose}")))

    def uniform(self, purpose: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.bits(purpose), 12) + 0.5) * 2.0**-52

    def real(self, purpose: str, low: float, high: float) -> Column:
        """Sample a double uniformly between ``low`` and ``high``."""
        return self.uniform(purpose) * (high - low) + low

    def integer(self, purpose: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(purpose), F.lit(high - low + 1)) + low

    def day(self, purpose: str, start_date: date, end_date: date) -> Column:
        """Sample a date from ``start_date`` to ``end_date``, inclusive."""
        return F.date_add(
            F.lit(start_date),
            self.integer(purpose, 0, (end_date - start_date).days).cast("int"),
        )

    def choice(self, purpose: str, weights: Mapping) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(purpose) * sum(weights.values())
        bounds = list(accumulate(weights.values()))[:-1]
        index = sum(((sample >= bound).cast("int") for bound in bounds), F.lit(0))
        return F.get(F.lit(list(weights)), index)

    def lognormal(self, purpose: str, log_mean: float, log_stddev: float) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.uniform(f"{purpose} radius")) * -2)
        normal = radius * F.cos(self.uniform(f"{purpose} angle") * math.tau)
        return F.exp(normal * log_stddev + log_mean)
