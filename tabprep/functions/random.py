"""Seeded randomness that depends only on row content, never on partitioning.

``rand()`` and ``randomSplit`` draw per partition, so the same seed gives different rows
when the input is split differently.  Hashing a key with the seed gives every row the same
draw wherever it lands, which makes samples and splits repeatable on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def uniform01(cols, seed: int, *salt) -> Column:
    """A uniform draw in [0, 1) from the 64-bit hash of (seed, salt..., cols...)."""
    parts = [F.lit(seed)] + [F.lit(s) for s in salt] + _cols(cols)
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def _open_uniform(cols, seed: int, *salt) -> Column:
    """A uniform draw in (0, 1), safe to take the logarithm of."""
    parts = [F.lit(seed)] + [F.lit(s) for s in salt] + _cols(cols)
    h = F.xxhash64(*parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(cols, seed: int, *salt) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = _open_uniform(cols, seed, *salt, "normal-radius")
    u2 = _open_uniform(cols, seed, *salt, "normal-angle")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
