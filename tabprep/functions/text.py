"""Text expressions: value recoding and tokenizing."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-of-week numbers of the on-time records (1 is Monday) and their names.
WEEKDAY_NAMES = {1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday", 6: "Saturday", 7: "Sunday"}


def recode(c, mapping: dict) -> Column:
    """Replace mapped values by their label; unmapped values pass through as text, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c.cast("string"))


def split_on_space(c) -> Column:
    """Split on the single space character only; empty pieces are kept as tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, " ", -1)
