"""Wide-to-long helpers built on ``explode(array(struct(...)))``.

Stacking several columns into (position, name, value) rows lets one
``groupBy`` compute a statistic for every column in a single pass, with
map-side partial aggregation, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack(items: Sequence[tuple[str, Column]], name_col: str = "name",
          value_col: str = "value", position_col: str | None = "position") -> Column:
    """One exploded struct per (name, value) pair; select ``s.*`` afterwards.

    Use as ``df.select(..., stack(...).alias("s")).select(..., "s.*")``.
    """
    structs = []
    for pos, (name, value) in enumerate(items):
        fields = []
        if position_col:
            fields.append(F.lit(pos).alias(position_col))
        fields.append(F.lit(name).alias(name_col))
        fields.append(value.alias(value_col))
        structs.append(F.struct(*fields))
    return F.explode(F.array(*structs))
