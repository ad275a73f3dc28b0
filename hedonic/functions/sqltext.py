"""SQL text for literal-heavy expressions.

Model scoring embeds hundreds of coefficients as literals. Building them as
separate ``Column`` objects costs one JVM round trip each; writing the
expression as SQL text and parsing it once with ``F.expr`` costs one.
Doubles are written with ``repr`` (exact round trip) and the ``D`` suffix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dbl(v: float | None) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(v)
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def string(s: str | None) -> str:
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array(values: Sequence[float | None]) -> str:
    return "array(" + ", ".join(dbl(v) for v in values) + ")"


def string_array(values: Sequence[str]) -> str:
    return "array(" + ", ".join(string(v) for v in values) + ")"


def int_array(values: Sequence[int]) -> str:
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"
