"""Model specifications: which terms a least-squares model uses.

A spec lists numeric terms in design order (raw columns or derived terms),
categorical columns to one-hot encode, the derived terms it defines, and the
columns no spec may use because they are only known at sale time. Specs are
configuration: a handful of rows read once from a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

SQUARE = "square"
PRODUCT = "product"
LEVEL_PRODUCT = "level_product"


@dataclass(frozen=True)
class DerivedTerm:
    """A term computed from raw columns.

    ``square``: left * left. ``product``: left * right. ``level_product``:
    left where the categorical column ``right`` equals ``level``, else 0.
    """

    name: str
    kind: str
    left: str
    right: str | None = None
    level: str | None = None

    def inputs(self) -> tuple[str, ...]:
        """Raw columns the term reads."""
        return (self.left,) if self.right is None else (self.left, self.right)

    def numeric_inputs(self) -> tuple[str, ...]:
        """Raw columns the term multiplies (the level column is categorical)."""
        if self.kind == SQUARE:
            return (self.left,)
        if self.kind == LEVEL_PRODUCT:
            return (self.left,)
        return (self.left, self.right)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    position: int
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    derived: tuple[DerivedTerm, ...] = ()
    forbidden: tuple[str, ...] = ()
    ladder: str = "main"
    # A model that has lost all its terms predicts the mean, as any fit without
    # terms does; only the benchmark is scored by median and mean.
    keeps_mean: bool = False

    @property
    def is_constant(self) -> bool:
        """The benchmark model: no terms, predicts a constant."""
        return not self.numeric and not self.categorical and not self.keeps_mean

    def without(self, name: str) -> ModelSpec:
        """The spec without a term or column, and without terms derived from it."""
        gone = {name, *(t.name for t in self.derived if name in t.inputs())}
        return replace(self, numeric=tuple(t for t in self.numeric if t not in gone),
                       categorical=tuple(c for c in self.categorical if c not in gone), keeps_mean=True)

    def derived_by_name(self) -> dict[str, DerivedTerm]:
        return {t.name: t for t in self.derived}

    def raw_numeric(self) -> tuple[str, ...]:
        """Raw numeric columns the spec reads, in first-use order."""
        out: list[str] = []
        by_name = self.derived_by_name()
        for term in self.numeric:
            cols = by_name[term].numeric_inputs() if term in by_name else (term,)
            for c in cols:
                if c not in out:
                    out.append(c)
        return tuple(out)

    def used_columns(self) -> tuple[str, ...]:
        """Names the spec reads, with each derived term replaced by its inputs."""
        out: list[str] = []
        by_name = self.derived_by_name()
        for term in (*self.numeric, *self.categorical):
            cols = by_name[term].inputs() if term in by_name else (term,)
            for c in cols:
                if c not in out:
                    out.append(c)
        return tuple(out)


@dataclass
class Ladder:
    """An ordered list of specs to compare; position 0 is usually the constant."""

    specs: list[ModelSpec] = field(default_factory=list)

    def main(self) -> list[ModelSpec]:
        return sorted((s for s in self.specs if s.ladder == "main"), key=lambda s: s.position)

    def by_name(self, name: str) -> ModelSpec:
        for s in self.specs:
            if s.name == name:
                return s
        raise KeyError(name)


def read_specs(specs_df: DataFrame) -> Ladder:
    """Read a spec table (spec_name, ladder, position, numeric, categorical,
    derived, forbidden) into spec objects. The table is small configuration."""
    rows = sorted(specs_df.collect(), key=lambda r: (r["position"], r["spec_name"]))
    specs = []
    for r in rows:
        derived = tuple(
            DerivedTerm(d["name"], d["kind"], d["left"], d["right"], d["level"])
            for d in (r["derived"] or []))
        specs.append(ModelSpec(
            name=r["spec_name"], position=int(r["position"]),
            numeric=tuple(r["numeric"] or ()), categorical=tuple(r["categorical"] or ()),
            derived=derived, forbidden=tuple(r["forbidden"] or ()), ladder=r["ladder"]))
    return Ladder(specs)


def union_terms(specs: list[ModelSpec]) -> tuple[list[str], list[str], dict[str, DerivedTerm]]:
    """Numeric terms, categorical columns and derived terms used by any spec,
    each in first-seen order."""
    numeric: list[str] = []
    categorical: list[str] = []
    derived: dict[str, DerivedTerm] = {}
    for s in specs:
        for t in s.derived:
            derived.setdefault(t.name, t)
        for t in s.numeric:
            if t not in numeric:
                numeric.append(t)
        for c in s.categorical:
            if c not in categorical:
                categorical.append(c)
    return numeric, categorical, derived
